"""Scalar and aggregate column expressions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0

# Lateness bands versus the delivery estimate, in fractional days, right-closed:
# (-inf, 0], (0, 3], (3, 7], (7, 14], (14, 30], (30, inf).  The labels use en dashes.
LATE_BAND_EDGES: tuple[float, ...] = (0, 3, 7, 14, 30)
LATE_BAND_LABELS: tuple[str, ...] = (
    "On-time / early",
    "1–3 days late",
    "4–7 days late",
    "8–14 days late",
    "15–30 days late",
    "30+ days late",
)


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_hours(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed, fractional hours from ``start`` to ``end``; NULL if either is NULL.

    The exact microsecond difference is divided once, so nothing is truncated or
    clipped (``datediff`` would drop the fraction).
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_HOUR)


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed, fractional days from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_DAY)


def on_time_flag(delivered: ColumnLike, estimate: ColumnLike) -> Column:
    """Three-valued delivery flag.

    NULL when there is no delivery time, true when delivered at or before the
    estimate, and false otherwise -- including when the estimate is missing.
    """
    delivered, estimate = _col(delivered), _col(estimate)
    return F.when(delivered.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(delivered <= estimate, F.lit(False))
    )


def composite_key(*parts: ColumnLike) -> Column:
    """``part1-part2-...`` with integers in decimal digits; NULL if any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("-"))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def short_id(text: ColumnLike) -> Column:
    """A text id in the fewest bytes, to be moved or compared; ``text_id`` gives the text back.

    32 lower-case hexadecimal digits become 16 bytes.  Any other text stays whole behind 17
    zero bytes, so different ids never become equal.  The order of ids isn't kept.
    """
    text = _col(text)
    half = F.unhex(text)
    is_hex = (F.length(text) == 32) & (F.lower(F.hex(half)) == text)
    return F.when(is_hex, half).otherwise(F.concat(F.unhex(F.lit("00" * 17)), text.cast("binary")))


def text_id(short: ColumnLike) -> Column:
    """The text that ``short_id`` was given."""
    short = _col(short)
    rest = F.substring(short, 18, 2**31 - 1).cast("string")
    return F.when(F.length(short) == 16, F.lower(F.hex(short))).otherwise(rest)


def non_empty(text: ColumnLike) -> Column:
    """True when the text is neither NULL nor the empty string (a blank counts)."""
    return F.coalesce(_col(text) != F.lit(""), F.lit(False))


def sentiment(score: ColumnLike) -> Column:
    """Review sentiment: positive for 4 and up, neutral for 3, negative for 2 and down."""
    s = _col(score)
    return (
        F.when(s >= 4, F.lit("positive"))
        .when(s == 3, F.lit("neutral"))
        .when(s <= 2, F.lit("negative"))
    )


def rate(flag: ColumnLike) -> Column:
    """Mean of a nullable boolean, true as 1 and false as 0, NULLs skipped."""
    return F.avg(_col(flag).cast("double"))


def round_half_even(x: ColumnLike, scale: int = 1) -> Column:
    """Round to ``scale`` decimals with halves going to the even digit (81.25 -> 81.2)."""
    return F.bround(_col(x), scale)


def pct_of(part: ColumnLike, whole: ColumnLike) -> Column:
    """100 * part / whole as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def month_start(ts: ColumnLike) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def late_band_order(
    days_late: ColumnLike, edges: Sequence[float] = LATE_BAND_EDGES
) -> Column:
    """1-based band number of a lateness in days (right-closed bands); NULL for NULL."""
    d = _col(days_late)
    expr = None
    for i, edge in enumerate(edges, start=1):
        expr = F.when(d <= F.lit(float(edge)), F.lit(i)) if expr is None else expr.when(
            d <= F.lit(float(edge)), F.lit(i)
        )
    return expr.when(d.isNotNull(), F.lit(len(edges) + 1))


def late_band_label(
    days_late: ColumnLike,
    edges: Sequence[float] = LATE_BAND_EDGES,
    labels: Sequence[str] = LATE_BAND_LABELS,
) -> Column:
    """Label of the lateness band; NULL for NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than band edges")
    order = late_band_order(days_late, edges)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(order == i, F.lit(label)) if expr is None else expr.when(order == i, F.lit(label))
    return expr
