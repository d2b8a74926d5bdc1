"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are dealt to so many ranges of their hash; a checksum for each is all that is compared where nothing changed.
RANGES = 2**22


def _checksums(rows: DataFrame, in_range: Column, name: str) -> DataFrame:
    columns = sorted(rows.columns)
    # A hash skips NULLs, so where they are is hashed as well.
    of_row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    return rows.groupBy(in_range.alias("range")).agg(F.struct(F.count(F.lit(1)), F.sum(of_row)).alias(name))


def table_changes(
    earlier: DataFrame, later: DataFrame, key: Sequence[str], ranges: int = RANGES
) -> DataFrame:
    """``(*key, change, changed_columns)``: one row for each row that differs between the versions, matched by ``key``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the unequal
    columns of a changed row in the order of ``later``, NULL being equal to NULL.  Both
    versions need the same columns, and a key must not repeat within a version.

    First, each version is summed up in a checksum for each range of keys, without moving its
    rows.  Only rows in ranges whose checksums differ are then joined.
    """
    if sorted(earlier.columns) != sorted(later.columns):
        raise ValueError("the versions have different columns")
    in_range = F.pmod(F.xxhash64(*key), F.lit(ranges))
    sums = _checksums(earlier, in_range, "before").join(_checksums(later, in_range, "after"), "range", "full")
    # At most `ranges` numbers are broadcast.
    differing = F.broadcast(sums.where(~F.col("before").eqNullSafe(F.col("after"))).select("range"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        chosen = rows.withColumn("_range", in_range).join(differing, F.col("_range") == F.col("range"), "left_semi")
        return chosen.select(*[F.col(k).alias(f"_{name}_{i}") for i, k in enumerate(key)], F.struct(*later.columns).alias(name))

    same_key = [F.col(f"_before_{i}").eqNullSafe(F.col(f"_after_{i}")) for i in range(len(key))]
    both = side(earlier, "before").join(side(later, "after"), same_key, "full")
    unequal = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in later.columns
    ]))
    added, removed = F.col("before").isNull(), F.col("after").isNull()
    change = F.when(added, "added").when(removed, "removed").otherwise("changed")
    return both.where(added | removed | (F.size(unequal) > 0)).select(
        *[F.when(added, F.col(f"after.{k}")).otherwise(F.col(f"before.{k}")).alias(k) for k in key], change.alias("change"),
        F.when(added | removed, F.array().cast("array<string>")).otherwise(unequal).alias("changed_columns"),
    )
