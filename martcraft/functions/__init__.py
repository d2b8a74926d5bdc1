"""Column expressions shared by the marts and reports."""

from martcraft.functions.exprs import (
    LATE_BAND_EDGES,
    LATE_BAND_LABELS,
    composite_key,
    elapsed_days,
    elapsed_hours,
    late_band_label,
    late_band_order,
    month_start,
    non_empty,
    on_time_flag,
    pct_of,
    rate,
    round_half_even,
    sentiment,
    short_id,
    text_id,
)

__all__ = [
    "LATE_BAND_EDGES",
    "LATE_BAND_LABELS",
    "composite_key",
    "elapsed_days",
    "elapsed_hours",
    "late_band_label",
    "late_band_order",
    "month_start",
    "non_empty",
    "on_time_flag",
    "pct_of",
    "rate",
    "round_half_even",
    "sentiment",
    "short_id",
    "text_id",
]
