"""Column-level helpers shared by the operators."""

from paceline.functions.dates import (
    date_key, epoch_seconds, format_activity_datetime, is_activity_datetime, iso_wall_clock, iso_weekday,
    month_short, month_start, monday, padded_day_name, padded_month_name, parse_activity_datetime,
    sunday_zero_weekday, year_start,
)
from paceline.functions.numeric import (
    exact, exact_mean, exact_sum, hours, r0, r2, ratio, rnd, zero_if_null,
)

__all__ = [
    "date_key", "epoch_seconds", "format_activity_datetime", "is_activity_datetime", "iso_wall_clock", "iso_weekday",
    "month_short", "month_start", "monday", "padded_day_name", "padded_month_name", "parse_activity_datetime",
    "sunday_zero_weekday", "year_start",
    "exact", "exact_mean", "exact_sum", "hours", "r0", "r2", "ratio", "rnd", "zero_if_null",
]
