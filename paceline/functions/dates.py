"""Calendar helpers on DATE and TIMESTAMP_NTZ columns.

Start times are local wall clocks and are kept as TIMESTAMP_NTZ, so no
session time zone ever shifts a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Export date text: English short month, day and hour without leading zeros.
ACTIVITY_DATE_PATTERN = "MMM d, yyyy, h:mm:ss a"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_activity_datetime(text: Column | str) -> Column:
    """Parse export date text (``Jan 5, 2024, 7:03:09 AM``) as a wall clock.

    Runs of spaces read as one.  NULL stays NULL; any other text that
    does not parse fails the job rather than silently becoming NULL.
    """
    text = _c(text)
    parsed = F.to_timestamp_ntz(_single_spaced(text), F.lit(ACTIVITY_DATE_PATTERN))
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable activity date text: "), text)))
            .otherwise(parsed))


def _single_spaced(text: Column) -> Column:
    return F.trim(F.when(F.instr(text, "  ") > 0, F.regexp_replace(text, " +", " ")).otherwise(text))


def is_activity_datetime(text: Column | str) -> Column:
    """Whether ``parse_activity_datetime`` can read the text; false for NULL."""
    return F.try_to_timestamp(_single_spaced(_c(text)), F.lit(ACTIVITY_DATE_PATTERN)).isNotNull()


def format_activity_datetime(ts: Column | str) -> Column:
    """Wall clock as export date text."""
    return F.date_format(_c(ts), ACTIVITY_DATE_PATTERN)


def iso_wall_clock(text: Column | str) -> Column:
    """ISO-8601 text as a wall clock; a trailing ``Z`` or offset is dropped, not applied.

    Text that is not a timestamp gives NULL.
    """
    text = F.trim(_c(text))
    local = F.regexp_replace(text, r"(:\d{2}(?:\.\d+)?)\s*(?:Z|z|[+-]\d{2}(?::?\d{2})?)$", "$1")
    return local.try_cast("timestamp_ntz")


def monday(d: Column | str) -> Column:
    """Monday of the ISO week containing the date."""
    return F.trunc(_c(d).cast("date"), "week")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d).cast("date"), "month")


def year_start(d: Column | str) -> Column:
    return F.trunc(_c(d).cast("date"), "year")


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyymmdd."""
    d = _c(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def iso_weekday(d: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(_c(d)) + 1


def sunday_zero_weekday(d: Column | str) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(_c(d)) - 1


#: English names by number, looked up per row instead of formatting each date.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]


def _name(names: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), number)


def padded_day_name(d: Column | str) -> Column:
    """Full English day name, right-padded to 9 characters."""
    return _name([n.ljust(9) for n in DAY_NAMES], iso_weekday(d))


def padded_month_name(d: Column | str) -> Column:
    """Full English month name, right-padded to 9 characters."""
    return _name([n.ljust(9) for n in MONTH_NAMES], F.month(_c(d)))


def month_short(d: Column | str) -> Column:
    """English month name in three letters."""
    return _name([n[:3] for n in MONTH_NAMES], F.month(_c(d)))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall clock read as UTC, as a long."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", origin, _c(ts)).cast("long")


def add_seconds(ts: Column | str, seconds: Column) -> Column:
    """Wall clock plus a whole number of seconds."""
    return F.timestamp_add("SECOND", seconds, _c(ts))
