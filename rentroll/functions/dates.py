"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentroll.functions.columns import ColumnOrName, as_column
from rentroll.functions.numbers import ratio

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return the datetime as a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_array(dates: Sequence[date]) -> Column:
    """Return the dates as an array literal."""
    return F.expr(
        "array({})".format(", ".join(f"DATE '{day.isoformat()}'" for day in dates))
    )


def month_of(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(value).cast("date"), "month")


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index for use in range-based window frames."""
    return F.year(day) * 12 + F.month(day)


def end_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp at 23:59:59 on the given date."""
    return as_column(day).cast("timestamp_ntz") + F.expr(
        "INTERVAL '23:59:59' HOUR TO SECOND"
    )


def month_starts(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of the month start dates in an inclusive date range, or null if there are none."""
    first_month_start = F.date_add(F.last_day(F.date_sub(start_date, 1)), 1)
    return F.when(
        first_month_start <= as_column(end_date),
        F.sequence(first_month_start, end_date, F.expr("INTERVAL 1 MONTH")),
    )


def is_active_on(day: Column) -> Column:
    """Check whether `day` is between `active_from` and `active_to`, inclusive. A null `active_to` is open-ended."""
    return (F.col("active_from") <= day) & (
        F.col("active_to").isNull() | (day <= F.col("active_to"))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, after truncating both to whole seconds."""
    origin = timestamp_ntz_literal(datetime.min)
    return (as_column(end) - origin).cast("long") - (as_column(start) - origin).cast(
        "long"
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`, after truncating both to whole seconds."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def sum_duration_seconds(hours_col: str) -> Column:
    """Return an aggregate expression that sums durations as integer seconds, so the total is order-independent."""
    return F.sum(F.rint(F.col(hours_col) * SECONDS_PER_HOUR).cast("long"))


def mean_hours(hours_col: str) -> Column:
    """Return an aggregate expression for the mean of non-null durations, deterministic under any partitioning."""
    return ratio(sum_duration_seconds(hours_col), F.count(hours_col) * SECONDS_PER_HOUR)
