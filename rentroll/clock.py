"""Reporting date boundaries, all derived from a single as-of date."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

DEFAULT_AS_OF = date(2026, 6, 30)
HISTORY_MONTHS = 36
FORECAST_MONTHS = 12


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def add_months(day: date, months: int) -> date:
    """Shift `day` by whole months, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    month_start = date(year, month + 1, 1)
    return month_start.replace(day=min(day.day, month_end(month_start).day))


@dataclass(frozen=True)
class Clock:
    """Reporting periods: three years of history ending on `as_of`, followed by a one-year forecast."""

    as_of: date = DEFAULT_AS_OF

    @property
    def cutoff(self) -> datetime:
        """The latest timestamp included in reports."""
        return datetime.combine(self.as_of, time(23, 59, 59))

    @property
    def as_of_month(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def history_start(self) -> date:
        return add_months(self.as_of, -HISTORY_MONTHS) + timedelta(days=1)

    @property
    def forecast_end(self) -> date:
        return add_months(self.as_of, FORECAST_MONTHS)

    @property
    def next_quarter_end(self) -> date:
        return month_end(add_months(self.as_of_month, 3 + -self.as_of.month % 3))

    @property
    def history_month_ends(self) -> list[date]:
        """The last day of every month that starts within the history period."""
        month_starts = (
            add_months(self.as_of_month, offset) for offset in range(-HISTORY_MONTHS, 1)
        )
        return [
            month_end(start) for start in month_starts if start >= self.history_start
        ]

    @property
    def forecast_month_ends(self) -> list[date]:
        """Every month end after `as_of`, through the end of the forecast period."""
        month_ends = (
            month_end(add_months(self.as_of_month, offset))
            for offset in range(FORECAST_MONTHS + 1)
        )
        return [end for end in month_ends if self.as_of < end <= self.forecast_end]
