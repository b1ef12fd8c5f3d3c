"""Tests for the date boundaries derived from an as-of date."""

from datetime import date, datetime

from rentroll import Clock


def test_default_boundaries():
    clock = Clock()
    assert clock.cutoff == datetime(2026, 6, 30, 23, 59, 59)
    assert (clock.history_start, clock.forecast_end) == (
        date(2023, 7, 1),
        date(2027, 6, 30),
    )
    assert clock.next_quarter_end == date(2026, 9, 30)
    assert (len(clock.history_month_ends), len(clock.forecast_month_ends)) == (36, 12)


def test_leap_day_falls_back_to_the_28th():
    clock = Clock(date(2024, 2, 29))
    assert (clock.history_start, clock.forecast_end) == (
        date(2021, 3, 1),
        date(2025, 2, 28),
    )
    assert clock.next_quarter_end == date(2024, 6, 30)


def test_mid_month_date_includes_current_month_in_history_and_forecast():
    clock = Clock(date(2025, 11, 15))
    assert (clock.history_month_ends[0], clock.history_month_ends[-1]) == (
        date(2022, 12, 31),
        date(2025, 11, 30),
    )
    assert (clock.forecast_month_ends[0], clock.forecast_month_ends[-1]) == (
        date(2025, 11, 30),
        date(2026, 10, 31),
    )
