"""Tests for surrogate birthdays, checking every day of the year in each date format against `datetime`."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rentroll.llm.pii_birthdays import DATE, with_surrogate_birthday
from rentroll.llm.pii_lexicon import MONTHS

DAYS = [date(1983, 1, 1) + timedelta(days) for days in range(365 + 366)]
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
DATE_FORMATTERS = [
    lambda day: f"{day:%Y-%m-%d}",
    lambda day: f"{day:%d.%m.%Y}",
    lambda day: f"{day:%m/%d/%Y}",
    lambda day: f"{day:%B} {day.day}, {day.year}",
    lambda day: f"{day.day}{ORDINAL_SUFFIXES.get(day.day, 'th')} of {day:%B %Y}",
    lambda day: f"{day.day}. {MONTHS['German'][day.month - 1]} {day.year}",
    lambda day: f"{day.day} {MONTHS['French'][day.month - 1]} {day.year}",
    lambda day: f"{day.day} de {MONTHS['Spanish'][day.month - 1]} de {day.year}",
]
EDGE_CASE_DATES = ["31.02.1984", "25/12/1983", "12-25-1983", "7.3.1984", "07 Mar 1984"]


def get_birthday_replacements(spark, secret: str) -> dict[str, str]:
    date_strings = [
        formatter(day) for formatter in DATE_FORMATTERS for day in DAYS
    ] + EDGE_CASE_DATES
    dates_df = spark.createDataFrame(zip(date_strings), "surface string").filter(
        F.col("surface").rlike(f"^(?:{DATE})$")
    )
    return dict(with_surrogate_birthday(dates_df, secret).collect())


@pytest.fixture(scope="module")
def written(spark):
    return get_birthday_replacements(spark, "first secret")


@pytest.fixture(scope="module")
def moved(written):
    return {day: date.fromisoformat(written[day.isoformat()]) for day in DAYS}


def test_dates_are_permuted_within_year_without_fixed_points(moved):
    assert sorted(moved.values()) == DAYS
    assert all(new != old and new.year == old.year for old, new in moved.items())
    assert len({new - old for old, new in moved.items()}) > 300


def test_surrogate_date_preserves_format_and_is_consistent_across_formats(
    written, moved
):
    assert all(
        written[formatter(day)] == formatter(moved[day])
        for formatter in DATE_FORMATTERS
        for day in DAYS
    )


def test_handles_invalid_reordered_and_abbreviated_dates(written, moved):
    dec_surrogate = moved[date(1983, 12, 25)]
    mar_surrogate = moved[date(1984, 3, 7)]
    assert written["31.02.1984"] == written["29.02.1984"]
    assert (written["25/12/1983"], written["12-25-1983"]) == (
        f"{dec_surrogate:%d/%m/%Y}",
        f"{dec_surrogate:%m-%d-%Y}",
    )
    assert written["7.3.1984"] == f"{mar_surrogate.day}.{mar_surrogate.month}.1984"
    assert datetime.strptime(written["07 Mar 1984"], "%d %b %Y").date() == mar_surrogate


def test_different_secret_produces_different_dates(spark, written):
    assert (
        len(written.items() & get_birthday_replacements(spark, "second secret").items())
        < len(written) / 50
    )
