"""Replace dates of birth with another day of the same year, preserving the original format.

In a large corpus every date is someone's birthday, so there are no unused dates to serve as surrogates.
Instead, the secret defines a cyclic permutation of each year's days: every date changes, distinct dates
stay distinct, and the birth year is preserved.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.pii_lexicon import MONTHS

_MONTH_NAMES = list(chain(*MONTHS.values()))
_YEAR = r"(?:18|19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_NAME = "(?:{})".format("|".join(dict.fromkeys(_MONTH_NAMES)))
_ORDINAL = "(?:st|nd|rd|th)"
_DATE_FIELD_PATTERN = rf"\d+{_ORDINAL}?|\p{{L}}{{3,}}"
DATE = (
    rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}|{_DAY}[-./]{_MONTH}[-./]{_YEAR}|{_MONTH}[-/]{_DAY}[-/]{_YEAR}"
    rf"|{_DAY}(?:{_ORDINAL}|\.)? (?:de |of )?{_NAME},? (?:de )?{_YEAR}|(?=[A-Z]){_NAME} {_DAY}{_ORDINAL}?,? {_YEAR}"
)


def with_surrogate_birthday(dates: DataFrame, secret: str) -> DataFrame:
    """Add a `written` column with the surrogate date for each `surface` that matches `DATE`.

    Ambiguous dates are parsed month-first if slash-separated and day-first otherwise. An out-of-range day
    is clamped to the last day of its month.
    """
    surface, fields, field_order, birth_date = map(
        F.col, ("surface", "fields", "order", "born")
    )
    # Only German puts a period after the day, which disambiguates the month names it shares with English.
    month_names = F.when(
        surface.contains(". "), F.lit(MONTHS["German"] + _MONTH_NAMES)
    ).otherwise(F.lit(_MONTH_NAMES))
    year, month, day = (
        fields[F.instr(field_order, field_code) - 1] for field_code in "ymd"
    )
    name_index = (F.array_position(month_names, month) - 1).cast("int")
    month_start = F.make_date(
        _extract_number(year),
        F.coalesce(_extract_number(month), name_index % 12 + 1),
        F.lit(1),
    )
    parsed = (
        dates.withColumn(
            "fields", F.regexp_extract_all(surface, F.lit(_DATE_FIELD_PATTERN), 0)
        )
        .withColumn("order", _date_field_order(surface, fields))
        .withColumn(
            "born",
            F.least(
                F.date_add(month_start, _extract_number(day) - 1),
                F.last_day(month_start),
            ),
        )
        .withColumn(
            "seed",
            F.sha2(
                F.concat(
                    F.lit(secret), F.sha2(F.concat_ws("|", F.lit(secret), year), 256)
                ),
                256,
            ),
        )
    )
    permuted = parsed.withColumn("moved", _permute_day(birth_date, F.col("seed")))

    is_padded = surface.rlike(r"(?<!\d)0") | ~surface.rlike(r"\p{L}|(?<!\d)\d(?!\d)")

    def format_number(number: Column) -> Column:
        return F.when(is_padded, F.format_string("%02d", number)).otherwise(
            number.cast("string")
        )

    localized_month = month_names[name_index - name_index % 12 + F.month("moved") - 1]
    new_month = F.when(name_index >= 0, localized_month).otherwise(
        format_number(F.month("moved"))
    )
    new_day = F.concat_ws(
        "",
        format_number(F.day("moved")),
        F.when(day.rlike(_ORDINAL), _ordinal_suffix(F.day("moved"))),
    )

    def append_field(separator: Column, field_code: Column) -> Column:
        return F.concat_ws(
            "",
            separator,
            F.when(field_code == "y", year)
            .when(field_code == "m", new_month)
            .when(field_code == "d", new_day),
        )

    segments = F.zip_with(
        F.split(surface, _DATE_FIELD_PATTERN), F.split(field_order, ""), append_field
    )
    return permuted.select(*dates.columns, F.array_join(segments, "").alias("written"))


def _date_field_order(surface: Column, fields: Column) -> Column:
    """Infer the order of a date's fields: `ymd`, `mdy` or `dmy`."""
    first = _extract_number(fields[0])
    second = _extract_number(fields[1])
    is_month_first = (
        first.isNull() | (second > 12) | (surface.contains("/") & (first <= 12))
    )
    return F.when(first > 31, "ymd").when(is_month_first, "mdy").otherwise("dmy")


def _permute_day(day: Column, seed: Column) -> Column:
    """Return the day of the same year with the next higher keyed hash, wrapping around to the lowest."""

    def sort_key(candidate: Column) -> Column:
        candidate_hash = F.xxhash64(seed, candidate)
        return F.struct(
            (candidate_hash <= F.xxhash64(seed, day)).alias("wraps"),
            candidate_hash.alias("rank"),
            candidate.alias("day"),
        )

    year_start = F.trunc(day, "year")
    return F.array_min(
        F.transform(
            F.sequence(year_start, F.date_sub(F.add_months(year_start, 12), 1)),
            sort_key,
        )
    )["day"]


def _extract_number(field: Column) -> Column:
    return F.regexp_substr(field, F.lit(r"\d+")).cast("int")


def _ordinal_suffix(day: Column) -> Column:
    return (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
