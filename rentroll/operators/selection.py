"""Filters that restrict a mart to a selected date and set of properties."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Selection:
    """A date and property filter. No date selects the latest data, and no IDs selects all properties.

    A long list of properties can be passed as a DataFrame with a `property_id` column, so that it
    never has to be collected to the driver.
    """

    on: date | None = None
    property_ids: Sequence[str] | DataFrame = ()

    def properties(self, mart: DataFrame) -> DataFrame:
        """Filter to the selected properties. A mart without a `property_id` column is returned unchanged."""
        selected_ids = self.property_ids
        if "property_id" not in mart.columns:
            return mart
        if not isinstance(selected_ids, DataFrame):
            return (
                mart.filter(F.col("property_id").isin(list(selected_ids)))
                if selected_ids
                else mart
            )
        if selected_ids.isEmpty():
            return mart
        return mart.join(
            selected_ids.select("property_id"), "property_id", "left_semi"
        ).select(mart.columns)

    def snapshot(self, mart: DataFrame) -> DataFrame:
        """Filter a single-day snapshot mart to the selected properties. Raises `ValueError` if a date is selected."""
        if self.on is not None:
            raise ValueError(
                f"This mart describes its as-of date only; build it as of {self.on} instead."
            )
        return self.properties(mart)

    def until(self, as_of: date) -> date:
        """Return the last reporting date: the selected date, capped at `as_of`."""
        return min(as_of, self.on or as_of)

    def undated(self) -> "Selection":
        """Return a copy without the date filter, for marts already built as of the selected date."""
        return Selection(property_ids=self.property_ids)

    def through_date(self, mart: DataFrame, month_column: str) -> DataFrame:
        """Filter to months that start on or before the selected date."""
        return mart if self.on is None else mart.filter(F.col(month_column) <= self.on)

    def portfolio_month(self, mart: DataFrame, month_column: str) -> DataFrame:
        """Return the selected properties' rows for the whole portfolio's latest month up to the selected date."""
        return self.properties(
            newest_month(self.through_date(mart, month_column), month_column)
        )

    def own_month(self, mart: DataFrame, month_column: str) -> DataFrame:
        """Return the selected properties' rows for the latest month any of them has up to the selected date."""
        return newest_month(
            self.through_date(self.properties(mart), month_column), month_column
        )


SELECT_ALL = Selection()


def newest_month(mart: DataFrame, month_column: str) -> DataFrame:
    """Filter a mart to its latest month. Scans the mart twice."""
    return mart.filter(F.col(month_column) == mart.select(F.max(month_column)).scalar())
