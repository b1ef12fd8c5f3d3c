"""General-purpose helpers for column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column, treating a string as a column name like Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    """Look up `key` in a small static mapping, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(key))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
