"""Tests for materializing a shared table once and reusing it in downstream tables."""

import pytest

from rentroll import Warehouse
from rentroll.plans.builds import publish_tables
from rentroll.plans.lazy import LazyTables, table
from tests.extracts import MASTER_DATA


class Numbers(LazyTables):
    @table
    def digits(self):
        return self.spark.range(10)

    @table
    def even(self):
        return self.digits.filter("id % 2 = 0")

    @table
    def odd(self):
        return self.digits.filter("id % 2 = 1")


def test_shared_table_is_written_once_before_its_dependents(spark):
    written_tables = []

    def record_write(name, df):
        written_tables.append(name)
        return df.filter("id < 4") if name == "digits" else df

    numbers = Numbers(spark)
    for _ in range(2):
        numbers.share("even", "odd", "digits", write=record_write)
    assert written_tables[0] == "digits" and sorted(written_tables) == [
        "digits",
        "even",
        "odd",
    ]
    assert numbers.even.count() == 2


def test_failed_write_is_not_retried_for_each_dependent(spark):
    attempts = []

    def fail_write(name, _df):
        attempts.append(name)
        raise OSError("the disk is full")

    with pytest.raises(OSError, match="disk is full"):
        Numbers(spark).share("even", "odd", "digits", write=fail_write)
    assert attempts == ["digits"]


def test_table_materialized_in_scratch_can_be_published(spark, portfolio_of, tmp_path):
    portfolio = portfolio_of(**MASTER_DATA)
    warehouse = Warehouse(spark, str(tmp_path))
    portfolio.share("property_dim")
    publish_tables(portfolio, warehouse, ["property_dim", "unit_dim"])
    assert warehouse.published() == [("core", "property_dim"), ("core", "unit_dim")]
