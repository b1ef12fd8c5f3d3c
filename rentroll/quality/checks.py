"""Declarative data quality checks. Each check targets one table and can return the rows that violate it."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.operators.combine import literal_table, union_by_name
from rentroll.operators.ranking import with_next_row
from rentroll.operators.screening import split_by_suspect_keys, find_unmatched_keys

TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level SQL predicate applied to rows matching `where`. A null result counts as a pass."""

    test_name: str
    table_name: str
    column_name: str
    rule: str
    where: str = "true"

    @property
    def is_broken(self) -> str:
        return f"({self.where}) AND NOT ({self.rule})"

    def violations(self, tables: TableResolver) -> DataFrame:
        return tables(self.table_name).filter(self.is_broken)


@dataclass(frozen=True)
class TableCheck:
    """A table-level check that compares rows with each other or with another table.

    When violations are cheaper to count than to list, `tally` returns grouped counts in an `occurrences` column.
    """

    test_name: str
    table_name: str
    column_name: str
    violations: Callable[[TableResolver], DataFrame]
    tally: Callable[[TableResolver], DataFrame] | None = None


Check = RowCheck | TableCheck


class Expect:
    """Fluent builder for one table's checks, e.g. `Expect("tenants").not_null("tenant_id")`."""

    def __init__(self, table: str):
        self.table = table
        self.checks: list[Check] = []

    def that(
        self, test_name: str, rule: str, where: str = "true", column: str = ""
    ) -> "Expect":
        """Expect the SQL predicate to be true or null for every row matching `where`."""
        self.checks.append(RowCheck(test_name, self.table, column, rule, where))
        return self

    def not_null(self, *columns: str) -> "Expect":
        for column in columns:
            self.that("not_null", f"{column} IS NOT NULL", column=column)
        return self

    def accepted_values(self, column: str, values: Iterable[str | bool]) -> "Expect":
        """Expect every non-null value to be in `values`."""
        return self.that(
            "accepted_values",
            f"{column} IN ({', '.join(map(_sql_literal, values))})",
            column=column,
        )

    def in_range(
        self,
        column: str,
        min_value: float,
        max_value: float,
        test_name: str = "in_range",
    ) -> "Expect":
        """Expect every non-null value to be between `min_value` and `max_value`, inclusive."""
        return self.that(
            test_name, f"{column} BETWEEN {min_value} AND {max_value}", column=column
        )

    def unique(self, column: str) -> "Expect":
        """Expect non-null values to be unique. Each duplicated value counts as one violation."""
        return self._table_check(
            "unique",
            column,
            lambda df, _: _find_duplicate_keys(df.dropna(subset=column), [column]),
        )

    def unique_key(self, *columns: str) -> "Expect":
        """Expect the columns to form a unique key. Nulls are treated as equal to each other."""
        return self._table_check(
            "unique_key",
            ",".join(columns),
            lambda df, _: _find_duplicate_keys(df, columns),
        )

    def repeats_are_copies(self, column: str) -> "Expect":
        """Expect rows that share a value in `column` to be exact duplicates."""

        def find_conflicting_keys(df: DataFrame, _: TableResolver) -> DataFrame:
            duplicates_df = split_by_suspect_keys(
                df, _find_duplicate_keys(df, [column]).select(column)
            ).suspect
            return _find_duplicate_keys(duplicates_df.distinct(), [column])

        return self._table_check("repeats_are_copies", column, find_conflicting_keys)

    def identified_by(self, column: str) -> "Expect":
        """Expect the column to be a primary key: non-null and unique."""
        return self.not_null(column).unique(column)

    def refers_to(self, parent_table: str, column: str) -> "Expect":
        """Expect a valid foreign key: every non-null value exists in the same column of `parent_table`."""

        def find_orphans(tables: TableResolver) -> DataFrame:
            return (
                tables(self.table)
                .dropna(subset=column)
                .join(tables(parent_table).select(column), column, "left_anti")
            )

        def count_orphans(tables: TableResolver) -> DataFrame:
            return find_unmatched_keys(
                tables(self.table), tables(parent_table), [column]
            )

        self.checks.append(
            TableCheck("relationship", self.table, column, find_orphans, count_orphans)
        )
        return self

    def non_empty(self, column: str) -> "Expect":
        """Expect the column to contain at least one non-null value."""

        def flag_empty_column(df: DataFrame, _: TableResolver) -> DataFrame:
            return df.agg(F.count(column).alias("value_count")).filter(
                "value_count = 0"
            )

        return self._table_check("non_empty", column, flag_empty_column)

    def disjoint_ranges(
        self, start_col: str, end_col: str, within: str, row_id: str
    ) -> "Expect":
        """Expect no overlapping ranges: in each `within` group, a range must end before the next one starts."""
        return self._table_check(
            "disjoint_ranges",
            f"{start_col},{end_col}",
            lambda df, _: find_overlapping_ranges(
                df, start_col, end_col, within, row_id
            ),
        )

    def _table_check(
        self,
        test_name: str,
        column: str,
        find_violations: Callable[[DataFrame, TableResolver], DataFrame],
    ) -> "Expect":
        self.checks.append(
            TableCheck(
                test_name,
                self.table,
                column,
                lambda tables: find_violations(tables(self.table), tables),
            )
        )
        return self


class QualityGate:
    """A suite of checks bound to the tables they validate."""

    def __init__(self, expectations: Iterable[Expect], tables: TableResolver):
        self.checks = [
            check for expectation in expectations for check in expectation.checks
        ]
        self.tables = tables

    def results(self) -> DataFrame:
        """Return one row per check, whether it passed or failed. `checked_rows` is set only for row-level checks.

        All row-level checks on a table are evaluated in a single scan.
        """
        row_check_exprs = defaultdict(list)
        count_dfs = []
        for index, check in enumerate(self.checks):
            if isinstance(check, RowCheck):
                row_check_exprs[check.table_name].append(
                    f"struct({index} AS number, count_if({check.where}) AS checked_rows, "
                    f"count_if({check.is_broken}) AS violation_count)"
                )
            elif check.tally:
                occurrences_df = check.tally(self.tables)
                count_dfs.append(
                    occurrences_df.selectExpr(
                        f"{index} AS number", "occurrences AS violation_count"
                    )
                )
            else:
                count_dfs.append(
                    check.violations(self.tables).selectExpr(
                        f"{index} AS number", "1L AS violation_count"
                    )
                )
        for name, struct_exprs in row_check_exprs.items():
            totals_df = self.tables(name).selectExpr(
                f"array({', '.join(struct_exprs)}) AS counts"
            )
            count_dfs.append(totals_df.select(F.inline("counts")))

        metadata_df = literal_table(
            count_dfs[0].sparkSession,
            "number int, test_name string, table_name string, column_name string, checked_rows bigint",
            [
                (index, c.test_name, c.table_name, c.column_name, None)
                for index, c in enumerate(self.checks)
            ],
        )
        violation_count = F.coalesce(F.sum("violation_count"), F.lit(0))
        return (
            union_by_name([metadata_df, *count_dfs])
            .groupBy("number")
            .agg(
                *(F.max(name).alias(name) for name in metadata_df.columns[1:]),
                violation_count.alias("violation_count"),
                (violation_count == 0).alias("passed"),
            )
            .drop("number")
        )

    def violations(
        self, test_name: str, table_name: str, column_name: str | None = None
    ) -> DataFrame:
        """Return the rows that violate one check. `column_name` is only needed when several checks match."""
        candidates = [
            check
            for check in self.checks
            if (check.test_name, check.table_name) == (test_name, table_name)
        ]
        matches = [
            check for check in candidates if column_name in (None, check.column_name)
        ]
        if len(matches) != 1:
            raise LookupError(
                f"{len(matches)} checks match {test_name} on {table_name}, column {column_name}"
            )
        return matches[0].violations(self.tables)


def find_overlapping_ranges(
    df: DataFrame, start_col: str, end_col: str, within: str, row_id: str
) -> DataFrame:
    """Return ranges that end on or after the next start in their group, with `next_id` and `next_start`."""
    ranges_df = df.select(row_id, within, start_col, end_col)
    with_next_df = with_next_row(
        ranges_df,
        [within],
        [start_col, end_col, row_id],
        next_id=row_id,
        next_start=start_col,
    )
    return with_next_df.filter(F.col(end_col) >= F.col("next_start"))


def _find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def _sql_literal(value: str | bool) -> str:
    if isinstance(value, bool):
        return str(value)
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
