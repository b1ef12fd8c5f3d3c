"""Compare two snapshots of a table by matching their rows on a key. All comparisons are null-safe."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.numbers import zero_if_null
from rentroll.operators.combine import union_by_name

FLOAT_TOLERANCE = 1e-9
_FLOAT_TYPES = ("float", "double")


class SchemaMismatchError(ValueError):
    """Raised when two snapshots differ in column names, order or types."""


def compare_snapshots(
    baseline: DataFrame,
    candidate: DataFrame,
    keys: Sequence[str],
    tolerance: float = FLOAT_TOLERANCE,
) -> DataFrame:
    """Return a single-row summary of the differences between two snapshots.

    A key is mismatched if its row counts differ or any value differs. Floating-point values are compared
    within `tolerance`, and all others exactly. `float_gaps` maps each floating-point column to its largest
    absolute difference. If the schemas differ, the common columns are still compared.
    """
    common_dtypes = [column for column in baseline.dtypes if column in candidate.dtypes]
    float_diffs = {
        name: _abs_difference(name)
        for name, dtype in common_dtypes
        if dtype in _FLOAT_TYPES
    }
    mismatch_conditions = [
        (
            _differs(name) & F.coalesce(float_diffs[name] > tolerance, F.lit(True))
            if name in float_diffs
            else _differs(name)
        )
        for name, _ in common_dtypes
    ]
    is_mismatched = reduce(
        or_, mismatch_conditions, F.expr("baseline_rows != candidate_rows")
    )
    max_diff_entries = [
        item
        for name, diff in float_diffs.items()
        for item in (F.lit(name), zero_if_null(F.max(diff)))
    ]
    float_gaps = F.create_map(*max_diff_entries).cast("map<string,double>")
    common_columns = [name for name, _ in common_dtypes]
    return _join_snapshots(
        baseline.select(common_columns), candidate.select(common_columns), keys
    ).agg(
        zero_if_null(F.sum("baseline_rows")).alias("baseline_rows"),
        zero_if_null(F.sum("candidate_rows")).alias("candidate_rows"),
        F.lit(baseline.dtypes == candidate.dtypes).alias("schema_equal"),
        F.count_if(is_mismatched).alias("mismatched_rows"),
        zero_if_null(F.array_max(F.map_values(float_gaps))).alias("max_float_gap"),
        float_gaps.alias("float_gaps"),
    )


def changed_values(
    baseline: DataFrame,
    candidate: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per key and column whose value differs, treating a missing row as all nulls.

    The compared columns must have the same type, and the snapshots must have the same schema.
    """
    if baseline.dtypes != candidate.dtypes:
        raise SchemaMismatchError(
            f"The baseline has {baseline.dtypes}, but the candidate has {candidate.dtypes}"
        )
    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"baseline.{name}").alias("baseline_value"),
            F.col(f"candidate.{name}").alias("candidate_value"),
        )
        for name in columns
    ]
    change_type = (
        F.when(F.col("baseline").isNull(), "added")
        .when(F.col("candidate").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        _join_snapshots(
            baseline.select(*keys, *columns), candidate.select(*keys, *columns), keys
        )
        .select(
            *keys, change_type.alias("change_type"), F.inline(F.array(*value_pairs))
        )
        .filter("baseline_value IS DISTINCT FROM candidate_value")
        .select(
            *keys, "column_name", "change_type", "baseline_value", "candidate_value"
        )
    )


def _join_snapshots(
    baseline: DataFrame, candidate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return, per key, each snapshot's row as a struct (null if missing) and its row count."""
    snapshots = {"baseline": baseline, "candidate": candidate}
    return (
        union_by_name(
            df.select(*keys, F.struct("*").alias(side))
            for side, df in snapshots.items()
        )
        .groupBy(*keys)
        .agg(
            *(F.max(side).alias(side) for side in snapshots),
            *(F.count(side).alias(f"{side}_rows") for side in snapshots),
        )
    )


def _differs(name: str) -> Column:
    return F.expr(f"baseline.`{name}` IS DISTINCT FROM candidate.`{name}`")


def _abs_difference(name: str) -> Column:
    return F.when(
        _differs(name), F.expr(f"abs(baseline.`{name}` - candidate.`{name}`)")
    )
