"""Test the generic operators against brute-force results on synthetic data with a skewed key distribution."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rentroll import Selection
from rentroll.operators import combine
from rentroll.operators.asof import join_latest_before, with_totals_before
from rentroll.operators.chains import find_roots
from rentroll.operators.combine import count_rows, literal_table, with_group_totals
from rentroll.operators.intervals import count_coverage, remove_overlaps
from rentroll.operators.ranking import exact_quantile, number_rows, with_next_row
from rentroll.operators.running import with_running_maxima, with_running_sums
from rentroll.operators.snapshots import (
    SchemaMismatchError,
    changed_values,
    compare_snapshots,
)
from tests.comparison import collect_by_key, collect_sorted_rows

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", None]
DAY = date(2026, 1, 1)


@pytest.fixture
def scores(spark, settings):
    """Return (id, key, value) rows with many ties and their DataFrame; disable AQE coalescing so sorts span partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [(n, rng.choice(SKEWED_KEYS), rng.randrange(5)) for n in range(400)]
    return rows, literal_table(
        spark, "id int, key string, value int", rows
    ).repartition(4)


def test_number_rows_is_consecutive_across_partitions(scores):
    rows, df = scores
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    ranked_df = number_rows(df, "rank", [F.desc("value"), "id"])
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_by_key(ranked_df, "id", "rank") == {
        row[0]: rank for rank, row in enumerate(sorted_rows, 1)
    }


def test_number_rows_restarts_in_each_group_including_null(scores):
    rows, df = scores
    expected = {
        n: sum(k == key and (v, m) <= (value, n) for m, k, v in rows)
        for n, key, value in rows
    }
    assert (
        collect_by_key(
            number_rows(df, "rank", ["value", "id"], within=["key"]), "id", "rank"
        )
        == expected
    )


def test_number_rows_handles_empty_input(scores):
    assert (
        number_rows(scores[1].filter("id < 0"), "rank", ["id"], within=["key"]).count()
        == 0
    )


def test_next_row_stays_within_its_group(scores):
    rows, df = scores
    expected = {}
    for key in ("hot", "a", "b"):
        ids = [n for _, n in sorted((value, n) for n, k, value in rows if k == key)]
        expected |= dict(zip(ids, ids[1:], strict=False))
    assert (
        collect_by_key(
            with_next_row(df, ["key"], ["value", "id"], follower="id"), "id", "follower"
        )
        == expected
    )


def test_exact_quantile_rounds_rank_up(spark):
    rows = [
        (size, 10 * n, 100 * size + n)
        for size in range(1, 12)
        for n in range(1, size + 1)
    ]
    df = literal_table(spark, "size int, value int, id int", rows)
    quantiles_df = exact_quantile(df, ["size"], "value", Fraction(2, 5), "id")
    assert collect_by_key(quantiles_df, "size", "value") == {
        size: 10 * math.ceil(Fraction(2 * size, 5)) for size in range(1, 12)
    }


def test_group_totals_treat_null_as_a_group(scores):
    rows, df = scores
    group_sizes = Counter(key for _, key, _ in rows)
    totals_df = with_group_totals(df, ["key"], size=F.count("*"))
    assert collect_by_key(totals_df, "id", "size") == {
        n: group_sizes[key] for n, key, _ in rows
    }


def test_count_rows_includes_empty_tables(scores):
    counts_df = count_rows({"all": scores[1], "none": scores[1].limit(0)})
    assert collect_by_key(counts_df, "table_name", "row_count") == {
        "all": 400,
        "none": 0,
    }


@pytest.mark.parametrize("bound", [0, 2], ids=["shuffled", "broadcast"])
def test_rows_with_keys_filters_with_shuffle_and_broadcast_joins(
    spark, scores, monkeypatch, bound
):
    monkeypatch.setattr(combine, "BROADCAST_ENTRIES", bound)
    _, df = scores
    matched_df = combine.rows_with_keys(
        df, literal_table(spark, "key string", [("hot",), ("hot",), (None,)])
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        df.filter("key = 'hot'")
    )
    assert (
        "broadcast" in matched_df._jdf.queryExecution().analyzed().toString()
    ) == bool(bound)


def test_coverage_counts_each_key_once_per_day(spark):
    rng = random.Random(2)
    intervals = [
        (rng.choice(SKEWED_KEYS[:-1]), start, start + rng.randrange(-1, 4))
        for start in rng.choices(range(60), k=50)
    ]
    df = literal_table(
        spark,
        "site int, key string, first_day date, last_day date",
        [
            (1, key, DAY + timedelta(start), DAY + timedelta(end))
            for key, start, end in intervals
        ],
    )
    counts = count_coverage(
        ["site"], ranges=df, distinct_keys=remove_overlaps(df, ["site", "key"])
    ).collect()
    for day in range(65):
        active_keys = [key for key, start, end in intervals if start <= day <= end]
        actual = [
            (c.ranges, c.distinct_keys)
            for c in counts
            if c.first_day <= DAY + timedelta(day) <= c.last_day
        ]
        assert (actual or [(0, 0)]) == [(len(active_keys), len(set(active_keys)))]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(3)
    lookback = timedelta(hours=36)

    def generate_timestamped_rows(row_count):
        start = datetime(2026, 3, 1)
        return [
            (n, rng.choice(SKEWED_KEYS), start + timedelta(hours=6 * rng.randrange(80)))
            for n in range(row_count)
        ]

    left_rows = generate_timestamped_rows(300)
    events = generate_timestamped_rows(80)
    expected = {}
    for n, key, row_ts in left_rows:
        candidates = [
            (row_ts - event_ts, m)
            for m, k, event_ts in events
            if key and k == key and timedelta(0) < row_ts - event_ts <= lookback
        ]
        if candidates:
            expected[n] = min(candidates)[1]
    matched_df = join_latest_before(
        literal_table(spark, "id int, key string, asked timestamp_ntz", left_rows),
        literal_table(spark, "event int, key string, happened timestamp_ntz", events),
        keys=["key"],
        row_time="asked",
        event_time="happened",
        event_id="event",
        within=lookback,
    )
    assert collect_by_key(matched_df, "id", "event") == expected


def test_totals_before_exclude_current_day(scores):
    rows, df = scores
    totals_df = with_totals_before(
        df, df.selectExpr("key", "value", "id AS total"), "key", "value"
    )
    expected = {
        n: sum(m for m, k, v in rows if key and k == key and v < value)
        for n, key, value in rows
    }
    assert collect_by_key(totals_df, "id", "total") == expected


def test_find_roots_handles_deep_chains_and_high_fan_out(spark):
    chain = {n: n - 1 for n in range(1, 150)}
    branches = {n: 70 for n in range(200, 300)} | {501: 500}
    roots_df = find_roots(
        literal_table(spark, "child int, parent int", (chain | branches).items()),
        "child",
        "parent",
    )
    expected = (
        {n: (0, n) for n in chain}
        | {n: (0, 71) for n in range(200, 300)}
        | {501: (500, 1)}
    )
    assert collect_by_key(roots_df, "child", "root", "depth") == expected


def test_find_roots_raises_on_cycle(spark):
    edges_df = literal_table(
        spark, "child int, parent int", [(1, 2), (2, 3), (3, 1), (5, 4)]
    )
    with pytest.raises(ValueError, match="3 rows reach no root"):
        find_roots(edges_df, "child", "parent")


def test_portfolio_month_is_resolved_before_property_filter(spark):
    months = [("sold", "2026-01-01"), ("kept", "2026-02-01"), ("kept", "2026-04-01")]
    mart_df = literal_table(spark, "property_id string, month date", months)
    selection = Selection(date(2026, 3, 15), ["sold", "sold", "x' OR 1=1 --"])
    assert collect_sorted_rows(selection.portfolio_month(mart_df, "month")) == []
    assert collect_sorted_rows(selection.own_month(mart_df, "month")) == [
        ("sold", date(2026, 1, 1))
    ]
    assert Selection(property_ids=mart_df.limit(0)).properties(mart_df).count() == 3
    assert selection.properties(mart_df.select("month")).count() == 3


def test_snapshot_comparison_reports_all_mismatches(spark):
    schema = "key string, amount int, rate double"
    value_pairs = {
        None: ((1, 1.0), (1, 1.0)),
        "near": ((1, 1.0), (1, 1 + 5e-10)),
        "far": ((1, 1.0), (1, 1 + 2e-9)),
        "filled": ((1, None), (1, 0.0)),
        "n": ((1, 0.0), (2, 0.0)),
    }
    baseline_df = literal_table(
        spark, schema, [(key, *old) for key, (old, _) in value_pairs.items()]
    )
    candidate_df = literal_table(
        spark,
        schema,
        [(key, *new) for key, (_, new) in value_pairs.items()] + [("new", None, None)],
    )
    summary = compare_snapshots(baseline_df, candidate_df, ["key"]).first()
    assert summary[:4] == (5, 6, True, 4)
    assert summary.max_float_gap == summary.float_gaps["rate"] == pytest.approx(2e-9)
    assert collect_sorted_rows(
        changed_values(baseline_df, candidate_df, ["key"], ["amount"])
    ) == [("n", "amount", "changed", 1, 2)]

    reordered_df = baseline_df.select("key", "rate", "amount")
    assert compare_snapshots(baseline_df, reordered_df, ["key"]).first()[2:4] == (
        False,
        0,
    )
    with pytest.raises(SchemaMismatchError):
        changed_values(baseline_df, reordered_df, ["key"], ["amount"])


@pytest.mark.parametrize(
    ("operator", "total"), [(with_running_sums, sum), (with_running_maxima, max)]
)
def test_running_aggregates_accumulate_across_partitions(
    spark, settings, operator, total
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, f"k{n % 9}"]),
            rng.choice([None, n % 50 - 9]),
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "id int, key string, value int")
    actual = (
        operator(df, ["key"], ["id"], so_far="value")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    def compute_expected(row_id, key):
        window_values = [
            value
            for _, row_key, value in rows[: row_id + 1]
            if row_key == key and value is not None
        ]
        return total(window_values) if window_values else None

    assert sorted((row.id, row.so_far) for row in actual) == [
        (n, compute_expected(n, key)) for n, key, _ in rows
    ]
    assert len({row.task for row in actual if row.key == "hot"}) > 1
