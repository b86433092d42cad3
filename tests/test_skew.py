"""Tests that skew-aware operators match standard windows and joins and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from rowtide.operators import sequence
from rowtide.operators.quantiles import percentile_expr, rank_values
from rowtide.operators.rows import top_per_group
from rowtide.operators.skew import HOT_KEY_ROWS_CONF, join_lookups
from tests.builders import (
    LARGE_TABLE_CONF,
    configured,
    create_df,
    get_physical_plan,
    collect_sorted,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    groups = ["hot"] * 8 + [None] * 6 + list("abcdefghij")
    rows = [
        (
            rng.choice(groups),
            rng.choice([None, 1, 2]),
            n,
            rng.choice([None, -3, 0, 4, 9]),
        )
        for n in range(600)
    ]
    return create_df(spark, "g string, t int, n int, v int", rows)


@pytest.fixture
def fixed_partitions(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield


def largest_task_share(df, column):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count_if(col(column) >= 0))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("group", [["g"], []])
def test_sliced_window_measures_match_standard_windows(skewed, tiny_slices, group):
    window_spec = f"{'PARTITION BY g' if group else ''} ORDER BY t, n"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sparse_expr = "IF(n % 97 = 0, n, NULL)"
    cases = {
        "prior": (sequence.previous("v"), f"lag(v) OVER ({window_spec})"),
        "upcoming": (sequence.next_value("v"), f"lead(v) OVER ({window_spec})"),
        "last_rare": (
            sequence.last_before(sparse_expr),
            f"last({sparse_expr}, true) {over_preceding}",
        ),
        "highest": (sequence.max_before("v * n"), f"max(v * n) {over_preceding}"),
        "lowest": (sequence.min_before("v * n"), f"min(v * n) {over_preceding}"),
        "so_far": (sequence.sum_before("v"), f"coalesce(sum(v) {over_preceding}, 0)"),
        "others": (
            sequence.sum_of_others("n + 1"),
            f"sum(n + 1) OVER ({window_spec.split('ORDER')[0]}) - n - 1",
        ),
    }
    sliced_df = sequence.with_window_measures(
        skewed,
        group,
        ["t", "n"],
        **{name: measure for name, (measure, _) in cases.items()},
    )
    assert_same_rows(
        sliced_df,
        skewed.selectExpr(
            "*", *(f"{expr} AS {name}" for name, (_, expr) in cases.items())
        ),
    )


def test_hot_key_with_identical_rows_is_distributed_across_tasks(
    spark, fixed_partitions
):
    df = spark.range(200_000).selectExpr("1 AS k", "1 AS t")
    numbered_df = sequence.with_window_measures(
        df, ["k"], ["t"], earlier=sequence.sum_before("1")
    )
    assert collect_sorted(numbered_df, "count(DISTINCT earlier)", "max(earlier)") == [
        (200_000, 199_999)
    ]
    assert largest_task_share(numbered_df, "earlier") < 0.35


def test_plan_stays_small_with_thousands_of_slices(spark):
    df = spark.range(200_000).selectExpr("1 AS k", "id")
    with configured(spark, {HOT_KEY_ROWS_CONF: "60"}):
        numbered_df = sequence.with_window_measures(
            df, ["k"], ["id"], earlier=sequence.sum_before("1")
        )
    assert 14 <= get_physical_plan(numbered_df).count("<= _place") <= 30
    assert numbered_df.filter("earlier = id").count() == 200_000


def test_hot_join_key_is_distributed_across_tasks(spark, fixed_partitions):
    df = spark.range(200_000).selectExpr("id", "IF(id % 10 = 0, id, 7) AS k")
    joined_df = join_lookups(
        df,
        {"k": spark.range(200_000).selectExpr("id AS k", "id AS found")},
        spread_by="id",
    )
    assert joined_df.filter("found = k").count() == 200_000
    assert largest_task_share(joined_df, "found") < 0.35


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_standard_join(spark, skewed, tiny_slices, how):
    lookup_df = create_df(
        spark, "g string, found int", [("hot", 1), ("a", 2), ("unused", 3), (None, 4)]
    )
    assert_same_rows(
        join_lookups(skewed, {"g": lookup_df}, "n", how),
        skewed.join(lookup_df, "g", how),
    )


def test_as_of_join_matches_latest_version_at_or_before_probe_time(spark, tiny_slices):
    versions = [
        ("a", 1, 0, "first"),
        ("a", 5, 1, "tied"),
        ("a", 5, 2, None),
        ("a", None, 3, "x"),
        (None, 1, 4, "x"),
    ]
    probes_df = create_df(
        spark,
        "k string, t int",
        [("a", 0), ("a", 4), ("a", 5), ("a", None), (None, 9), ("b", 9)] * 5,
    )
    history_df = create_df(spark, "k string, t int, n int, v string", versions)
    joined_df = sequence.as_of_join(probes_df, history_df, "k", "t", ["n"], "version")
    assert joined_df.count() == 30
    assert set(
        collect_sorted(joined_df.filter("version IS NOT NULL"), "k", "t", "version.v")
    ) == {("a", 4, "first"), ("a", 5, None)}


def test_percentiles_are_exact(skewed, tiny_slices):
    ranked_df = rank_values(skewed.selectExpr("g", "v * n AS x"), ["g"], "x")
    p90_by_group = dict(
        ranked_df.groupBy("g").agg(F.expr(percentile_expr("x", 90))).collect()
    )
    for group, values in (
        skewed.groupBy("g").agg(F.expr("sort_array(collect_list(v * n))")).collect()
    ):
        assert p90_by_group[group] == values[-(-9 * len(values) // 10) - 1]


def test_top_per_group_rejects_limit_above_window_group_limit_threshold(skewed):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_group(skewed, ["g"], "n", 5000, "position")
