"""Verify that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from itertools import accumulate
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snaplake.operators.ordering import (
    group_medians,
    sort_balanced,
    with_row_number,
    with_lag,
    with_cumulative_share,
)
from snaplake.operators.skew import (
    KeySample,
    find_hot_keys,
    estimate_join_tasks,
    many_to_many_join,
    salted_join,
    with_group_totals,
)
from snaplake.session import CHECKPOINT_DIR_SETTING, TASK_ROWS_SETTING, shared_folder
from tests.support import (
    assert_rows_equal,
    make_df,
    get_max_partition_fraction,
    get_physical_plan,
    count_rows_read,
    settings,
    spark_events,
)


@pytest.fixture
def rows(spark):
    """Return 6,000 rows in eight partitions: half with the key `hot`, a sixth with a null key, the rest with rare keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 499) END AS key"
    return spark.range(6000, numPartitions=8).selectExpr(
        key_expr, "id", "double(id * 7919 % 1009) AS value"
    )


@pytest.fixture
def wide(spark, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


def test_find_hot_keys_returns_only_skewed_keys(rows, wide):
    hot_keys = find_hot_keys(rows, ["key"])
    assert_rows_equal(
        rows.filter(hot_keys.contains()).select("key", hot_keys.ways()).distinct(),
        [("hot", 16), (None, 8)],
    )


def test_find_hot_keys_skips_sampling_for_small_input(spark, rows):
    assert not find_hot_keys(
        rows.filter(F.assert_true(F.col("id") < 0).isNull()), ["key"]
    )


def test_key_sample_provides_row_count_and_hot_keys_for_all_key_sets_in_one_scan(
    spark, rows, wide, tmp_path
):
    rows, key_sets = rows.withColumn("early", F.least("id", F.lit(4000))), (
        ["key"],
        ["early"],
        ["key", "early"],
    )
    sample = KeySample(rows, *key_sets)
    with spark_events(spark, tmp_path / "events") as events:
        row_count = sample.most_rows()
        hot_keys = [find_hot_keys(rows, keys, sample=sample) for keys in key_sets]
    assert count_rows_read(events) == row_count == 6000
    assert all(hot_keys) and hot_keys == [
        find_hot_keys(rows, keys) for keys in key_sets
    ]


def test_shared_sample_finds_more_hot_keys_than_shuffle_partitions(spark, as_if_huge):
    df = spark.range(4000, numPartitions=2).selectExpr("id % 20 AS key")
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        sample = KeySample(df, ["key"])
        assert estimate_join_tasks(df, sample=sample) == 40
        assert list(find_hot_keys(df, ["key"], 40, sample).spread.values()) == [4] * 20


def test_sampled_task_estimate_is_at_least_count_based_estimate(spark):
    df = spark.range(200_000, numPartitions=4)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: "5000"}
    ):
        assert (
            estimate_join_tasks(df)
            == 40
            <= estimate_join_tasks(df, sample=KeySample(df, ["id"]))
            <= 46
        )
        empty_df = df.filter("id < 0")
        assert estimate_join_tasks(empty_df, sample=KeySample(empty_df, ["id"])) == 0


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, wide, how):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
        "key string, extra int",
    )
    salted_df = salted_join(rows, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows_equal(salted_df, rows.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_duplicate_rows(spark, rows, wide):
    duplicates_df = rows.select("key")
    lookup_df = rows.groupBy("key").count()
    assert (
        get_max_partition_fraction(duplicates_df.join(lookup_df, "key", "left")) >= 0.5
    )
    assert (
        get_max_partition_fraction(
            salted_join(duplicates_df, lookup_df, ["key"], "left")
        )
        < 0.3
    )


def test_salted_join_distributes_hot_key_from_single_partition(spark, rows, wide):
    assert (
        get_max_partition_fraction(
            salted_join(rows.coalesce(1), rows.groupBy("key").count(), ["key"], "left")
        )
        < 0.3
    )


def test_salt_is_deterministic_regardless_of_row_order(rows, wide):
    hot_keys = find_hot_keys(rows, ["key"])
    assert_rows_equal(
        hot_keys.split(rows.sortWithinPartitions("value"), "salt"),
        hot_keys.split(rows, "salt").collect(),
    )


def test_many_to_many_join_salts_hot_keys_on_both_sides(spark, rows, wide):
    key_expr = (
        "CASE WHEN id < 12 THEN 'hot' WHEN id < 200 THEN '3' ELSE string(id) END AS key"
    )
    right_df = spark.range(240, numPartitions=2).selectExpr(key_expr, "id AS other")
    joined_df = many_to_many_join(rows, right_df, ["key"])
    assert "_left_salt" in get_physical_plan(
        joined_df
    ) and "_right_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, rows.join(right_df, "key").collect())
    assert get_max_partition_fraction(joined_df) < 0.3


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, rows, ["key"], "full")


def test_with_group_totals_matches_window_sum_without_skew(rows, wide):
    totals_df = with_group_totals(rows, ["key"], {"total": F.sum("value")})
    assert_rows_equal(
        totals_df,
        rows.withColumn(
            "total", F.sum("value").over(Window.partitionBy("key"))
        ).collect(),
    )
    assert get_max_partition_fraction(totals_df) < 0.15


def test_with_lag_matches_window_lag_without_skew(rows, wide):
    lagged_df = with_lag(rows, ["key"], "id", {"before": "value"})
    window_lag = F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    assert_rows_equal(lagged_df, rows.withColumn("before", window_lag).collect())
    assert get_max_partition_fraction(lagged_df) < 0.15


def test_group_medians_are_exact(rows, any_size):
    values_by_key = {}
    for key, _, value in rows.collect():
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, len(values), median_low(values), median_high(values))
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(group_medians(rows, ["key"], "value"), expected)


def test_row_numbers_are_consecutive_and_ties_span_partitions(rows, wide):
    order_by = [F.desc_nulls_last("key")]
    numbered_df = with_row_number(rows.select("key"), order_by)
    assert_rows_equal(
        numbered_df,
        [
            (key, n)
            for n, (key,) in enumerate(
                rows.select("key").orderBy(order_by).collect(), start=1
            )
        ],
    )
    assert get_max_partition_fraction(numbered_df) < 0.15
    assert get_max_partition_fraction(sort_balanced(rows, order_by)) < 0.15


def test_cumulative_share_is_monotonic_and_ends_at_one(spark, wide):
    rng = Random(0)
    amounts = sorted((10 ** rng.uniform(-12, 12) for _ in range(3000)), reverse=True)
    shares_df = with_cumulative_share(
        make_df(spark, [(a,) for a in amounts], "amount double"),
        [F.desc("amount")],
        "amount",
    )
    shares = [row.cumulative_share for row in shares_df.orderBy("position").collect()]
    assert shares == sorted(shares)
    assert shares[-1] == 1
    assert shares == pytest.approx(
        [running_total / sum(amounts) for running_total in accumulate(amounts)]
    )


def test_shared_folder_uses_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}.get
    )
    assert shared_folder(spark) == "hdfs:///shared"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(spark)


def test_cumulative_share_accumulates_across_arrow_batches_and_skips_nulls(
    spark, as_if_huge
):
    df = make_df(
        spark,
        [(key, None if key % 2 else 1.0) for key in range(200)],
        "key int, amount double",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        shares_df = with_cumulative_share(df, ["key"], "amount").select(
            "position", "cumulative_share"
        )
        assert sorted(shares_df.collect()) == [
            (key + 1, (key // 2 + 1) / 100) for key in range(200)
        ]
