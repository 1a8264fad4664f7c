"""Join and ordering operators produce exact results and balanced partitions under data skew."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, spark_partition_id, when

from termloom.operators.joins import attach, fits_broadcast
from termloom.operators.ordering import PositionedRows, SortedRows
from termloom.settings import BROADCAST_BYTES
from tests.support import configured, get_physical_plan, rows, sorted_rows, table

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows have key 0 and positions span many range buckets."""
    key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 50)
    return (
        spark.range(N_ROWS)
        .select(key, col("id") * 1000, col("id") % 7)
        .toDF("key", "position", "value")
    )


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[0] for row in rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def compute_with_plain_window(df, window_expr):
    return sorted_rows(
        df.withColumn(
            "result", window_expr.over(Window.partitionBy("key").orderBy("position"))
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    left = skewed.union(
        table(spark, "key long, position long, value long", [(None, 0, 0)])
    )
    labels = [(0, "hot"), (0, "again"), (3, "cold"), (99, "unused"), (None, "null")]
    lookup = table(spark, "key long, label string", labels)
    assert sorted_rows(attach(left, lookup, "key", how)) == sorted_rows(
        left.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    with configured(spark, {"spark.sql.shuffle.partitions": 16}):
        assert (
            largest_partition_share(attach(skewed, spark.range(50).toDF("key"), "key"))
            < 0.2
        )


def test_broadcast_depends_on_measured_table_size(spark, skewed):
    lookup = table(
        spark,
        "key long, wide array<struct<text: string>>",
        [(key, [("x" * 1000,)]) for key in range(10)],
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES.key: 5000}
    ):
        assert not fits_broadcast(lookup)
        assert "SortMergeJoin" in get_physical_plan(attach(skewed, lookup, "key"))
        assert "SortMergeJoin" not in get_physical_plan(
            attach(skewed, lookup.select("key"), "key")
        )


def test_row_numbers_are_consecutive_and_ordered_across_partitions(skewed, as_if_large):
    numbered_df = SortedRows(skewed, ["key", desc("position")]).numbered("number")
    expected = sorted(rows(skewed), key=lambda row: (row[0], -row[1]))
    assert rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    ]
    assert largest_partition_share(numbered_df) < 0.4


def test_running_totals_spread_hot_key_across_partitions(skewed, as_if_large):
    totals_df = SortedRows(skewed, ["position"], within=["key"]).with_totals(
        {"result": col("value")}
    )
    assert rows(totals_df) == compute_with_plain_window(skewed, F.sum("value"))
    assert largest_partition_share(totals_df) < 0.4


def test_running_totals_by_position_spread_hot_key_across_partitions(
    skewed, as_if_large
):
    totals_df = PositionedRows(skewed, ["key"], col("position")).with_totals(
        {"result": col("value")}
    )
    assert sorted_rows(totals_df) == compute_with_plain_window(skewed, F.sum("value"))
    assert largest_partition_share(totals_df) < 0.4


def test_lag_crosses_bucket_boundaries(skewed, as_if_large):
    lagged_df = PositionedRows(skewed, ["key"], col("position")).with_previous(
        "value", "result"
    )
    assert sorted_rows(lagged_df) == compute_with_plain_window(skewed, lag("value"))
    assert largest_partition_share(lagged_df) < 0.4


def test_hot_key_detection_does_not_shuffle_all_keys(
    spark, skewed, as_if_large, written_plans
):
    assert attach(skewed, spark.range(2000).toDF("position"), "position").count() == 2
    assert not any(
        "hashpartitioning(position" in plan for plan in written_plans.values()
    )


def test_salted_join_matches_int_and_long_keys(spark, skewed, as_if_large):
    lookup = table(spark, "key int", [(0,), (3,)])
    assert sorted_rows(attach(skewed, lookup, "key")) == sorted_rows(
        skewed.join(lookup, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_of_large_lookup_are_still_broadcast(
    spark, skewed, written_plans, how
):
    left = skewed.union(
        table(spark, "key long, position long, value long", [(None, 0, 0)])
    )
    labels = [
        (0, "again"),
        (None, "null"),
        *((key, "x" * 100) for key in range(0, 100, 2)),
    ]
    lookup = table(spark, "key int, label string", labels)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES.key: 1000}
    ):
        assert sorted_rows(attach(left, lookup, "key", how)) == sorted_rows(
            left.join(lookup, "key", how)
        )
    materialized_dfs = (
        df for df in map(spark.read.parquet, written_plans) if "position" in df.columns
    )
    assert min(df.count() for df in materialized_dfs) < N_ROWS / 3
