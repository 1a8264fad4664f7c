import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif

from termloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import configured, sorted_rows, table


def compute_shard_positions(sizes: list[int], n_shards: int) -> list[tuple[int, int]]:
    positions = []
    shard_counts = Counter()
    offset = 0
    total = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total)
        positions.append((shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += size
    return positions


@pytest.mark.parametrize("unit", [1, 10**13])
def test_shards_are_contiguous_and_balanced(spark, as_if_large, unit):
    sizes = [size * unit for size in random.Random(0).choices(range(1, 200), k=2000)]
    docs = table(spark, "doc_id long, n long", list(enumerate(sizes))[::-1])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        actual = sorted_rows(assign_shards(docs, 13, col("n")))
    assert [row[2:] for row in actual] == compute_shard_positions(sizes, 13)
    for shard in range(13):
        assert abs(
            sum(row[1] for row in actual if row[2] == shard) - sum(sizes) / 13
        ) <= max(sizes)


def test_assigns_a_slot_to_every_edge_case_row(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", nullif("doc_id", lit(0))
    )
    sharded = assign_shards(
        add_conflicting_columns(docs.union(docs), "shard", "slot", "size"), 40
    )
    sizes = [
        len((text or "").encode()) + 16 for text in EDGE_CASE_TEXTS for _ in range(2)
    ]
    assert sorted_rows(sharded.select("shard", "slot")) == compute_shard_positions(
        sizes, 40
    )
    assert_conflicting_columns_preserved(sharded)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(documents(spark, ["same"] * 6), f"{tmp_path}/out", 3)
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/out/shard=1")) == [
        (2, "same", 0),
        (3, "same", 1),
    ]
