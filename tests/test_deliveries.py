from datetime import datetime, timezone

from pyspark.sql.functions import col, lit, spark_partition_id

from termloom.operators import deliveries
from termloom.streaming.indexes import LineIndexStream
from tests.support import sorted_rows, table

LINES_SCHEMA = (
    "folder string, doc string, byte_offset long, text string, arrived_at timestamp"
)
NOON = datetime(2025, 1, 6, 12, tzinfo=timezone.utc)


def test_deduplication_shuffles_only_lines_with_duplicate_keys(spark, monkeypatch):
    key_columns = {"folder": lit("f"), "doc": lit("d"), "byte_offset": col("id") % 190}
    lines = (
        spark.range(-200, 200, 1, 2)
        .filter("id >= 0")
        .withColumns(key_columns)
        .drop("id")
    )
    seen_keys = table(
        spark,
        "folder string, doc string, byte_offset long",
        [("f", "d", 0), ("f", "d", 189)],
    )
    new_lines = sorted_rows(
        deliveries.distinct_lines(lines, seen_keys).select(
            "byte_offset", spark_partition_id() != 1
        )
    )
    assert new_lines == [(offset, offset < 10) for offset in range(1, 189)]
    monkeypatch.setattr(deliveries, "_CELLS", 1)
    assert sorted_rows(deliveries.distinct_lines(lines, seen_keys)) == [
        ("f", "d", offset) for offset in range(1, 189)
    ]


def test_postings_accumulate_across_batches_and_ignore_duplicates(
    spark, tmp_path, either_plan
):
    batches = [
        [("a", 0, "cat dog"), ("a", 0, "cat dog"), ("b", 0, "cat cat"), ("b", 8, None)],
        [
            ("a", 0, "cat dog"),
            ("a", 8, "cat dog"),
            ("a", 2**40, "cat"),
            ("b", 0, "cat cat"),
            ("c", 0, "elk"),
        ],
    ]
    job = LineIndexStream(spark, str(tmp_path))
    for batch_id, lines in enumerate([*batches, batches[-1]]):
        job.store(
            table(spark, LINES_SCHEMA, [("f", *line, NOON) for line in lines]), batch_id
        )
    assert sorted_rows(job.result()) == [
        ("cat", "a", 3),
        ("cat", "b", 2),
        ("dog", "a", 2),
        ("elk", "c", 1),
    ]
