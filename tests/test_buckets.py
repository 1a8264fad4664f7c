import pyarrow.parquet as pq
import pytest

from termloom.operators.index_pairs import merge_indexes, compute_posting_churn
from termloom.sources.buckets import read_bucketed_postings, write_bucketed_postings
from tests.support import get_physical_plan, sorted_rows, table

POSTINGS_SCHEMA = "word string, doc string, tf long"


def test_bucketed_indexes_join_without_shuffle(spark, tmp_path, as_if_large):
    postings_by_index = {
        "it's old": [
            ("cat", "a", 2),
            ("cat", "b", 1),
            ("dog", "a", 1),
            ("elk", "c", 3),
        ],
        "new [1]": [("cat", "a", 5), ("cat", "c", 1), ("dog", "a", 1)],
    }
    for name, postings in postings_by_index.items():
        write_bucketed_postings(
            table(spark, POSTINGS_SCHEMA, postings), f"{tmp_path}/{name}", n_buckets=3
        )
    old, new = (
        read_bucketed_postings(spark, f"{tmp_path}/{name}")
        for name in postings_by_index
    )

    merged = merge_indexes(old, new)
    assert "Exchange" not in get_physical_plan(merged)
    assert sorted_rows(merged) == [
        ("cat", "a", 7),
        ("cat", "b", 1),
        ("cat", "c", 1),
        ("dog", "a", 2),
        ("elk", "c", 3),
    ]
    churn = compute_posting_churn(old, new)
    assert get_physical_plan(churn).count("Exchange") == 1
    assert sorted_rows(churn) == [("cat", 1, 1, 1, 3), ("elk", 0, 1, 0, -3)]
    assert spark.catalog.listTables() == []


def test_hot_key_is_spread_evenly_across_sorted_buckets(spark, tmp_path):
    postings = [("the", f"d{i}", 1) for i in range(2000)]
    write_bucketed_postings(
        table(spark, POSTINGS_SCHEMA, postings).repartition(7),
        f"{tmp_path}/index",
        n_buckets=5,
    )
    buckets = [
        pq.read_table(part)["doc"].to_pylist()
        for part in (tmp_path / "index").glob("part-*")
    ]
    assert list(map(len, buckets)) == pytest.approx([400] * 5, rel=0.2)
    assert all(docs == sorted(docs) for docs in buckets)


def test_reading_non_bucketed_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_bucketed_postings(spark, str(tmp_path))
