"""Text reads and writes avoid unnecessary shuffles."""

from termloom import frequency_index, read_corpus, write_frequency_index
from termloom.settings import SEGMENT_POSTINGS, SPLIT_BYTES
from termloom.sources import long_lines
from termloom.sources.balance import rebalance_file_scan
from tests.support import (
    configured,
    read_part_file_lines,
    get_physical_plan,
    table,
    write_files,
)


def test_file_scan_with_enough_splits_for_all_cores_is_not_repartitioned(
    spark, tmp_path
):
    write_files(tmp_path, {f"{i}.txt": "cat dog\n" * 100 for i in range(40)})
    with configured(spark, {SPLIT_BYTES.key: 2000}):
        assert "Exchange" not in get_physical_plan(
            rebalance_file_scan(read_corpus(spark, str(tmp_path)))
        )


def test_colocated_segments_are_written_without_shuffle(spark, tmp_path, monkeypatch):
    postings = [(word, doc, 1) for word in ("cat", "dog") for doc in "abcde"]
    monkeypatch.delattr(long_lines, "_in_order")
    with configured(
        spark,
        {
            SEGMENT_POSTINGS.key: 2,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        index = frequency_index(
            table(spark, "word string, doc string, tf long", postings)
        )
        write_frequency_index(index, f"{tmp_path}/index", "text", presorted=True)
    assert read_part_file_lines(tmp_path / "index") == [
        f"{word}\ta #1, b #1, c #1, d #1, e #1" for word in ("cat", "dog")
    ]


def test_presorted_segments_spanning_partitions_are_written_as_one_line(
    spark, tmp_path
):
    segments_df = table(
        spark,
        "word string, segment long, postings string",
        [("cat", i, str(i)) for i in range(3)],
    )
    long_lines.write_segmented_lines(
        segments_df.repartitionByRange(3, "segment"),
        f"{tmp_path}/index",
        " ",
        presorted=True,
    )
    assert read_part_file_lines(tmp_path / "index") == ["cat\t0 1 2"]
