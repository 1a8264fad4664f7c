"""Tests for writing long index lines to Hadoop-only file systems and reading them in segments, using synthetic data."""

import os
import random
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, inline, raise_error, when

from termloom import (
    frequency_index,
    inverted_index,
    read_index,
    read_table,
    write_frequency_index,
    write_index,
)
from termloom.settings import SEGMENT_POSTINGS
from termloom.sources import files
from tests.support import configured, rows, run, sorted_rows, table, write_files

POSTINGS_SCHEMA = "word string, doc string, tf long"

# At a segment size of 3, covers first, last and adjacent multi-segment lines, and final segments of 1, 2 and 3 postings.
POSTING_LIST_LENGTHS = [7, 1, 3, 2, 4, 5, 9, 1, 1, 2, 40, 3, 6]


@pytest.fixture
def hadoop_only(monkeypatch) -> None:
    monkeypatch.setattr(files, "unmounted", lambda spark, path: "tape://vault/index")


@pytest.fixture(params=[False, True], ids=["copying", "appending"])
def either_file_system(spark, request, tmp_path) -> Iterator[None]:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key in raw_fs_conf if request.param else ():
        hadoop_conf.set(key, raw_fs_conf[key])
    fs, hadoop_path = files.locate(spark, str(tmp_path))
    assert (
        fs.hasPathCapability(hadoop_path, "fs.capability.paths.append") == request.param
    )
    yield
    for key in raw_fs_conf:
        hadoop_conf.unset(key)


def generate_posting_lists(with_tf: bool) -> dict[str, list[tuple[str, int]]]:
    rng = random.Random(0)
    special_chars = ["é", ", x", " #y", "𝔸"] if with_tf else ["é", ",", "𝔸"]
    doc_names = [f"d{i:02d}{rng.choice(special_chars)}z" for i in range(40)]
    return {
        f"w{i:02d}": [
            (doc, rng.randint(1, 99)) for doc in sorted(rng.sample(doc_names, length))
        ]
        for i, length in enumerate(POSTING_LIST_LENGTHS)
    }


def format_index_text(posting_lists: dict, with_tf: bool, with_ids: bool) -> str:
    def format_line(word_id: int, word: str) -> str:
        items = [
            f"{doc} #{tf}" if with_tf else doc for doc, tf in posting_lists[word]
        ] + [str(word_id)] * with_ids
        return word + "\t" + (", " if with_tf else " ").join(items) + "\n"

    return "".join(format_line(*entry) for entry in enumerate(posting_lists, 1))


def make_postings_df(spark, posting_lists: dict):
    return table(
        spark,
        POSTINGS_SCHEMA,
        [(word, *posting) for word in posting_lists for posting in posting_lists[word]],
    )


@pytest.mark.parametrize("with_tf", [False, True])
def test_hadoop_only_write_produces_expected_bytes(
    spark, tmp_path, hadoop_only, either_file_system, as_if_large, with_tf
):
    build, write = (
        (frequency_index, write_frequency_index)
        if with_tf
        else (inverted_index, write_index)
    )
    posting_lists = generate_posting_lists(with_tf)
    index = build(make_postings_df(spark, posting_lists), numbered=with_tf)
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        write(index, f"{tmp_path}/index", "text")
    output_bytes = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("index/part-*"))
    )
    assert output_bytes.decode() == format_index_text(
        posting_lists, with_tf, with_ids=with_tf
    )
    assert os.listdir(tmp_path) == ["index"]


def test_hadoop_only_write_cleans_up_on_failure_and_handles_short_lines_and_empty_index(
    spark, tmp_path, hadoop_only
):
    posting_lists = generate_posting_lists(True)
    index = frequency_index(make_postings_df(spark, posting_lists))
    failing_col = when(col("word") == "w05", raise_error("disk full")).otherwise(
        col("postings")
    )
    with pytest.raises(Exception, match="disk full"):
        write_frequency_index(
            index.withColumn("postings", failing_col),
            f"{tmp_path}/index",
            "text",
            presorted=True,
        )
    assert os.listdir(tmp_path) == []
    write_frequency_index(index, f"{tmp_path}/index", "text", presorted=True)
    assert "".join(
        part.read_text() for part in sorted(tmp_path.glob("index/part-*"))
    ) == format_index_text(posting_lists, True, False)
    write_frequency_index(index.limit(0), f"{tmp_path}/empty", "text")
    assert [path.name for path in tmp_path.glob("empty/[!.]*")] == ["_SUCCESS"]


@pytest.mark.parametrize("with_ids", [False, True])
@pytest.mark.parametrize("with_tf", [False, True])
def test_segmented_read_preserves_postings_across_input_splits(
    spark, tmp_path, with_tf, with_ids
):
    posting_lists = generate_posting_lists(with_tf)
    write_files(
        tmp_path, {"index": format_index_text(posting_lists, with_tf, with_ids)}
    )
    with configured(
        spark, {SEGMENT_POSTINGS.key: 3, "spark.sql.files.maxPartitionBytes": 61}
    ):
        segments = read_index(
            spark, f"{tmp_path}/index", with_tf, with_ids, in_segments=True
        )
        segments = segments.orderBy("word", "segment").collect()
    assert all(1 <= len(row[-1]) <= 3 for row in segments)
    assert {row.word for row in segments} == set(posting_lists)
    for word_id, (word, postings) in enumerate(posting_lists.items(), 1):
        word_segments = [row for row in segments if row.word == word]
        assert [row.segment for row in word_segments] == list(range(len(word_segments)))
        assert [item for row in word_segments for item in row[-1]] == [
            item if with_tf else item[0] for item in postings
        ]
        assert not with_ids or {row.word_id for row in word_segments} == {word_id}


def test_load_text_accepts_legacy_spacing_and_mixed_line_endings(
    spark, tmp_path, as_if_large
):
    input_files = {
        "in/a": "cat\ta #1, b #2, c #3, d #4,  7\r\n\r\ndog\te #5,  8\r",
        "in/b": "elk\ta #6, b #7, c #8,  9",
    }
    write_files(tmp_path, input_files)
    assert run(tmp_path, "load-text @in @out --frequencies --numbered") == 0
    loaded_df = read_table(spark, f"{tmp_path}/out").select(
        "word_id", "word", inline("postings")
    )
    words = [(7, "cat")] * 4 + [(8, "dog")] + [(9, "elk")] * 3
    assert sorted_rows(loaded_df) == [
        (*word, doc, tf) for tf, (word, doc) in enumerate(zip(words, "abcdeabc"), 1)
    ]


@pytest.mark.parametrize(
    "damaged", ["cat\ta b c d e f g", "cat a b c d e f 1"], ids=["no id", "no tab"]
)
def test_read_index_raises_on_malformed_long_line(spark, tmp_path, damaged):
    write_files(tmp_path, {"index": damaged})
    with configured(spark, {SEGMENT_POSTINGS.key: 3}), pytest.raises(
        Exception, match="Malformed line"
    ):
        rows(
            read_index(
                spark,
                f"{tmp_path}/index",
                with_tf=False,
                with_ids=True,
                in_segments=True,
            )
        )


def test_segmented_read_materializes_postings_in_batches_and_preserves_order(
    spark, tmp_path, written_plans
):
    posting_lists = {
        word: [(f"d{i:04d}, x", 1 + i % 7) for i in range(2500)]
        for word in ("cat", "dog")
    }
    write_files(
        tmp_path,
        {"index": format_index_text(posting_lists, with_tf=True, with_ids=True)},
    )
    with configured(
        spark, {SEGMENT_POSTINGS.key: 1000, "spark.sql.files.maxPartitionBytes": 9001}
    ):
        segments = read_index(
            spark, f"{tmp_path}/index", with_tf=True, with_ids=True, in_segments=True
        ).collect()
    expected = [
        (word, posting) for word in posting_lists for posting in posting_lists[word]
    ]
    assert [
        (row.word, posting) for row in segments for posting in row.postings
    ] == expected
    assert max(len(row.postings) for row in segments) <= 1000
    assert max(spark.read.parquet(path).count() for path in written_plans) < 100
