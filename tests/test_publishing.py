"""Text indexes and job outputs are published atomically at any size. All failures are simulated."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from termloom import (
    build_frequency_index,
    build_inverted_index,
    read_index,
    read_table,
    write_frequency_index,
    write_index,
)
from termloom.plans import indexing
from termloom.plans.text_input import TextInput, TextOptions
from termloom.settings import SEGMENT_POSTINGS
from termloom.sources import long_lines
from termloom.sources.arrow_files import resolve_arrow_path
from termloom.sources.long_lines import UnreachableDestinationError
from termloom.sources.publishing import publishing
from tests.support import (
    configured,
    read_part_file_lines,
    get_physical_plan,
    rows,
    run,
    sorted_rows,
    table,
    write_files,
)

EXPECTED_LINES = {
    False: ["cold\td0 1", "hot\td0 d1 d2 d3 2", "warm\td2 d3 3"],
    True: [
        "cold\td0 #1, 1",
        "hot\td0 #1, d1 #2, d2 #1, d3 #1, 2",
        "warm\td2 #1, d3 #1, 3",
    ],
}


@pytest.fixture
def corpus(spark):
    texts = ["hot cold", "hot hot", "hot warm", "hot warm"]
    return table(
        spark,
        "doc string, text string",
        [(f"d{i}", text) for i, text in enumerate(texts)],
    )


@pytest.fixture(params=[4, 3], ids=["at the limit", "above it"])
def segment_limit(spark, request):
    with configured(
        spark,
        {
            SEGMENT_POSTINGS.key: request.param,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        },
    ):
        yield


@pytest.fixture
def library(tmp_path) -> Path:
    books = {
        "2016/books/x.txt": "the cat\n\n",
        "2017/books/x.txt": "cat dog",
        "2017/books/y.txt": "the\n",
    }
    write_files(
        tmp_path,
        {
            **books,
            "2017/books/empty": "",
            "2017/books/_hidden": "elk",
            "stop.txt": "the\n\n",
        },
    )
    return tmp_path


def mount_viewfs(spark, folder: Path) -> str:
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.m{hash(folder) % 2**60}.link./data", folder.as_uri()
    )
    return f"viewfs://m{hash(folder) % 2**60}/data"


@pytest.mark.parametrize("with_tf", [False, True])
def test_text_output_on_viewfs_is_independent_of_segment_limit(
    spark, corpus, tmp_path, segment_limit, with_tf
):
    build, write = (
        (build_frequency_index, write_frequency_index)
        if with_tf
        else (build_inverted_index, write_index)
    )
    index = build(corpus)
    root = mount_viewfs(spark, tmp_path)
    write(index, f"{root}/with ids %41", "text", presorted=True)
    write(index.drop("word_id"), f"{root}/plain", "text")
    assert read_part_file_lines(tmp_path / "with ids %41") == EXPECTED_LINES[with_tf]
    assert read_part_file_lines(tmp_path / "plain") == [
        line[:-2].rstrip(",") for line in EXPECTED_LINES[with_tf]
    ]
    assert read_index(spark, f"{root}/plain", with_tf, with_ids=False).count() == 3
    assert sorted(os.listdir(tmp_path)) == ["plain", "with ids %41"]
    assert (tmp_path / "plain/_SUCCESS").exists()


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_failed_write_leaves_no_output_and_can_be_retried(
    spark, corpus, tmp_path, segment_limit, fmt
):
    index = build_frequency_index(corpus)
    path = f"{mount_viewfs(spark, tmp_path)}/index"
    failing_col = when(col("word") == "warm", raise_error("disk full")).otherwise(
        col("postings")
    )
    with pytest.raises(Exception, match="disk full"):
        write_frequency_index(
            index.withColumn("postings", failing_col), path, fmt, presorted=True
        )
    assert os.listdir(tmp_path) == []
    write_frequency_index(index, path, fmt, presorted=True)
    with pytest.raises(FileExistsError):
        write_frequency_index(index, path, fmt)


def test_only_committed_task_attempts_are_published(corpus, tmp_path, monkeypatch):
    write_attempts = long_lines._write_attempts

    def write_attempts_twice(*args):
        write_attempts(*args).collect()
        return write_attempts(*args)

    monkeypatch.setattr(long_lines, "_write_attempts", write_attempts_twice)
    write_index(build_inverted_index(corpus), f"{tmp_path}/index", "text")
    assert read_part_file_lines(tmp_path / "index") == EXPECTED_LINES[False]
    assert all(
        "part-" in path.name or "_SUCCESS" in path.name
        for path in (tmp_path / "index").rglob("*")
    )


def test_presorted_single_segment_lines_are_formatted_without_shuffle(spark):
    segments_df = table(
        spark,
        "word string, segment long, postings string",
        [("a", 0, "x"), ("b", 0, "y")],
    )
    assert "Exchange" not in get_physical_plan(
        long_lines._format_line_segments(segments_df, " ", presorted=True)
    )


def test_unreachable_destination_fails_before_input_is_read(spark, tmp_path):
    write_files(tmp_path, {"no folder": ""})
    unreadable_df = spark.sql("SELECT 'a' AS doc, string(raise_error('read')) AS text")
    with pytest.raises(UnreachableDestinationError):
        indexing.export_text_index(unreadable_df, None, f"{tmp_path}/no folder/out")
    assert os.listdir(tmp_path) == ["no folder"]


def test_arrow_s3_filesystem_uses_session_hadoop_config(spark, monkeypatch):
    # The endpoint and credentials are dummy values; no connection is made.
    settings = {
        "fs.s3a.endpoint": "store.invalid",
        "fs.s3a.access.key": "me",
        "fs.s3a.secret.key": "sesame",
    }
    for key, value in settings.items():
        spark._jsc.hadoopConfiguration().set(key, value)
    monkeypatch.setattr(
        "pyarrow.fs.S3FileSystem",
        lambda **kwargs: {name: arg for name, arg in kwargs.items() if arg},
    )
    options = {
        "endpoint_override": "store.invalid",
        "access_key": "me",
        "secret_key": "sesame",
    }
    assert resolve_arrow_path(spark, "s3a://bucket/a #1/%41") == (
        options,
        "bucket/a #1/%41",
    )


def test_concurrently_created_output_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        spark.range(1).write.parquet(staging_dir / "table")
        write_files(tmp_path, {"out/theirs": ""})
    assert [path.name for path in tmp_path.rglob("*")] == ["out", "theirs"]


def test_files_are_counted_once_per_matching_input_path(spark, library):
    inputs = "@2017/books @2016/books @2016/books/ @2017/books/x.txt"
    assert run(library, f"index-inputs {inputs} @out --stop-list @stop.txt") == 0
    assert read_part_file_lines(library / "out/index_text") == [
        "cat\tx.txt #4, 1",
        "dog\tx.txt #2, 2",
    ]
    read_counts = {
        "2016/books/x.txt": 2,
        "2017/books/empty": 1,
        "2017/books/x.txt": 2,
        "2017/books/y.txt": 1,
    }
    listed_files = sorted_rows(read_table(spark, f"{library}/out/files").drop("doc"))
    assert listed_files == [
        (f"file:{library}/{name}", n_reads) for name, n_reads in read_counts.items()
    ]
    expected_documents = [
        ("empty", 1, 1, 0, 0, 0),
        ("x.txt", 2, 4, 6, 2, 6),
        ("y.txt", 1, 1, 1, 0, 0),
    ]
    assert (
        sorted_rows(read_table(spark, f"{library}/out/documents")) == expected_documents
    )
    assert rows(read_table(spark, f"{library}/out/totals")) == [(4, 6, 7)]


@pytest.mark.parametrize("mode", ["ascii", "legacy"])
def test_totals_count_files_by_full_path_without_rescanning_input(spark, library, mode):
    source = TextInput(
        spark,
        [f"{library}/2016/books", f"{library}/2017/books"],
        TextOptions(mode=mode),
        "none",
        [],
    )
    counts, lines = source.tally_counts()
    write_files(
        library,
        dict.fromkeys(["2016/books/x.txt", "2017/books/x.txt", "2017/books/y.txt"], ""),
    )
    source.report_totals("any", lines, counts, counts, f"{library}/totals")
    assert rows(read_table(spark, f"{library}/totals")) == [
        ("any", 4, 4, 5, 3, 3, None)
    ]
