"""Tests for the text file jobs, mostly run through the CLI. The malformed input lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termloom import read_corpus, read_table, read_word_list
from termloom.operators.layouts import parse_frequency_index
from termloom.operators.saved_runs import audit_frequency_index
from termloom.plans.indexing import export_text_index, run_frequency_index, write_shards
from termloom.plans.text_input import TextOptions
from termloom.settings import SEGMENT_POSTINGS
from termloom.sources.snapshots import resolve_snapshot_path
from tests.support import (
    configured,
    read_part_file_lines,
    rows,
    run,
    sorted_rows,
    table,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark", "workdir")


@pytest.fixture
def workdir(tmp_path) -> Path:
    write_files(
        tmp_path,
        {
            "one/a.txt": "The cat saw the cat.\n",
            "one/b b.txt": "the Dog and the bird\n",
            "one/empty.txt": "",
            "two/a.txt": "The dog ran.\n",
            "stop.txt": "the\nand\nran\nsaw\n",
        },
    )
    return tmp_path


def test_stop_words_job_overwrites_existing_list_and_ignores_outputs_in_input_dir(
    workdir,
):
    write_files(workdir, {"one/list": "stale\n"})
    for output in ("one/first", "one/second"):
        assert (
            run(
                workdir,
                f"stop-words @one @{output} --stop-list @one/list --threshold 1",
            )
            == 0
        )
        assert read_part_file_lines(workdir / output / "counts") == [
            "and\t1",
            "bird\t1",
            "cat\t2",
            "dog\t1",
            "saw\t1",
            "the\t4",
        ]
        assert (workdir / "one/list").read_text() == "the\ncat\n"


def test_skip_file_in_input_dir_is_not_counted(spark, workdir):
    write_files(workdir, {"two/skip": "ran\nalso these\n"})
    assert (
        run(
            workdir,
            "stop-words @two @out --stop-list @list --skip @two/skip --case-sensitive",
        )
        == 0
    )
    assert read_part_file_lines(workdir / "out/counts") == ["The\t1", "dog\t1"]
    assert rows(read_word_list(spark, f"{workdir}/list")) == []


@pytest.mark.parametrize(
    "command",
    [
        "stop-words @one @nowhere @out --stop-list @list",
        "stop-words @one @out --stop-list @list --skip @nowhere",
        "stop-words @one @two --stop-list @list",
        "stop-words @one @one/out --stop-list @list --recursive",
        "index-all @one @one/out --stop-list @list --recursive",
        "publish-text @one @two --stop-list @stop.txt",
        "inverted-index @one @out --stop-list @stop.txt --sizes @stop.txt",
        "inverted-index @one @out --stop-list @nowhere --sizes @sizes",
        "inverted-index @one @two --stop-list @stop.txt --sizes @sizes",
        "frequency-index @one @out --stop-list @nowhere",
        "frequency-index @one @two --stop-list @stop.txt",
        "number-index @two --numbered @one",
        "number-index @out --numbered @one --strict",
        "rank-counts @one @out --stop-lists @lists --strict",
    ],
)
def test_invalid_paths_and_strict_failures_write_no_output(workdir, command):
    paths_before = sorted(workdir.rglob("*"))
    assert run(workdir, command) == 1
    assert sorted(workdir.rglob("*")) == paths_before


def test_inverted_index_job(spark, workdir):
    assert (
        run(
            workdir,
            "inverted-index @one @two @out --stop-list @stop.txt --sizes @sizes --text --totals",
        )
        == 0
    )
    assert read_part_file_lines(workdir / "out/index_text") == [
        "bird\tb b.txt 1",
        "cat\ta.txt 2",
        "dog\ta.txt b b.txt 3",
    ]
    assert rows(read_table(spark, f"{workdir}/out/totals")) == [
        ("inverted_index", 4, 3, 5, 3, 3, 4)
    ]
    expected = [
        (1, "bird", 0, ["b b.txt"]),
        (2, "cat", 0, ["a.txt"]),
        (3, "dog", 0, ["a.txt", "b b.txt"]),
    ]
    assert rows(read_table(spark, f"{workdir}/out/index")) == expected
    assert rows(read_table(spark, f"{workdir}/out/unnumbered")) == [
        row[1:] for row in expected
    ]
    assert sorted_rows(read_table(spark, f"{workdir}/sizes")) == [
        ("a.txt", 16),
        ("b b.txt", 9),
    ]


def test_frequency_index_job(workdir, either_plan):
    assert run(workdir, "frequency-index @one @two @out --stop-list @stop.txt") == 0
    expected = [
        "bird\tb b.txt #1, 1",
        "cat\ta.txt #2, 2",
        "dog\ta.txt #1, b b.txt #1, 3",
    ]
    assert read_part_file_lines(workdir / "out/index_text") == expected
    assert read_part_file_lines(workdir / "out/unnumbered") == [
        line[:-3] for line in expected
    ]


def test_indexing_without_stop_list_reports_totals(spark, workdir):
    options = TextOptions(case_sensitive=True, skip_file=f"{workdir}/stop.txt")
    inputs = [f"{workdir}/one", f"{workdir}/two"]
    run_frequency_index(
        spark,
        inputs,
        f"{workdir}/out",
        f"{workdir}/none",
        options,
        allow_missing_stop_list=True,
        report_totals=True,
    )
    assert rows(read_table(spark, f"{workdir}/out/totals")) == [
        ("frequency_index", 4, 3, 7, 5, 5, 5)
    ]


def test_publish_text_job(spark, workdir):
    assert (
        run(workdir, "publish-text @one @out --stop-list @stop.txt --threshold 1") == 0
    )
    assert (workdir / "stop.txt").read_text() == "the\ncat\n"
    expected = ["and\tb b.txt 1", "bird\tb b.txt 2", "dog\tb b.txt 3", "saw\ta.txt 4"]
    assert read_part_file_lines(workdir / "out/index_text") == expected
    assert read_part_file_lines(workdir / "out/unnumbered_text") == [
        line[:-2] for line in expected
    ]
    assert rows(read_table(spark, f"{workdir}/out/unsafe_names")) == [("b b.txt",)]


def test_text_output_is_independent_of_segment_size(spark, workdir):
    write_files(
        workdir, {f"many/d{i}": "hot " * (i + 1) + "abc"[i % 3] for i in range(11)}
    )

    def run_jobs_and_read_outputs(root: str) -> dict[str, bytes]:
        assert (
            run(workdir, f"frequency-index @many @{root}/counts --stop-list @stop.txt")
            == 0
        )
        assert (
            run(
                workdir,
                f"number-index @{root}/recounted --numbered @{root}/counts/index_text --frequencies",
            )
            == 0
        )
        export_text_index(
            read_corpus(spark, f"{workdir}/many"), None, f"{workdir}/{root}/docs"
        )
        assert (
            run(
                workdir,
                f"number-index @{root}/renumbered --numbered @{root}/docs/index_text",
            )
            == 0
        )
        output_dirs = [
            workdir / root / "counts/unnumbered",
            *(workdir / root).glob("*/index_text"),
        ]
        return {
            path.parts[-2:]: b"".join(map(Path.read_bytes, sorted(path.glob("part-*"))))
            for path in output_dirs
        }

    with configured(
        spark,
        {
            SEGMENT_POSTINGS.key: 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        segmented_outputs = run_jobs_and_read_outputs("cut%20#")
    assert len(segmented_outputs) == 5
    assert segmented_outputs == run_jobs_and_read_outputs("whole")
    assert (
        max(
            len(row.postings)
            for row in read_table(spark, f"{workdir}/cut%20#/counts/index").collect()
        )
        == 3
    )
    lines = [
        (1, *line, True)
        for line in enumerate(
            read_part_file_lines(workdir / "cut%20#/counts/index_text"), 1
        )
    ]
    lines_df = table(
        spark, "run_id long, line_no long, line string, numbered boolean", lines
    )
    assert audit_frequency_index(parse_frequency_index(lines_df)).first().sound


def test_unsafe_doc_names_are_reported_and_preserved_in_table(spark, workdir):
    write_files(workdir, {"odd/x, y.txt": "cat", "odd/vol 2, draft": "cat cat"})
    assert run(workdir, "frequency-index @odd @out --stop-list @stop.txt") == 0
    assert rows(read_table(spark, f"{workdir}/out/unsafe_names")) == [("vol 2, draft",)]
    assert run(workdir, "number-index @again --tables @out/index --frequencies") == 0
    assert rows(read_table(spark, f"{workdir}/again/index")) == [
        (1, "cat", 0, [("vol 2, draft", 2), ("x, y.txt", 1)])
    ]


def test_verify_index_compares_against_current_source_files(spark, workdir):
    assert run(workdir, "frequency-index @one @out --stop-list @stop.txt") == 0
    write_files(workdir, {"one/a.txt": "cat elk fox", "one/b b.txt": "dog"})
    assert (
        run(
            workdir, "verify-index @one @check --stop-list @stop.txt --index @out/index"
        )
        == 0
    )
    assert sorted_rows(read_table(spark, f"{workdir}/check/findings")) == [
        ("bird", "b b.txt", 1, 0, "extra"),
        ("cat", "a.txt", 2, 1, "miscounted"),
        ("elk", "a.txt", 0, 1, "missing"),
        ("fox", "a.txt", 0, 1, "missing"),
    ]
    assert read_table(spark, f"{workdir}/check/summary").first().asDict() == {
        "missing": 2,
        "extra": 1,
        "miscounted": 1,
    }


def test_index_all_overwrites_plain_text_stop_list_and_writes_text_and_totals(
    spark, workdir
):
    assert (
        run(
            workdir,
            "index-all @one @one/out --stop-list @stop.txt --threshold 1 --text --totals",
        )
        == 0
    )
    assert (workdir / "stop.txt").read_text() == "the\ncat\n"
    text_dir = Path(resolve_snapshot_path(spark, f"{workdir}/one/out/text"))
    assert read_part_file_lines(text_dir / "document_index")[-1] == "saw\ta.txt 4"
    assert read_part_file_lines(text_dir / "frequency_index")[-1] == "saw\ta.txt #1, 4"
    assert rows(read_table(spark, f"{workdir}/one/out/totals")) == [
        ("index_all", 3, 2, 4, 4, 4, 4)
    ]


def test_rank_counts_writes_ranked_stop_list_per_run(spark, workdir, either_plan):
    count_files = {
        "runs/may/p0": "b\t6\na\t6\nc\t5\n",
        "runs/may/p1": "c\t5\nbroken\nb\t7\n",
        "runs/june/p0": "z\t9\n",
    }
    write_files(workdir, count_files)
    assert run(workdir, "rank-counts @runs @out --stop-lists @lists --threshold 5") == 0
    assert read_part_file_lines(workdir / "out/stop_words/run_id=may") == [
        "b\t13",
        "a\t6",
    ]
    lists_dir = Path(resolve_snapshot_path(spark, f"{workdir}/lists"))
    assert (
        read_part_file_lines(lists_dir / "run_id=may"),
        read_part_file_lines(lists_dir / "run_id=june"),
    ) == (["b", "a"], ["z"])
    assert rows(read_word_list(spark, f"{workdir}/lists/run_id=june")) == [("z",)]
    quarantine_df = read_table(spark, f"{workdir}/out/quarantine").select(
        "path", "line_no", "line", "problem"
    )
    assert rows(quarantine_df) == [(f"file:{workdir}/runs/may/p1", 2, "broken", "tabs")]


def test_rank_counts_overwrites_only_partitions_of_input_runs(spark, workdir):
    write_files(
        workdir,
        {
            "early/a/p": "ant\t9\n",
            "early/b/p": "bee\t9\n",
            "late/b/p": "bee\t1\n",
            "late/c/p": "",
        },
    )
    for batch in ("early", "late"):
        assert (
            run(
                workdir,
                f"rank-counts @{batch} @out-{batch} --stop-lists @lists --threshold 5",
            )
            == 0
        )
    assert [
        rows(read_word_list(spark, f"{workdir}/lists/run_id={run_id}"))
        for run_id in "abc"
    ] == [[("ant",)], [], []]


def test_number_index_merges_inverted_indexes_and_assigns_ids(spark, workdir):
    write_files(
        workdir,
        {
            "plain": "Dog\t  B.txt  7\n\ncat\t a.txt\n",
            "with_ids": "dog\tb.txt a.txt 9\nelk\ta.txt\n",
        },
    )
    assert (
        run(workdir, "number-index @out --unnumbered @plain --numbered @with_ids") == 0
    )
    assert read_part_file_lines(workdir / "out/index_text") == [
        "cat\ta.txt 1",
        "dog\t7 a.txt b.txt 2",
    ]
    quarantine_df = read_table(spark, f"{workdir}/out/quarantine").select(
        "line_no", "problem"
    )
    assert sorted_rows(quarantine_df) == [(2, "blank"), (2, "no_postings")]


def test_number_index_merges_frequency_indexes_and_assigns_ids(spark, workdir):
    index_text = "Dog\tA b #1, a b #2,  5\ndog\ta b #4, 1\nelk\ta #, 2\nfox\ta #1, x\ngnu\tx, y #2, 3\nhen\ta, 2\n"
    write_files(workdir, {"saved": index_text})
    assert run(workdir, "number-index @out --numbered @saved --frequencies") == 0
    assert read_part_file_lines(workdir / "out/index_text") == [
        "dog\ta b #7, 1",
        "gnu\tx, y #2, 2",
    ]
    quarantine_df = read_table(spark, f"{workdir}/out/quarantine").select(
        "line_no", "problem"
    )
    assert sorted_rows(quarantine_df) == [
        (3, "bad_posting"),
        (4, "bad_id"),
        (6, "no_postings"),
    ]


def test_text_export_reports_rejected_doc_names(spark, workdir):
    corpus = table(spark, "doc string, text string", [("a b", "ant dog"), ("c", "dog")])
    export_text_index(corpus, None, f"{workdir}/out")
    assert read_part_file_lines(workdir / "out/index_text") == ["dog\tc 1"]
    assert rows(read_table(spark, f"{workdir}/out/rejected_docs")) == [("a b",)]


def test_shards_are_range_partitioned_by_word(spark, workdir):
    postings = table(
        spark,
        "word string, doc string, tf long",
        [(word, doc, 2) for word in "dcba" for doc in "yx"],
    )
    manifest = write_shards(postings, f"{workdir}/out", n_shards=2)
    assert sorted_rows(manifest) == [(0, "a", "b", 2, 4, 8), (1, "c", "d", 2, 4, 8)]
    assert rows(read_table(spark, f"{workdir}/out/shards/shard=1")) == [
        (word, doc, 2) for word in "cd" for doc in "xy"
    ]


def test_runs_query_by_name(spark, workdir, awkward_dir):
    assert run(workdir, f"query word_counts {awkward_dir} @out") == 0
    result_rows = sorted_rows(read_table(spark, f"{workdir}/out/result"))
    assert [f"{word}\t{freq}" for word, freq in result_rows] == read_part_file_lines(
        workdir / "out/stored"
    )
