import re
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc, lit

from termloom import (
    build_frequency_index,
    build_inverted_index,
    doc_sizes,
    read_corpus,
    read_counts,
    read_index,
    read_table,
    read_word_list,
    write_counts,
    write_doc_sizes,
    write_frequency_index,
    write_index,
    write_word_list,
)
from termloom.operators.counts import merge_counts
from termloom.sources.balance import rebalance_file_scan, rebalance_table_scan
from termloom.sources.snapshots import new_snapshot
from termloom.sources.text_files import CorpusFiles, read_numbered_lines, write_lines
from termloom.workspace import (
    IterationTables,
    materialize,
    get_shared_folder,
    temporary_tables,
)
from tests.support import (
    configured,
    read_part_file_lines,
    get_physical_plan,
    rows,
    sorted_rows,
    table,
    make_words_df,
)


def make_counts_df(spark, **freqs: int):
    return table(spark, "word string, freq long", freqs.items())


def test_read_corpus_handles_special_file_names_and_all_line_endings(spark, tmp_path):
    folder = tmp_path / "in [1], ä=b%41"
    (folder / "k=v").mkdir(parents=True)
    contents = {
        "a+b %20#.txt": "\ufeffone\r\n\r\n\ufefftwo",
        "cr~": "x\ry\r",
        "empty": "",
        "k=v/deep": "w",
    }
    for name, content in {
        **contents,
        "_k=v": "no",
        "_hidden": "no",
        ".swap": "no",
    }.items():
        (folder / name).write_bytes(content.encode())
    (tmp_path / "single").write_text("z\n")
    expected = [
        (folder.name, "a+b %20#.txt", ""),
        (folder.name, "a+b %20#.txt", "one"),
        (folder.name, "a+b %20#.txt", "\ufefftwo"),
        (folder.name, "cr~", "x"),
        (folder.name, "cr~", "y"),
        ("k=v", "deep", "w"),
        (tmp_path.name, "single", "z"),
    ]
    paths = [f"{folder}/", f"{tmp_path}/single"]
    assert sorted_rows(read_corpus(spark, *paths, recursive=True)) == expected
    assert sorted_rows(read_corpus(spark, *paths)) == [
        row for row in expected if row[1] != "deep"
    ]
    listing_df = CorpusFiles(
        spark, paths, recursive=False, exclude=[f"{folder}/cr~"]
    ).listing()
    expected_paths = [folder / "a+b %20#.txt", folder / "empty", tmp_path / "single"]
    assert sorted_rows(listing_df) == [
        (f"file:{path}", path.name, 1) for path in expected_paths
    ]


def test_files_are_excluded_at_listing_time_without_row_filter(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name in ("kept", "list", "deep/other"):
        (tmp_path / name).write_text(name)
    corpus = read_corpus(spark, str(tmp_path), exclude=[f"{tmp_path}/list"])
    assert rows(corpus.select("text")) == [("kept",)]
    assert not re.search(r"\bFilter\b", get_physical_plan(corpus))
    assert (
        rows(
            read_corpus(
                spark, str(tmp_path), exclude=[f"{tmp_path}/list", f"{tmp_path}/kept"]
            )
        )
        == []
    )


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_corpus(spark, str(tmp_path), f"{tmp_path}/nowhere")


def test_line_numbers_are_consecutive_across_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(1, 501)))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual = rows(read_numbered_lines(spark, str(tmp_path)))
    assert len(actual) == 1000
    assert all(line == str(line_no) for _, line_no, line in actual)


def test_count_files_are_sorted_and_round_trip(spark, tmp_path, as_if_large):
    counts = make_counts_df(spark, b=2, a=2, Z=1, c=2**45, **{'"q': 7})
    write_counts(counts, f"{tmp_path}/by_word")
    write_counts(counts, f"{tmp_path}/by_rank", ranked=True)
    assert read_part_file_lines(tmp_path / "by_word") == [
        '"q\t7',
        "Z\t1",
        "a\t2",
        "b\t2",
        f"c\t{2**45}",
    ]
    assert read_part_file_lines(tmp_path / "by_rank") == [
        f"c\t{2**45}",
        '"q\t7',
        "a\t2",
        "b\t2",
        "Z\t1",
    ]
    assert sorted_rows(read_counts(spark, f"{tmp_path}/by_rank")) == sorted_rows(counts)
    with pytest.raises(FileExistsError):
        write_counts(counts, f"{tmp_path}/by_word")


def test_read_counts_raises_on_malformed_line(spark, tmp_path):
    # The second line is deliberately malformed.
    (tmp_path / "counts").write_text("cat\t2\ndog 1\n")
    with pytest.raises(Exception, match=r"Malformed line \(tabs\)"):
        read_counts(spark, f"{tmp_path}/counts").filter(col("freq") > 1).count()


def test_word_list_is_single_file_overwritten_atomically(spark, tmp_path, as_if_large):
    path = tmp_path / "my list [1]"
    path.write_text("old\n")
    with pytest.raises(Exception, match="disk full"):
        write_word_list(
            spark.sql("SELECT string(raise_error('disk full')) AS word, 1 AS freq"),
            str(path),
        )
    assert path.read_text() == "old\n"
    write_word_list(make_counts_df(spark, b=5, c=9, a=5), str(path))
    assert path.read_text() == "c\na\nb\n"
    write_word_list(make_counts_df(spark), str(path))
    assert path.read_text() == ""
    assert list(tmp_path.iterdir()) == [path]


def test_word_list_is_overwritten_on_viewfs(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lists.link./mounted", tmp_path.as_uri()
    )
    for word in ("old", "new"):
        write_word_list(
            make_counts_df(spark, **{word: 1}), "viewfs://lists/mounted/list"
        )
    assert rows(read_word_list(spark, "viewfs://lists/mounted/list")) == [("new",)]


def test_word_list_in_folder_is_overwritten_atomically(spark, tmp_path):
    path = str(tmp_path)
    write_word_list(make_counts_df(spark, old=1), path)
    write_word_list(make_counts_df(spark, ninechars=5, twelveletter=9), path)
    with pytest.raises(InterruptedError), new_snapshot(spark, path) as folder:
        write_lines(make_words_df(spark, "half"), folder)
        raise InterruptedError
    assert rows(read_word_list(spark, path)) == [("twelveletter",), ("ninechars",)]
    write_word_list(make_counts_df(spark), path)
    assert rows(read_word_list(spark, path)) == []


def test_missing_word_list_raises_unless_missing_ok(spark, tmp_path, caplog):
    with pytest.raises(FileNotFoundError):
        read_word_list(spark, f"{tmp_path}/none")
    assert rows(read_word_list(spark, f"{tmp_path}/none", missing_ok=True)) == []
    assert "no word list" in caplog.text


@pytest.mark.parametrize("with_tf", [False, True])
def test_indexes_round_trip_through_parquet_and_text(spark, pets, tmp_path, with_tf):
    build, write = (
        (build_frequency_index, write_frequency_index)
        if with_tf
        else (build_inverted_index, write_index)
    )
    index_with_ids = build(pets)
    write(index_with_ids, f"{tmp_path}/table")
    assert sorted_rows(read_table(spark, f"{tmp_path}/table")) == rows(index_with_ids)
    for with_ids, index in (
        (True, index_with_ids),
        (False, index_with_ids.drop("word_id")),
    ):
        write(index.orderBy(desc("word")), f"{tmp_path}/{with_ids}", "text")
        assert rows(
            read_index(spark, f"{tmp_path}/{with_ids}", with_tf, with_ids)
        ) == rows(index.drop("segment"))


@pytest.mark.parametrize(
    "line, with_tf, with_ids, expected",
    [
        ("dog\t  a.txt  4", False, False, ("dog", ["a.txt", "4"])),
        ("dog\t    a.txt  b.txt 4", False, True, (4, "dog", ["a.txt", "b.txt"])),
        (
            "dog\ta #2.txt #1, b.txt #3, ",
            True,
            False,
            ("dog", [("a #2.txt", 1), ("b.txt", 3)]),
        ),
        ("dog\ta.txt #1,  4", True, True, (4, "dog", [("a.txt", 1)])),
        (
            "dog\t, x, y.txt #2 ,,a,1,b #3,4",
            True,
            True,
            (4, "dog", [("x, y.txt", 2), ("a,1,b", 3)]),
        ),
    ],
)
def test_read_index_parses_legacy_spacing(
    spark, tmp_path, line, with_tf, with_ids, expected
):
    (tmp_path / "index").write_text(line)
    assert rows(read_index(spark, f"{tmp_path}/index", with_tf, with_ids)) == [expected]


def test_text_index_rejects_doc_names_with_spaces(spark, tmp_path):
    index = build_inverted_index(
        table(spark, "doc string, text string", [("my notes", "cat")])
    )
    with pytest.raises(Exception, match="can't hold a name"):
        write_index(index, f"{tmp_path}/index", "text")
    with pytest.raises(ValueError, match="fmt"):
        write_index(index, f"{tmp_path}/other", "csv")


def test_write_doc_sizes_overwrites_existing_output(spark, pets, tmp_path):
    write_doc_sizes(
        table(spark, "doc string, n_fragments long", [("gone", 1)]), str(tmp_path)
    )
    write_doc_sizes(doc_sizes(pets), str(tmp_path))
    assert sorted_rows(read_table(spark, str(tmp_path))) == [
        ("a.txt", 16),
        ("b.txt", 9),
    ]


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_df = materialize(spark.range(3))
        assert spark.conf.get("spark.checkpoint.dir") in temp_df.inputFiles()[0]
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        temp_df.count()


def test_iteration_tables_deletes_earlier_iterations_but_not_input(spark):
    input_df = materialize(spark.range(3))
    tables = IterationTables()
    first_df = tables.materialize(input_df)
    tables.advance()
    second_df = tables.materialize(first_df)
    tables.advance()
    assert input_df.count() == second_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        first_df.count()


def test_shared_folder_follows_checkpoint_dir_config(spark, tmp_path):
    def resolve_shared_folder(checkpoint_dir: str) -> str:
        return get_shared_folder(
            SparkSession.builder.config(
                "spark.checkpoint.dir", checkpoint_dir
            ).getOrCreate()
        )

    original_dir = spark.conf.get("spark.checkpoint.dir")
    overridden, repeated, restored = map(
        resolve_shared_folder, [str(tmp_path), str(tmp_path), original_dir]
    )
    assert overridden == repeated
    assert overridden.startswith(f"file:{tmp_path}/")
    assert restored.startswith(f"file:{original_dir}/")


def test_only_unevenly_split_inputs_are_repartitioned(spark, tmp_path):
    spark.range(4000).repartition(4).write.parquet(f"{tmp_path}/even")
    spark.range(4000).coalesce(1).write.parquet(f"{tmp_path}/one_row_group")
    spark.range(40).select(lit("x")).write.option("maxRecordsPerFile", 1).text(
        f"{tmp_path}/files"
    )
    with configured(spark, {"spark.sql.files.openCostInBytes": 100}):
        assert "Exchange" not in get_physical_plan(
            rebalance_table_scan(spark.read.parquet(f"{tmp_path}/even"))
        )
        assert "Exchange" in get_physical_plan(
            rebalance_table_scan(spark.read.parquet(f"{tmp_path}/one_row_group"))
        )
        assert "Exchange" not in get_physical_plan(
            rebalance_file_scan(read_corpus(spark, f"{tmp_path}/files"))
        )
    with configured(spark, {"spark.sql.files.openCostInBytes": "64m"}):
        assert "Exchange" in get_physical_plan(
            rebalance_file_scan(read_corpus(spark, f"{tmp_path}/files"))
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
