import re

import pytest
from pyspark.sql.functions import col, lit

from termloom import (
    assign_word_ids,
    build_frequency_index,
    build_inverted_index,
    build_postings,
    format_frequency_index,
    format_index,
    frequency_index,
    inverted_index,
    merge_index_entries,
    tokenize,
)
from termloom.operators.index import drop_counts
from termloom.operators.layouts import build_frequency_index_report
from termloom.settings import SEGMENT_POSTINGS
from tests.support import (
    configured,
    get_physical_plan,
    rows,
    sorted_rows,
    table,
    make_words_df,
)


@pytest.fixture
def hot(spark):
    """Return a skewed corpus: ``hot`` is in eight documents, ``warm`` in three, and the other words in one."""
    texts = ["hot hot ant warm", "hot warm", "hot warm zoo", *["hot"] * 5]
    return table(
        spark,
        "doc string, text string",
        [(f"d{i}", text) for i, text in enumerate(texts)],
    )


def lines(formatted_df) -> list[tuple]:
    """Return (word, postings) pairs from a formatted index, asserting that each word fits in its first segment."""
    records = rows(formatted_df)
    assert {segment for _, segment, _ in records} == {0}
    return [(word, postings) for word, _, postings in records]


def test_formats_inverted_index_lines(spark, pets):
    index = build_inverted_index(pets, make_words_df(spark, "the"))
    assert lines(format_index(index)) == [
        ("and", "b.txt 1"),
        ("bird", "b.txt 2"),
        ("cat", "a.txt 3"),
        ("dog", "a.txt b.txt 4"),
        ("ran", "a.txt 5"),
        ("saw", "a.txt 6"),
    ]


def test_formats_frequency_index_lines(spark, pets):
    index = build_frequency_index(
        pets,
        make_words_df(spark, "the"),
        skip=make_words_df(spark, "ran", "saw", "and"),
    )
    expected = [
        ("bird", "b.txt #1, 1"),
        ("cat", "a.txt #2, 2"),
        ("dog", "a.txt #1, b.txt #1, 3"),
    ]
    assert lines(format_frequency_index(index)) == expected
    assert lines(format_frequency_index(index.drop("word_id"))) == [
        (word, line[:-3]) for word, line in expected
    ]


def test_case_sensitive_index_assigns_distinct_ids_to_case_variants(pets):
    index = build_frequency_index(pets, case_sensitive=True)
    assert rows(index.select("word_id", "word")) == list(
        enumerate("Dog The and bird cat dog ran saw the".split(), 1)
    )


def test_splits_long_posting_lists_into_segments_with_same_word_id(hot, as_if_large):
    ant, *segments, warm, zoo = rows(build_inverted_index(hot))
    assert [ant, warm, zoo] == [
        (1, "ant", 0, ["d0"]),
        (3, "warm", 0, ["d0", "d1", "d2"]),
        (4, "zoo", 0, ["d2"]),
    ]
    assert [row[:3] for row in segments] == [
        (2, "hot", 0),
        (2, "hot", 1),
        (2, "hot", 2),
    ]
    assert [docs for *_, docs in segments] == [
        ["d0", "d1", "d2"],
        ["d3", "d4", "d5"],
        ["d6", "d7"],
    ]


def test_format_index_appends_word_id_to_last_segment(hot, as_if_large):
    segments_df = format_index(build_inverted_index(hot)).filter(col("word") == "hot")
    assert sorted_rows(segments_df) == [
        ("hot", 0, "d0 d1 d2"),
        ("hot", 1, "d3 d4 d5"),
        ("hot", 2, "d6 d7 2"),
    ]


def test_row_size_is_bounded_for_skewed_word(spark):
    tokens = spark.range(50_000).select(
        lit("hot").alias("word"), col("id").cast("string").alias("doc")
    )
    with configured(spark, {SEGMENT_POSTINGS.key: 2000}):
        segments = [docs for (docs,) in rows(inverted_index(tokens).select("docs"))]
    assert {len(docs) for docs in segments} == {2000}
    assert [doc for docs in segments for doc in docs] == sorted(map(str, range(50_000)))


def test_report_contains_full_posting_lists(hot, either_plan):
    report_rows = sorted_rows(
        build_frequency_index_report(build_frequency_index(hot.repartition(3)))
    )
    assert [row[:4] for row in report_rows] == [
        (1, "ant", 1, 1),
        (2, "hot", 8, 9),
        (3, "warm", 3, 3),
        (4, "zoo", 1, 1),
    ]
    assert report_rows[1][4] == "d0 #2, " + ", ".join(f"d{i} #1" for i in range(1, 8))


def test_frequency_and_inverted_indexes_list_same_documents(hot):
    frequency_df = assign_word_ids(frequency_index(build_postings(hot)))
    assert rows(drop_counts(frequency_df)) == rows(
        assign_word_ids(inverted_index(tokenize(hot)))
    )


def test_merge_lowercases_entries_and_sums_counts(spark):
    entries = [
        ("Dog", [("B.txt", 1), ("a.txt", 2)]),
        ("dog", [("b.txt", 3), ("b.txt", 1)]),
    ]
    index = table(
        spark, "word string, postings array<struct<doc: string, tf: long>>", entries
    )
    assert lines(format_frequency_index(merge_index_entries(index))) == [
        ("dog", "a.txt #2, b.txt #5")
    ]
    assert lines(format_index(merge_index_entries(drop_counts(index)))) == [
        ("dog", "a.txt b.txt")
    ]
    case_sensitive_lines = lines(
        format_frequency_index(merge_index_entries(index, lowercase=False))
    )
    assert case_sensitive_lines == [("Dog", "B.txt #1, a.txt #2"), ("dog", "b.txt #4")]


@pytest.mark.parametrize("numbered, n_docs", [(False, 8), (True, 8), (True, 70)])
def test_merge_segments_evenly_and_shuffles_once_when_lists_fit_in_a_task(
    spark, written_plans, numbered, n_docs
):
    doc_names = [f"d{i:02d}" for i in range(n_docs)]
    entries = [
        ("Hot", [(doc.upper(), 1) for doc in doc_names]),
        ("hot", [(doc, 2) for doc in doc_names[::-1]]),
    ]
    entries += [("none", []), ("Zoo", [("z", 1)])]
    index = table(
        spark, "word string, postings array<struct<doc: string, tf: long>>", entries
    )
    with configured(spark, {SEGMENT_POSTINGS.key: 3}):
        merged_df = merge_index_entries(index, numbered=numbered)
        plans = "".join([get_physical_plan(merged_df), *written_plans.values()])
        actual = rows(merged_df)
    expected = [
        (1, "hot", i // 3, [(doc, 3) for doc in doc_names[i : i + 3]])
        for i in range(0, n_docs, 3)
    ]
    assert actual == [
        row if numbered else row[1:] for row in [*expected, (2, "zoo", 0, [("z", 1)])]
    ]
    assert bool(re.search(r"partitioning\(word#[^,]*, doc#", plans)) == (n_docs == 70)
