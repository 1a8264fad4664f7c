"""Test query results and output files against hand-computed values for a tiny corpus.

The text, names and malformed lines are synthetic. After stop word removal, ``a`` contains "red" 5 times and
"fox" 5 times, ``b`` contains "red" once and "hen" 6 times, and ``_c`` is empty.
"""

from datetime import date, timedelta
from math import log, log2

import pytest

from termloom import read_table
from termloom.cli import find_queries
from tests.awkward_tables import START, write_table
from tests.support import read_part_file_lines, sorted_rows

QUERIES = find_queries()
NEXT_WEEK = START + timedelta(days=7)

TABLES = {
    "corpus_lines": [
        ("a", "one", 0, "the" + " red fox" * 5, START, START),
        ("b", "two", 0, "Red hen", NEXT_WEEK, NEXT_WEEK),
        ("b", "two", 8, "hen the " * 5, NEXT_WEEK, NEXT_WEEK),
        *[("_c", "two", 0, None, None, NEXT_WEEK)] * 2,
    ],
    "corpus_files": [
        ("a", "one", 45, START),
        ("b", "two", 51, START),
        ("d", "two", 0, START),
        ("e", "two", 9, START),
    ],
    "doc_revisions": [
        (1, "a", False, "elk", START, NEXT_WEEK),
        (2, "a", False, "the yak", NEXT_WEEK, START),
    ],
    "documents": [(1, "Red\nelk"), (2, None), (3, "the " * 3995)],
    "saved_searches": [(1, "RED hen, the", "hen")],
    "stop_list": [(1, "the")],
    "saved_count_lines": [
        (1, *line)
        for line in enumerate(["ant\t3", "cat\t2", "elk\t1", "the\t4001", "cut"], 1)
    ],
    "saved_index_lines": [
        (1, 1, True, "ant\t b  a 1"),
        (1, 2, True, "cat\ta b 2"),
        (1, 3, True, "dog"),
    ],
    "saved_frequency_lines": [
        (1, line_no, True, line)
        for line_no, line in enumerate(
            [
                "cat\ta #1, a #1, 1",
                "ant\ta #1, 2",
                "ant\tb #1, 5",
                "dog\ta #4, 6",
                "cut\ta",
            ]
        )
    ],
}


def bm25(tf: int, doc_freq: int, doc_length: int) -> float:
    return (
        log(1 + (2 - doc_freq + 0.5) / (doc_freq + 0.5))
        * 2.2
        * tf
        / (tf + 1.2 * (0.25 + 0.75 * doc_length / 8.5))
    )


EXPECTED = {
    "ranked_search": [
        (1, 1, "b", bm25(1, 2, 7) + bm25(6, 1, 7)),
        (1, 2, "a", bm25(5, 2, 10)),
    ],
    "collocations": [("red", "fox", 5, log2(5 * 10 / (6 * 5)))],
    "trending_words": [(date(2025, 1, 27), 1, "hen", 6, 0, 7 * 10 / (1 * 7))],
    "document_keywords": [
        ("a", 1, "fox", 5, 5 * log(2)),
        ("b", 1, "hen", 6, 6 * log(2)),
    ],
    "distinctive_words_by_folder": [
        ("one", 1, "fox", 5, 0, 2 * 5 * log(23 / 11)),
        ("one", 2, "red", 5, 1, 2 * (5 * log(5 * 23 / (11 * 6)) + log(23 / (12 * 6)))),
        ("two", 1, "hen", 6, 0, 2 * 6 * log(23 / 12)),
        ("two", 2, "the", 5, 1, 2 * (5 * log(5 * 23 / (12 * 6)) + log(23 / (11 * 6)))),
    ],
    "check_input_files": [
        ("one", "a", 1, 0, 0, "ok"),
        ("two", "_c", 1, 1, 1, "hidden"),
        ("two", "b", 2, 0, 0, "short"),
        ("two", "d", 0, 0, 0, "empty"),
        ("two", "e", 0, 0, 0, "missing"),
    ],
    "audit_saved_index": [(1, 5, 1, 1, 1, 1, 1, False)],
    "reconcile_counts_with_index": [
        (1, "ant", 3, 2, "differs"),
        (1, "dog", None, 4, "uncounted"),
        (1, "elk", 1, None, "unindexed"),
        (1, "the", 4001, None, "stop_word"),
    ],
    "vocabulary_growth": [
        (date(2025, 1, 20), 2, 10, 2, 2),
        (date(2025, 1, 27), 1, 17, 3, 4),
    ],
    "case_variants": [("red", 2, 6, "red", 5)],
    "document_vocabulary": [("_c", 0, 0, 0, 0), ("a", 10, 2, 0, 1), ("b", 7, 2, 1, 1)],
    "stop_list_audit": [("the", 1, 6, "rare")],
    "stop_word_threshold_sweep": [(250 * 4**step, 0, 4, 23, 6, 2) for step in range(7)],
    "folder_stop_words": [
        ("one", "fox", 1, 1.0, 5),
        ("one", "red", 1, 1.0, 5),
        ("one", "the", 1, 1.0, 1),
    ],
    "prefix_completion": [
        (word[:end], 1, word, n_docs)
        for word, n_docs in [("fox", 1), ("hen", 1), ("red", 2)]
        for end in (1, 2, 3)
    ],
    # "red" and "fox" co-occur 9 times at distance 1 and 7 times at distance 3.
    "word_cooccurrence": [
        ("fox", 1, "red", 16, 1.0),
        ("hen", 1, "red", 1, 1.0),
        ("red", 1, "fox", 16, 16 / 17),
        ("red", 2, "hen", 1, 1 / 17),
    ],
    "dropped_tokens_report": [
        ("one", "kept", 11, 3, "fox"),
        ("two", "kept", 12, 3, "hen"),
    ],
    "fragment_counts": [
        ("fox", 5, True),
        ("hen", 6, True),
        ("red", 6, True),
        ("the", 6, True),
    ],
    "word_dictionary": [
        (1, "fox", 5, 1, log(2)),
        (2, "hen", 6, 1, log(2)),
        (3, "red", 6, 2, 0.0),
    ],
    "compare_saved_indexes": [(1, "cat", "b", "plain"), (1, "dog", "a", "frequency")],
    "read_saved_index": [
        (1, line, word, doc, line)
        for line, word in [(1, "ant"), (2, "cat")]
        for doc in "ab"
    ],
    "read_saved_frequency_index": [
        (1, 0, "cat", "a", 2, 1),
        (1, 1, "ant", "a", 1, 2),
        (1, 2, "ant", "b", 1, 5),
        (1, 3, "dog", "a", 4, 6),
    ],
    # All saved postings are overwritten because their documents also appear in the new corpus.
    "merge_saved_and_new_index": [
        (1, "fox", "a #5"),
        (2, "hen", "b #6"),
        (3, "red", "a #5, b #1"),
    ],
    "lookup_words": [
        ("hen", "found", 2, 1, "b #6"),
        ("red", "found", 3, 2, "a #5, b #1"),
        ("the", "stop", None, None, None),
    ],
    "ranked_search_posting_blocks": [
        (1, 1, 2, "b", bm25(1, 2, 7) + bm25(6, 1, 7)),
        (1, 2, 1, "a", bm25(5, 2, 10)),
    ],
    "union_corpora_counts": [
        ("elk", 0, 1, 1, False),
        ("fox", 5, 0, 5, False),
        ("hen", 6, 0, 6, False),
        ("red", 6, 1, 7, False),
        ("the", 6, 3995, 4001, True),
    ],
    "merge_saved_counts": [
        ("ant", 3, 1, False),
        ("cat", 2, 1, False),
        ("elk", 1, 1, False),
        ("the", 4001, 1, True),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny")
    for table_name, records in TABLES.items():
        write_table(data_dir, table_name, records)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, name):
    assert sorted_rows(QUERIES[name](spark, tiny_dir)) == [
        pytest.approx(row) for row in EXPECTED[name]
    ]


def test_document_families_link_transitively_on_rare_words_with_min_tf_of_three(
    spark, tmp_path
):
    texts = {
        "c": "ant ant ant",
        "b": "ant ant ant bee bee bee",
        "d": "bee bee bee",
        "a": "ant ant",
        "e": None,
    }
    write_table(
        tmp_path,
        "corpus_lines",
        [(doc, "one", 0, text, START, START) for doc, text in texts.items()],
    )
    write_table(tmp_path, "stop_list", [])
    expected = [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("e", "e", 1),
    ]
    assert sorted_rows(QUERIES["document_families"](spark, str(tmp_path))) == expected


def test_vocabulary_coverage_writes_counts_in_rank_order(spark, tiny_dir, tmp_path):
    QUERIES["vocabulary_coverage"](spark, tiny_dir, f"{tmp_path}/out")
    assert read_part_file_lines(tmp_path / "out") == [
        "hen\t6",
        "red\t6",
        "the\t6",
        "fox\t5",
    ]


def test_read_saved_counts_writes_valid_rows_to_table(spark, tiny_dir, tmp_path):
    QUERIES["read_saved_counts"](spark, tiny_dir, f"{tmp_path}/out")
    stored_counts = read_table(spark, f"{tmp_path}/out/counts").select("word", "freq")
    assert sorted_rows(stored_counts) == [
        ("ant", 3),
        ("cat", 2),
        ("elk", 1),
        ("the", 4001),
    ]
