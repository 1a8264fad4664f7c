import numpy as np
import pytest

from termloom.llm.alignment import Alignment, Tokens, build_id_strings
from termloom.llm.cross_tokenizer import TokenizerPair
from termloom.llm.vocabulary import tokenizer_path
from termloom.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    align_tokens_by_bytes,
    documents,
    generate_tokenizer_edge_cases,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, sorted_rows, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a ▁ b",
    "<s> </s> <unk> <0x41>",
    "\x01\x01 x\x02",
    " " * 70 + "x ",
    *generate_tokenizer_edge_cases(600),
]
FIELDS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]


@pytest.fixture(scope="module")
def pair(spark) -> TokenizerPair:
    return TokenizerPair(spark, stretch=700)


@pytest.fixture(scope="module")
def tokens(spark, pair):
    return materialize(
        pair.encode(add_conflicting_columns(documents(spark, TEXTS), "a_ids", "n_a"))
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    return [(doc_id, *row) for doc_id, row in enumerate(align_tokens_by_bytes(TEXTS))]


def test_alignment_matches_hand_computed_example():
    a = Tokens(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), np.array([2, 5, 6, 9]))
    b = Tokens(
        np.array([5, 6, 7, 8, 9]), np.array([0, 3, 3, 5]), np.array([3, 5, 6, 7, 9])
    )
    alignment = Alignment(a, b)
    assert alignment.groups(build_id_strings(10)).to_pylist() == [
        "1,2|5,6;3|7",
        "",
        "4|8,9",
    ]
    links = [
        [(link["a"], link["b"]) for link in doc_links]
        for doc_links in alignment.links().to_pylist()
    ]
    assert links == [[(0, 0), (1, 0), (1, 1), (2, 2)], [], [(0, 0), (0, 1)]]


def test_links_and_groups_match_brute_force_without_shuffle(pair, tokens, expected):
    aligned = pair.align(tokens)
    assert aligned.columns == FIELDS
    assert sorted_rows(aligned) == [row[:-2] for row in expected]
    assert "Exchange" not in get_physical_plan(aligned)


@pytest.mark.parametrize("max_broadcast_pairs", [0, 50, 10**6])
def test_scores_are_independent_of_broadcast_limit(
    pair, tokens, expected, max_broadcast_pairs
):
    counts = materialize(pair.count_links(tokens))
    scored = pair.score(
        tokens,
        counts,
        *FIELDS,
        details=FIELDS[-2:],
        max_broadcast_pairs=max_broadcast_pairs
    )
    assert sorted_rows(scored) == expected


def test_null_empty_and_non_round_trip_texts_have_no_tokens(expected):
    assert {expected[TEXTS.index(text)][1:6] for text in (None, "", "a ▁ b")} == {
        (0, 0, 0, 0, "")
    }


def test_counts_duplicate_rows_and_null_ids(spark, pair):
    tokens = materialize(
        pair.encode(
            table(
                spark,
                "doc_id long, text string",
                [(1, "the"), (1, "the"), (None, "the")],
            )
        )
    )
    counts = pair.count_links(tokens)
    assert rows(counts.select("n_links", "is_best")) == [(3, True)]
    assert sorted_rows(pair.score(tokens, counts, "doc_id", max_broadcast_pairs=0)) == [
        (None, 1, 3),
        *[(1, 1, 3)] * 2,
    ]
    assert (
        sorted_rows(pair.score(tokens, counts.limit(0), "n_links")) == [(1, 0, 0)] * 3
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="spells its text"):
        TokenizerPair(spark, tokenizer_path("word_bpe_49k.json"))
