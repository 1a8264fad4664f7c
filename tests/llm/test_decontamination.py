"""Decontamination tests. The benchmark items and the documents that quote them are synthetic."""

import random

import numpy as np
import pytest

from termloom.llm.automaton import Automaton
from termloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, sorted_rows, table


@pytest.mark.parametrize("n_words, longest", [(1, 3), (2, 12), (6, 4), (3, 250)])
def test_automaton_matches_brute_force_search(n_words, longest):
    rng = np.random.default_rng(longest)
    words = rng.integers(1, n_words + 1, 600)
    starts = rng.integers(0, 300, 40)
    lengths = rng.integers(1, longest + 1, 40)
    text = np.concatenate([rng.integers(0, n_words + 1, 500), words])
    patterns = [words[start : start + length] for start, length in zip(starts, lengths)]
    pattern_ids_by_end = [
        [
            pattern_id
            for pattern_id, pattern in enumerate(patterns)
            if np.array_equal(text[: end + 1][-len(pattern) :], pattern)
        ]
        for end in range(len(text))
    ]

    automaton = Automaton(words, starts, lengths)
    matches = automaton.longest_matches(text)
    assert automaton.depths(matches).tolist() == [
        lengths[pattern_ids].max(initial=0) for pattern_ids in pattern_ids_by_end
    ]
    for match, pattern_ids in zip(matches[:, None], pattern_ids_by_end):
        assert set(automaton.with_suffixes(match)) == set(
            automaton.accepting[pattern_ids]
        )


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_hits_match_brute_force_ngram_search(spark, automaton_bytes):
    rng = random.Random(0)
    items, texts = (
        [
            rng.choices(["a", "ab", "b", "é", "7"], k=rng.randint(2, max_length))
            for _ in range(count)
        ]
        for count, max_length in ((25, 8), (60, 40))
    )
    expected = []
    for doc_id, words in enumerate(texts):
        hits = [
            (str(item_id), range(offset, offset + len(ngram)))
            for item_id, item in enumerate(items)
            for ngram in (
                item[start : start + 4] for start in range(max(len(item) - 3, 1))
            )
            for offset in range(len(words))
            if words[offset : offset + len(ngram)] == ngram
        ]
        n_hit = len({position for _, positions in hits for position in positions})
        expected.append(
            (doc_id, len(words), n_hit, sorted({item_id for item_id, _ in hits}))
        )

    raw_texts = [
        "".join(
            word.replace("a", "A") + rng.choice([" ", ",\n", "_"]) for word in words
        )
        for words in texts
    ]
    benchmark = table(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    )
    hits = find_contamination(
        documents(spark, raw_texts), benchmark, 4, automaton_bytes=automaton_bytes
    )
    assert (
        sorted_rows(hits.select("doc_id", "n_words", "n_hit", "item_ids")) == expected
    )
    assert "Exchange" not in get_physical_plan(hits)


def test_span_offsets_refer_to_original_text(spark):
    text = "\U0001f33f Über: WHAT  is--the\ncafé's name?! Not blue moonlight, but: Blue Moon"
    items = [(None, "What is the café's name?", "blue moon"), ("unused", None, "?")]
    benchmark = table(spark, "item_id string, question string, answer string", items)
    result = find_contamination(
        documents(spark, [text]), benchmark, 3, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT  is--the\ncafé's name",
        "Blue Moon",
    ]
    assert (result.n_hit, result.item_ids) == (8, [""])


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, ["one two", "", "three", "one two", "three one two three"]
    ).coalesce(1)
    benchmark = table(spark, "item_id long, text string", [(1, "one two three")])
    assert rows(find_contamination(docs, benchmark).select("n_hit")) == [(0,)] * 4 + [
        (3,)
    ]


def test_multi_megabyte_benchmark_needs_single_scan(spark):
    rng = random.Random(0)
    items = [
        " ".join(f"w{rng.randrange(50_000)}" for _ in range(40)) for _ in range(8000)
    ]
    docs = documents(spark, [f"Quoted: {items[-1]}", " ".join(items[7].split()[:9])])
    result = find_contamination(
        docs, table(spark, "item_id long, text string", enumerate(items))
    )
    assert sorted_rows(result.select("doc_id", "n_hit", "item_ids")) == [
        (0, 40, ["7999"]),
        (1, 0, []),
    ]
    assert result.inputFiles() == []


def test_edge_case_rows_are_dropped_only_if_contaminated(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} the very end"])
    docs = add_conflicting_columns(docs.union(docs), "spans")
    benchmark = table(
        spark,
        "item_id long, text string",
        [(1, "The very end."), (2, "words again"), (3, None)],
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert sorted(doc_id for (doc_id,) in rows(clean_docs.select("doc_id"))) == sorted(
        [0, 1, 2, 3, 6, 7, 8] * 2
    )
    assert clean_docs.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(find_contamination(docs, benchmark))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
