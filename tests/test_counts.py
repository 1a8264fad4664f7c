import pytest

from termloom import (
    corpus_stats,
    discover_stopwords,
    frequent_words,
    merge_counts,
    rank_by_frequency,
    skip_words,
    sort_by_word,
    tokenize,
    top_words,
    word_count,
)
from termloom.operators.stopwords import prune_dominant_words
from termloom.operators.word_lists import drop_from_arrays
from tests.support import rows, sorted_rows, table, make_words_df

RANKED_COUNTS = [
    (1, "the", 5),
    (2, "cat", 2),
    (3, "dog", 2),
    (4, "and", 1),
    (5, "bird", 1),
    (6, "ran", 1),
    (7, "saw", 1),
]


@pytest.fixture
def counts(pets):
    return word_count(tokenize(pets))


def test_ranks_by_descending_frequency_and_breaks_ties_by_word(counts, either_plan):
    assert rows(rank_by_frequency(counts)) == RANKED_COUNTS


def test_top_words_returns_at_most_limit(counts):
    assert rows(top_words(counts, 2)) == RANKED_COUNTS[:2]
    assert rows(top_words(counts)) == RANKED_COUNTS


def test_frequency_threshold_is_exclusive(pets, counts):
    assert rows(frequent_words(counts, 2)) == [("the", 5)]
    assert rows(discover_stopwords(pets, threshold=1)) == RANKED_COUNTS[:3]


def test_case_sensitive_counts_sort_uppercase_first(pets):
    actual = rows(sort_by_word(word_count(tokenize(pets, case_sensitive=True))))
    assert actual[:3] == [("Dog", 1), ("The", 2), ("and", 1)]
    assert actual[-1] == ("the", 3)


def test_merged_counts_do_not_overflow_32_bits(spark, counts):
    extra_counts = table(spark, "freq long, word string", [(2**40, "cat"), (1, "cat")])
    assert dict(rows(merge_counts(counts, extra_counts)))["cat"] == 2**40 + 3


def test_skip_words_are_matched_literally(spark, pets, either_plan):
    tokens = tokenize(pets)
    assert skip_words(tokens, make_words_df(spark, "cat", "cat")).count() == 11
    assert (
        skip_words(tokens, make_words_df(spark, "Cat", " cat", "c.*", "", None)).count()
        == 13
    )


def test_drop_from_arrays_keeps_remaining_words_in_order(spark, either_plan):
    sequences = table(
        spark, "words array<string>", zip([["b", "x", "a", "x", "b"]] * 2 + [["c"]])
    )
    actual = sorted_rows(drop_from_arrays(sequences, make_words_df(spark, "x", None)))
    assert actual == [(["b", "a", "b"],), (["b", "a", "b"],), (["c"],)]


def test_corpus_totals(spark, pets):
    assert rows(corpus_stats(pets)) == [(2, 3, 13, 7)]
    assert rows(corpus_stats(pets, make_words_df(spark, "the"))) == [(2, 3, 8, 6)]
    assert rows(corpus_stats(pets.limit(0))) == [(0, 0, 0, 0)]


def test_pruning_repeats_until_no_word_dominates(spark):
    dominant_counts = [(f"w{power:02d}", 3**power) for power in range(3, 30)]
    rare_counts = [(f"rare{i}", 1) for i in range(10)]
    actual = sorted_rows(
        prune_dominant_words(
            table(spark, "word string, freq long", dominant_counts + rare_counts),
            one_in=2,
        )
    )
    remaining_totals = [
        10 + sum(freq for _, freq in dominant_counts[: i + 1])
        for i in range(len(dominant_counts))
    ]
    assert actual == [
        (*count, len(dominant_counts) - i, remaining_totals[i])
        for i, count in enumerate(dominant_counts)
    ]
