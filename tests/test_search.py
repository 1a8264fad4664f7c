import random
from collections import Counter
from datetime import datetime, timezone
from fnmatch import fnmatchcase

import pytest

from termloom import build_postings
from termloom.operators.history_search import match_as_of
from termloom.operators.keywords import build_keyword_groups, nearest_documents
from termloom.operators.spelling import suggest_spellings, link_spelling_variants
from termloom.operators.top_matches import generate_candidates, top_matches
from termloom.operators.wildcards import expand_patterns, match_wildcards
from termloom.workspace import materialize
from tests.support import rows, sorted_rows, table, make_words_df


def searches(spark, *terms: str | tuple[str, str]):
    pairs = (
        search if isinstance(search, tuple) else (search, None) for search in terms
    )
    records = [(search_id, *pair) for search_id, pair in enumerate(pairs)]
    return table(spark, "search_id long, terms string, excluded_terms string", records)


def lines(spark, *records: tuple):
    return table(
        spark, "folder string, doc string, byte_offset long, text string", records
    )


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def generate_word_counts(seed: int, longest: int) -> dict[str, int]:
    rng = random.Random(seed)
    return {
        "".join(rng.choices("abc", k=rng.randint(1, longest))): rng.randint(1, 9)
        for _ in range(200)
    }


def test_match_as_of_searches_history_at_arbitrary_timestamps(spark):
    days = [
        None,
        *(datetime(2025, 1, day, tzinfo=timezone.utc) for day in range(1, 10)),
    ]
    intervals = [("cat", 1, 2, 4), ("cat", 9, 4, 4), ("cat", 2, 4, 0), ("dog", 1, 5, 7)]
    history = [
        (word, "d", tf, days[start], days[end]) for word, tf, start, end in intervals
    ]
    history = table(
        spark,
        "word string, doc string, tf long, valid_from timestamp, valid_to timestamp",
        history,
    )
    as_of_df = table(
        spark, "as_of timestamp", [(days[day],) for day in (0, 1, 2, 3, 4, 4, 6, 7, 9)]
    )
    actual = (
        match_as_of(history, as_of_df, searches(spark, ("cat", "dog")))
        .toArrow()
        .sort_by("as_of")
        .to_pydict()
    )
    assert actual["as_of"] == [days[day] for day in (2, 3, 4, 7, 9)]
    assert actual["n_hits"] == [1, 1, 2, 2, 2]


def test_patterns_expand_like_shell_wildcards(spark):
    rng = random.Random(0)
    words = generate_word_counts(3, longest=7)
    patterns = {"".join(rng.choices("abc**", k=rng.randint(1, 7))) for _ in range(300)}
    actual_df = expand_patterns(
        table(spark, "pattern string", zip(patterns)), make_words_df(spark, *words)
    )
    assert sorted_rows(actual_df) == sorted(
        (pattern, word)
        for pattern in patterns
        for word in words
        if fnmatchcase(word, pattern)
    )


def test_wildcard_search_expands_prefixes_and_allows_overlapping_patterns(spark, pets):
    stop_words = make_words_df(spark, "the")
    postings = materialize(build_postings(pets, stop_words))
    searches_df = searches(spark, "*a* ca the", ("do", "b*d"), "the", "dog z*")
    actual_df = match_wildcards(
        postings, postings.select("word").distinct(), searches_df, stop_words
    )
    assert sorted_rows(actual_df) == [(0, "a.txt", 3, 4), (1, "a.txt", 1, 1)]


def test_nearest_documents_avoids_all_pairs_for_templated_documents(spark):
    docs = [f"{i:03d}" for i in range(500)]
    weights = [
        (doc, word, weight)
        for doc in docs
        for word, weight in (("shared", 3.0), (f"own{doc}", 4.0))
    ]
    keywords = table(spark, "doc string, word string, weight double", weights)
    _, queries, postings = build_keyword_groups(keywords, 3)
    assert generate_candidates(queries, postings, 3, 3).count() == 3
    expected = [
        (doc, rank, neighbor, pytest.approx(9 / 25))
        for doc in docs
        for rank, neighbor in enumerate(
            [other for other in docs[:3] if other != doc][:2], 1
        )
    ]
    assert sorted_rows(nearest_documents(keywords, k=2)) == expected


def test_top_matches_is_exact_and_prunes_most_candidates(spark, either_plan):
    rng = random.Random(0)
    pairs = [(word, doc) for doc in range(600) for word in rng.sample(range(12), 3)]
    postings = [(word, doc, rng.paretovariate(1) // 1) for word, doc in pairs]
    queries = [
        (query, word, rng.choice([1.0, 2.0]))
        for query in range(30)
        for word in rng.sample(range(14), 3)
    ]
    scores = Counter()
    for query, word, query_weight in queries:
        scores.update(
            {
                (query, doc): query_weight * weight
                for doc_word, doc, weight in postings
                if doc_word == word
            }
        )
    ranked = sorted(scores, key=lambda pair: (-scores[pair], pair))
    top_pairs = [
        pair
        for query in range(30)
        for pair in [pair for pair in ranked if pair[0] == query][:4]
    ]

    queries_df = table(spark, "query long, word long, query_weight double", queries)
    postings_df = table(spark, "word long, doc long, weight double", postings)
    assert sorted_rows(
        top_matches(queries_df, postings_df, k=4).drop("place")
    ) == sorted((*pair, scores[pair]) for pair in top_pairs)
    assert generate_candidates(queries_df, postings_df, 4, 4).count() < len(scores) / 2


def test_spelling_suggestions_match_brute_force(spark):
    counts = generate_word_counts(1, longest=7)
    query_words = [
        "d",
        "dd",
        "ad",
        "abcd",
        "dddddd",
        "cabbacab",
        "aaaaaaaaa",
        next(iter(counts)),
    ]
    expected = [
        (word, candidate, distance)
        for word in query_words[:-1]
        for candidate in counts
        if word not in counts and (distance := edit_distance(word, candidate)) <= 2
    ]
    actual_df = suggest_spellings(
        table(spark, "word string, freq long", counts.items()),
        make_words_df(spark, *query_words),
        k=1000,
    )
    assert sorted_rows(actual_df.select("typed", "suggestion", "distance")) == sorted(
        expected
    )


@pytest.mark.parametrize("stem", ["", "s" * 61])
def test_spelling_variant_links_match_brute_force(spark, stem):
    counts = generate_word_counts(2, longest=5)

    def find_parent(word: str) -> str | None:
        candidates = [
            other
            for other in counts
            if counts[other] > counts[word] and edit_distance(word, other) == 1
        ]
        return min(candidates, key=lambda other: (-counts[other], other), default=None)

    parents = {
        stem + word: (parent := find_parent(word)) and stem + parent for word in counts
    }

    def find_root_and_depth(word: str) -> tuple[str, int]:
        root, depth = (
            find_root_and_depth(parents[word]) if parents[word] else (word, -1)
        )
        return root, depth + 1

    prefixed_counts = [(stem + word, freq) for word, freq in counts.items()]
    actual = rows(
        link_spelling_variants(
            table(spark, "word string, freq long", prefixed_counts), min_length=1
        )
    )
    assert sorted(actual) == sorted(
        (word, freq, parents[word], *find_root_and_depth(word))
        for word, freq in prefixed_counts
    )
