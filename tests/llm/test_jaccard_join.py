import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from termloom.llm import own_shingles
from termloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import configured, rows, sorted_rows, table


def shingles(text: str | None, n_words: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    )


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate clusters of texts by making small edits to random members, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = [f"notice{i}" for i in range(25)]
    for _ in range(12):
        body = [f"w{rng.randrange(300)}" for _ in range(rng.choice([2, 10, 40, 90]))]
        cluster = [body + boilerplate * rng.randrange(2)]
        for _ in range(18):
            words = list(rng.choice(cluster))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = [
                f"W{rng.randrange(300)}"
            ] * rng.randrange(2)
            cluster.append(words)
        texts += [rng.choice([" ", "\t", "\r\n"]).join(words) for words in cluster]
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, "ONE", "É", "é", "a b", "a b"]


@pytest.mark.parametrize(
    "n_words, threshold, is_large",
    [(3, "0.9", False), (5, "0.8", True), (1, "0.5", False)],
)
def test_links_and_classes_match_all_pairs_comparison(
    spark, request, n_words, threshold, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    texts = generate_near_duplicate_texts(n_words)
    sets = [shingles(text, n_words) for text in texts]
    set_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    links = {
        (left, right): float(jaccard)
        for left, right in combinations(sorted(set(set_ids)), 2)
        if sets[left]
        and (
            jaccard := Fraction(
                len(sets[left] & sets[right]), len(sets[left] | sets[right])
            )
        )
        >= Fraction(threshold)
    }
    components = list(set_ids)
    for link in links:
        low, high = sorted(components[endpoint] for endpoint in link)
        components = [
            low if component == high else component for component in components
        ]

    join = JaccardJoin(
        documents(spark, texts).repartition(3), n_words, float(threshold)
    )
    assert len(links) > 50
    assert sorted_rows(join.links()) == [
        (*link, pytest.approx(links[link])) for link in sorted(links)
    ]
    assert sorted_rows(join.membership()) == list(enumerate(set_ids))
    assert sorted_rows(join.classes()) == [
        (doc_id, 1, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]


@pytest.mark.parametrize("max_parcels", [4096, 7], ids=["direct", "by relays"])
def test_exclusive_shingle_counts_are_exact_with_many_buckets_per_partition(
    spark, monkeypatch, max_parcels
):
    monkeypatch.setattr(own_shingles, "_MAX_PARCELS", max_parcels)
    monkeypatch.setattr(own_shingles, "_BUCKET_TEXT_BYTES", 5000)
    sets = [shingles(text, 3) for text in generate_near_duplicate_texts(0)]
    doc_freq = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        actual = sorted_rows(
            own_shingles.count_exclusive_shingles(
                documents(spark, generate_near_duplicate_texts(0)), 3
            )
        )
    assert actual == [
        (
            doc_id,
            1,
            len(shingle_set),
            sum(doc_freq[shingle] == 1 for shingle in shingle_set),
        )
        for doc_id, shingle_set in enumerate(sets)
    ]


@pytest.fixture
def n_verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification against full shingle sets."""
    original_verify = JaccardJoin._verified
    counts = []

    def count_and_verify(join, pairs):
        counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return counts


def test_large_cluster_verifies_few_pairs_per_document(spark, n_verified):
    words = [f"w{i}" for i in range(150)]
    variants = [
        " ".join([*words[: i % 150], f"own{i}", *words[i % 150 + 1 :]])
        for i in range(900)
    ]
    classes = JaccardJoin(documents(spark, variants + [variants[0]] * 450)).classes()
    assert rows(classes.groupBy("component_id").count()) == [(0, 1350)]
    assert sum(n_verified) < 5 * len(variants)


def test_long_templated_documents_are_pruned_before_verification(spark, n_verified):
    rng = random.Random(0)
    originals = [
        [f"w{i}" if i % 20 else f"v{rng.randrange(10)}" for i in range(2550)]
        for _ in range(200)
    ]
    # The appended words make each copy's signature twice as long as the original's.
    copies = [words + [f"appendix{i}" for i in range(40)] for words in originals[:3]]
    classes = JaccardJoin(
        documents(spark, map(" ".join, originals + copies)), n_words=3, threshold=0.9
    ).classes()
    assert [row[-1] for row in sorted_rows(classes)] == [*range(200), 0, 1, 2]
    assert sum(n_verified) == 3


def test_deduplication_keeps_one_row_per_class(spark):
    records = [
        (7, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (5, "c"),
        (5, "c d e f g h"),
        (None, "a b"),
        (8, None),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(
            table(spark, "doc_id long, text string", records), "size", "stays"
        )
    )
    expected = [(None, "a b"), (3, "A  b"), (5, "c d e f g h"), (8, None), (9, None)]
    assert sorted_rows(deduplicated.select("doc_id", "text")) == expected
    assert_conflicting_columns_preserved(deduplicated)
