"""Tests for the trained models, using dense NumPy reference results and synthetic data with known structure."""

import random
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pytest

from termloom.models import embeddings
from termloom.models.clustering import fit_clusters
from termloom.models.convergence import NotConvergedError
from termloom.models.embeddings import (
    embed_vocabulary,
    fit_word_vectors,
    find_nearest_words,
)
from termloom.models.latent_semantics import fit_semantic_space, project_documents
from termloom.models.subjects import SubjectModel, accuracy
from termloom.models.topics import fit_topics
from termloom.operators.associations import count_cooccurrences
from termloom.operators.index import build_postings
from termloom.queries import learning
from termloom.queries.common_sql import CORPUS_CTES
from termloom.sources.results import read_table
from tests.support import (
    get_data_folder,
    fetch_rows,
    rows,
    sorted_rows,
    table,
    make_words_df,
)

TOPICS = "pqr"


@dataclass
class Dense:
    docs: list[str]
    words: list[str]
    counts: np.ndarray

    @classmethod
    def of(cls, data_dir: str) -> "Dense":
        words, docs, tf = zip(
            *fetch_rows(
                data_dir, f"WITH {CORPUS_CTES} SELECT word, doc, tf FROM postings"
            )
        )
        (doc_names, doc_idx), (vocabulary, word_idx) = (
            np.unique(keys, return_inverse=True) for keys in (docs, words)
        )
        counts = np.zeros((len(doc_names), len(vocabulary)))
        counts[doc_idx, word_idx] = tf
        return cls(doc_names.tolist(), vocabulary.tolist(), counts)

    def unit_vectors(self) -> np.ndarray:
        tfidf = self.counts * np.log(len(self.docs) / (self.counts > 0).sum(axis=0))
        return tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def sample() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def themed(spark):
    """Return 60 documents that mix shared and topic words (names start with the topic), plus two with no tokens."""
    rng = random.Random(1)

    def generate_line(topic: str) -> str:
        return " ".join(
            rng.choice([topic, topic, "any"]) + rng.choice(ascii_lowercase[:12])
            for _ in range(30)
        )

    lines = [
        (f"{topic}{i:02d}", generate_line(topic)) for topic in TOPICS for i in range(20)
    ]
    return table(
        spark, "doc string, text string", [*lines, ("blank", None), ("digits", "1 2 3")]
    )


def test_clusters_are_compact_and_distances_match_numpy(spark, sample, tmp_path):
    dense = Dense.of(sample)
    vectors = dense.unit_vectors()
    assignments_df = learning.cluster_documents(spark, sample, f"{tmp_path}/centres")
    docs, clusters, distances = map(np.array, zip(*sorted_rows(assignments_df)))
    centroid_sums = (
        read_table(spark, f"{tmp_path}/centres")
        .toPandas()
        .groupby("cluster_no")["weight"]
        .sum()
    )
    assert centroid_sums.tolist() == pytest.approx(
        [vectors[clusters == c].mean(axis=0).sum() for c in range(6)]
    )
    assert docs.tolist() == dense.docs
    assert set(clusters) == set(range(6))
    centroid_distances = np.stack(
        [
            np.linalg.norm(vectors - vectors[clusters == c].mean(axis=0), axis=1)
            for c in range(6)
        ]
    )
    np.testing.assert_allclose(
        distances, centroid_distances[clusters, np.arange(len(docs))], atol=1e-6
    )
    assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-6) >= 0.95
    assert np.sum(distances**2) <= (1 - 7.5 / (len(docs) - 1)) * np.sum(
        (vectors - vectors.mean(axis=0)) ** 2
    )


def test_no_cluster_is_empty_when_most_documents_are_duplicates(spark):
    postings = [("same", f"copy{i}", 2) for i in range(12)] + [("other", "loner", 1)]
    assignments = rows(
        fit_clusters(
            table(spark, "word string, doc string, tf long", postings), k=3
        ).members
    )
    assert {cluster_no for _, cluster_no, _ in assignments} == {0, 1, 2}
    assert [distance for *_, distance in assignments] == pytest.approx(
        [0] * 13, abs=1e-6
    )


def test_semantic_components_are_singular_vectors(spark, sample, tmp_path):
    dense = Dense.of(sample)
    vectors = dense.unit_vectors()
    gram = vectors @ vectors.T
    result_pdf = learning.latent_semantic_index(
        spark, sample, f"{tmp_path}/weights"
    ).toPandas()
    assert sorted_rows(
        read_table(spark, f"{tmp_path}/weights").select("word").distinct()
    ) == list(zip(dense.words))
    coordinates = (
        result_pdf.pivot(index="doc", columns="component", values="coordinate")
        .loc[dense.docs]
        .to_numpy()
    )
    singular_values = (
        result_pdf.groupby("component")["singular_value"].first().to_numpy()
    )
    np.testing.assert_allclose(
        singular_values, np.sqrt(np.linalg.eigvalsh(gram)[::-1][:10]), rtol=0.05
    )
    np.testing.assert_allclose(
        coordinates.T @ coordinates, np.diag(singular_values**2), atol=1e-6
    )
    assert np.all(
        np.linalg.norm(gram @ coordinates - coordinates * singular_values**2, axis=0)
        <= 0.1 * singular_values**3
    )


def test_semantic_space_is_capped_at_matrix_rank_and_projection_matches_fit(spark):
    texts = ["ant bee", "ant bee", "cow cow doe", "elk", "elk elk"]
    corpus = table(
        spark,
        "doc string, text string",
        [(str(i), f"all {text}") for i, text in enumerate([*texts, ""])],
    )
    space = fit_semantic_space(build_postings(corpus))
    fitted = sorted_rows(space.coordinates.drop("singular_value"))
    assert [row[:2] for row in fitted] == [
        (doc, component) for doc in "01234" for component in (1, 2, 3)
    ]
    projected = sorted_rows(
        project_documents(build_postings(corpus), space.word_weights)
    )
    assert [row[2] for row in projected] == pytest.approx(
        [row[2] for row in fitted], abs=1e-9
    )


def test_topic_model_outperforms_unigram_baseline(spark, sample, tmp_path):
    dense = Dense.of(sample)
    result_pdf = learning.topic_model(spark, sample, str(tmp_path)).toPandas()
    assert sum(
        read_table(spark, f"{tmp_path}/{name}").count() for name in ("topics", "mixes")
    ) == len(result_pdf)
    weights = result_pdf.pivot(index=["kind", "item"], columns="topic", values="weight")
    word_topics = weights.loc["word"].loc[dense.words].to_numpy()
    doc_topics = weights.loc["doc"].loc[dense.docs].to_numpy()
    assert weights.shape == (len(dense.words) + len(dense.docs), 6)
    assert weights.to_numpy().min() >= 0
    np.testing.assert_allclose(word_topics.sum(axis=0), 1)
    np.testing.assert_allclose(doc_topics.sum(axis=1), 1)
    doc_idx, word_idx = dense.counts.nonzero()
    unigram_probs = dense.counts.sum(axis=0) / dense.counts.sum()
    log_ratios = np.log(
        (doc_topics[doc_idx] * word_topics[word_idx]).sum(axis=1)
        / unigram_probs[word_idx]
    )
    assert np.average(log_ratios, weights=dense.counts[doc_idx, word_idx]) >= 0.1


def test_held_out_accuracy_exceeds_majority_class_baseline(spark, sample, tmp_path):
    predicted = dict(rows(learning.classify_subjects(spark, sample, str(tmp_path))))
    assert sorted(predicted) == Dense.of(sample).docs
    labels = [
        row
        for row in fetch_rows(sample, "FROM doc_subjects WHERE subject IS NOT NULL")
        if row[0] in predicted
    ]
    train_labels = [subject for _, subject, held_out in labels if not held_out]
    test_set = [(doc, subject) for doc, subject, held_out in labels if held_out]
    majority_class = max(set(train_labels), key=train_labels.count)
    score = np.mean([predicted[doc] == subject for doc, subject in test_set])
    assert (
        score >= np.mean([subject == majority_class for _, subject in test_set]) + 0.2
    )
    assert rows(read_table(spark, f"{tmp_path}/accuracy")) == [
        (len(test_set), pytest.approx(score))
    ]


def test_reloaded_subject_model_predicts_synthetic_topics(spark, themed, tmp_path):
    postings = build_postings(themed)
    labels = [(f"{topic}{i:02d}", topic) for topic in TOPICS for i in range(20)]
    train_df = table(spark, "doc string, subject string", [*labels[::4], labels[1]])
    SubjectModel.fit(postings, train_df).save(str(tmp_path))
    model = SubjectModel.load(spark, str(tmp_path))
    assert rows(
        accuracy(
            model.predict(postings), table(spark, "doc string, subject string", labels)
        )
    ) == [(60, 1.0)]
    assert rows(
        model.predict(
            table(spark, "word string, doc string, tf long", [("unseen", "x", 1)])
        )
    ) == [("x", "p")]


def test_predicts_null_subject_without_training_labels(spark, pets):
    postings = build_postings(pets)
    model = SubjectModel.fit(
        postings,
        table(spark, "doc string, subject string", [("a.txt", None), ("gone", "law")]),
    )
    assert sorted_rows(model.predict(postings)) == [("a.txt", None), ("b.txt", None)]


def test_nearest_words_belong_to_same_topic(themed):
    vectors = fit_word_vectors(count_cooccurrences(themed), width=4)
    assert [np.linalg.norm(vector) for _, vector in rows(vectors)] == pytest.approx(
        [1] * 48
    )
    pairs = [
        (word, neighbour)
        for word, _, neighbour, _ in rows(find_nearest_words(vectors))
        if word[0] in TOPICS
    ]
    assert len(pairs) == 36 * 5
    assert np.mean([word[0] == neighbour[0] for word, neighbour in pairs]) >= 0.9


def test_nearest_words_have_high_recall(spark):
    points = np.random.default_rng(0).normal(size=(2000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = table(
        spark,
        "word string, vector array<double>",
        [(str(i), point) for i, point in enumerate(points)],
    )
    cosines = points @ points.T - 2 * np.eye(len(points))
    top5_cutoffs = np.sort(cosines, axis=1)[:, -5]
    actual = [
        (int(word), int(neighbour), cosine)
        for word, _, neighbour, cosine in rows(
            find_nearest_words(vectors, block_size=128)
        )
    ]
    assert len(actual) == 5 * len(points)
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [cosines[word, neighbour] for word, neighbour, _ in actual]
    )
    assert (
        np.mean(
            [
                cosines[word, neighbour] >= top5_cutoffs[word]
                for word, neighbour, _ in actual
            ]
        )
        >= 0.9
    )


def assert_nearest_words_equal_brute_force(
    spark, points: np.ndarray, **kwargs: int
) -> None:
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    words = [f"w{i:05d}" for i in range(len(points))]
    cosines = points @ points.T - 3 * np.eye(len(points))
    nearest = np.argsort(-cosines.round(9), axis=1, kind="stable")[
        :, : min(5, len(points) - 1)
    ]
    expected = [
        (i, rank, j)
        for i, neighbours in enumerate(nearest)
        for rank, j in enumerate(neighbours, 1)
    ]
    actual = sorted_rows(
        find_nearest_words(
            table(spark, "word string, vector array<double>", zip(words, points)),
            **kwargs,
        )
    )
    assert [row[:3] for row in actual] == [
        (words[i], rank, words[j]) for i, rank, j in expected
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[i, j] for i, _, j in expected]
    )


@pytest.mark.parametrize("width", [3, 16])
def test_nearest_words_are_exact_across_many_blocks(spark, width):
    assert_nearest_words_equal_brute_force(
        spark, np.random.default_rng(0).normal(size=(2000, width)), block_size=32
    )


def test_nearest_words_search_prunes_most_shards_for_clustered_vectors(
    spark, monkeypatch
):
    angles = np.arange(1600) // 100 * np.pi / 8
    original_visits = embeddings._visits
    visit_counts = []

    def spy_visits(*args):
        visit_counts.append(original_visits(*args).count())
        return original_visits(*args)

    monkeypatch.setattr(embeddings, "_visits", spy_visits)
    points = np.random.default_rng(2).normal(
        np.column_stack([np.cos(angles), np.sin(angles)] * 4), 0.01
    )
    assert_nearest_words_equal_brute_force(spark, points, block_size=32, shard_size=100)
    assert visit_counts[0] < 0.25 * 16 * len(points)


def test_nearest_words_break_ties_alphabetically_across_shards(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 4))
    points[::3] = points[0]
    points[1::6] = points[1] + 1e-7 * rng.normal(size=(100, 4))
    assert_nearest_words_equal_brute_force(spark, points, block_size=8, shard_size=100)


@pytest.mark.parametrize(
    "n_words, shard_size", [(0, 4), (1, 4), (2, 4), (4, 4), (4, 1)]
)
def test_nearest_words_include_all_other_words_in_tiny_vocabulary(
    spark, n_words, shard_size
):
    axis_vectors = np.array([[1.0, 0], [-1, 0], [0, 1], [0, -1]])
    assert_nearest_words_equal_brute_force(
        spark, axis_vectors[:n_words], shard_size=shard_size
    )


def test_every_indexed_word_has_stored_vector_and_five_neighbours(
    spark, awkward_dir, tmp_path
):
    neighbour_rows = rows(
        learning.word_embeddings(spark, awkward_dir, f"{tmp_path}/vectors")
    )
    stored_words = [word for word, _ in rows(read_table(spark, f"{tmp_path}/vectors"))]
    assert sorted(zip(stored_words)) == sorted(
        fetch_rows(awkward_dir, f"WITH {CORPUS_CTES} SELECT word FROM word_stats")
    )
    assert sorted(row[:2] for row in neighbour_rows) == [
        (word, rank) for word in sorted(stored_words) for rank in range(1, 6)
    ]
    assert all(word != neighbour for word, _, neighbour, _ in neighbour_rows)


def test_embeddings_fall_back_to_stop_word_and_document_context_for_isolated_words(
    spark,
):
    texts = [
        ("a", "cat dog bird"),
        ("a", "heading"),
        ("b", "the elk"),
        ("b", "the cat"),
        ("c", "hermit"),
    ]
    corpus = table(spark, "doc string, text string", texts)
    vectors = dict(
        rows(
            embed_vocabulary(
                build_postings(corpus, make_words_df(spark, "the")),
                count_cooccurrences(corpus),
            )
        )
    )
    assert vectors.pop("hermit") is None
    norms = {word: np.linalg.norm(vector) for word, vector in vectors.items()}
    assert norms == pytest.approx(
        dict.fromkeys(["bird", "cat", "dog", "elk", "heading"], 1)
    )


@pytest.mark.parametrize("fit", [fit_clusters, fit_topics])
def test_fit_raises_if_not_converged_within_max_iterations(pets, fit):
    with pytest.raises(NotConvergedError):
        fit(build_postings(pets), k=2, max_iterations=1)
