"""Quality classifier tests. The prose and its corrupted variants are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.boosting import BoostingOptions, fit_trees
from termloom.llm.quality import drop_low_quality, score_quality, train_quality_model
from termloom.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table


def test_text_statistics_match_hand_computed_example():
    actual = {
        name: values[1]
        for name, values in compute_text_statistics(
            pa.array(["", "Ab 1\n- cd...\nAb 1", " "])
        ).items()
    }
    expected = {
        "n_bytes": 17,
        "upper_case_share": 2 / 17,
        "n_words": 6,
        "longest_word_bytes": 5,
        "repeated_word_share": 2 / 6,
        "top_pair_share": 2 / 5,
        "repeated_line_share": 1 / 3,
        "bullet_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_trees_learn_xor_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0)).astype(float)
    model = fit_trees(
        features[:3000], labels[:3000], BoostingOptions(n_trees=30, feature_share=1.0)
    )
    assert np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:]) > 0.97

    def traverse_tree(sample: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = sample[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse_tree(sample, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            model.base + sum(traverse_tree(sample, tree) for tree in range(30))
            for sample in features[:50]
        ]
    )
    assert model.probability(features[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_separates_corrupted_text_from_prose_on_held_out_documents(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text[:30]}\n" * 20,
    ]
    is_good = [rng.random() < 0.7 for _ in range(600)]
    texts = [
        (str if good else rng.choice(corruptions))(prose(rng, rng.randint(20, 200)))
        for good in is_good
    ]
    labels = [*enumerate(map(int, is_good[:400])), (0, None), (None, 1), (10**6, 0)]
    docs = documents(spark, texts)
    model = train_quality_model(
        docs, table(spark, "doc_id long, quality int", labels), max_training_rows=300
    )
    retained_ids = {doc_id for doc_id, _ in rows(drop_low_quality(docs, model, 0.5))}
    assert (
        np.mean(
            [(doc_id in retained_ids) == is_good[doc_id] for doc_id in range(400, 600)]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "known, low, high", [([], 0.5, 0.5), ([(0, 1), (3, 1), (3, 1), (8, 1)], 0.7, 1)]
)
def test_scores_edge_case_rows_with_no_labels_or_single_class(spark, known, low, high):
    docs = documents(spark, EDGE_CASE_TEXTS)
    docs = add_conflicting_columns(docs.union(docs), "score", "quality", "features")
    scored = score_quality(
        docs, train_quality_model(docs, table(spark, "doc_id long, quality int", known))
    )
    scores = rows(scored.select("text", "score"))
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        low <= score <= high if (text or "").strip() else score == 0
        for text, score in scores
    )
    assert "Exchange" not in get_physical_plan(scored)
    assert_conflicting_columns_preserved(scored)


def test_drops_texts_without_words_and_threshold_is_inclusive(spark):
    untrained_model = fit_trees(np.zeros((0, 0)), np.zeros(0))
    docs = documents(spark, [None, "", " \n", "404", "--- * ---", "中"])
    assert rows(drop_low_quality(docs, untrained_model, 0.5)) == [(5, "中")]


def test_root_split_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 8, (500, 4)).astype(float)
    labels = (features[:, 2] + features[:, 0] / 3 + rng.normal(size=500) > 5).astype(
        float
    )
    model = fit_trees(
        features, labels, BoostingOptions(n_trees=1, depth=1, feature_share=1.0)
    )
    prior = 1 / (1 + np.exp(-model.base))

    def compute_gain(goes_right: np.ndarray) -> float:
        children = labels[goes_right], labels[~goes_right]
        return sum(
            (prior - child).sum() ** 2 / (len(child) * prior * (1 - prior) + 1)
            for child in children
        )

    best_split = max(
        (column > value for column in features.T for value in range(7)),
        key=compute_gain,
    )
    assert np.array_equal(
        features[:, model.features[0, 0]] > model.thresholds[0, 0], best_split
    )
