"""Toxicity model tests. All insults and documents are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.noisy_or import Bags, NoisyOr
from termloom.llm.sentences import iter_term_postings, split_sentences
from termloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table

INSULTS = ["gronk", "Snurfle", "blörg", "QUAZZ"]
BAGS = Bags(3, np.array([0, 0, 0, 2]), np.array([0, 0, 1, 3]), np.array([0, 1, 1, 2]))


def labelled_text(seed: int) -> tuple[str, list[str]]:
    """Return a text and its toxic sentences. A third of texts have one; most of those also have a harmless sign-off."""
    rng = random.Random(seed)
    sentences = [
        prose(rng, 9).replace(".", "") + "." for _ in range(rng.randint(1, 25))
    ]
    offending = [f"Ba de {rng.choice(INSULTS)}, ki lo!"] * (seed % 3 == 0)
    sentences += offending + ["Yours truly."] * (
        rng.random() < (0.7 if offending else 0.1)
    )
    rng.shuffle(sentences)
    return (
        "".join(rng.choice([" ", "\n", "\r\n  "]) + sentence for sentence in sentences),
        offending,
    )


def labels(spark, records):
    return table(spark, "doc_id long, toxic int", records)


@pytest.fixture(scope="module")
def training(spark):
    texts, offending = zip(*map(labelled_text, range(400)))
    docs = add_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic", "draw", "size"
    )
    label_rows = [
        *enumerate(map(len, offending)),
        *((400 + i, 0) for i in range(len(EDGE_CASE_TEXTS))),
    ]
    return docs.union(docs), labels(
        spark, [*label_rows, *label_rows[:50], (None, 1), (1, None), (9999, 1)]
    )


@pytest.fixture(scope="module")
def model(training) -> ToxicityModel:
    return train_toxicity_model(*training)


def test_split_sentences_returns_texts_and_offsets():
    texts = ["", " Né 3.5 m? Oui!\r\n\n  \U0001f33f end.", "\n", "好。坏！x"]
    sentences = split_sentences(pa.array(texts))
    assert sentences.texts.to_pylist() == [
        "Né 3.5 m?",
        "Oui!",
        "\U0001f33f end.",
        "好。",
        "坏！",
        "x",
    ]
    assert all(
        texts[row][start:].startswith(sentence)
        for sentence, row, start in zip(sentences.texts.to_pylist(), *sentences[1:])
    )


def test_terms_are_case_folded_words_and_prefixes():
    ((row_indices, term_ids, terms),) = iter_term_postings(
        pa.array(["«Öde»—ÖDE's", "", "abcdefghij"])
    )
    actual = [
        sorted(terms.take(term_ids[row_indices == row]).to_pylist()) for row in range(3)
    ]
    assert actual == [
        ["s", "öde", "öde*"],
        [],
        sorted(["abcdefghij", *(f"{'abcdefghij'[:n]}*" for n in range(5, 11))]),
    ]


def test_bag_probability_is_noisy_or_of_instances_and_leak():
    instance_probs, bag_probs = NoisyOr(np.array([3.0, 4.0, 6.0]), -2.0).probabilities(
        BAGS
    )
    assert instance_probs[2] == 0
    for bag in range(3):
        cause_probs = np.append(instance_probs[BAGS.bag_of == bag], 1 / (1 + np.exp(2)))
        outcomes = [
            outcome
            for outcome in product([False, True], repeat=len(cause_probs))
            if any(outcome)
        ]
        assert bag_probs[bag] == pytest.approx(
            sum(
                np.where(outcome, cause_probs, 1 - cause_probs).prod()
                for outcome in outcomes
            )
        )


def test_gradient_matches_finite_differences():
    params = np.array([3.0, 4.0, 6.0, -2.0])
    targets = np.array([1.0, 0.0, 0.5])

    def loss(theta: np.ndarray) -> float:
        bag_probs = NoisyOr(theta[:-1], theta[-1]).probabilities(BAGS)[1]
        return -(
            targets * np.log(bag_probs) + (1 - targets) * np.log1p(-bag_probs)
        ).sum()

    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert NoisyOr(params[:-1], params[-1]).gradient(BAGS, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_model_trained_on_document_labels_flags_sentences_in_unseen_texts(spark, model):
    texts, offending = zip(*map(labelled_text, range(1000, 1200)))
    scored = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.score >= 0.3 for row in scored] == list(map(bool, offending))
    assert [[span.text for span in row.offending] for row in scored] == list(offending)
    assert all(
        row.text[span.start : span.end] == span.text
        for row in scored
        for span in row.offending
    )


def test_long_documents_cause_no_false_positives_or_negatives(spark, model):
    clean_text = (
        " ".join(
            labelled_text(seed)[0].replace("Yours truly.", "")
            for seed in range(1, 900, 3)
        )
        * 12
    )
    assert len(clean_text) > 2 * 1024 * 1024
    scored = score_toxicity(
        documents(spark, [clean_text, f"{clean_text} You snurfles"]), model
    ).drop("text")
    (_, clean_score, clean_spans), (_, toxic_score, (toxic_span,)) = sorted(
        rows(scored)
    )
    assert clean_score < 0.1 < 0.9 < toxic_score
    assert (clean_spans, toxic_span.start, toxic_span.text) == (
        [],
        len(clean_text) + 1,
        "You snurfles",
    )


def test_edge_case_rows_get_minimum_score_without_shuffle(spark, model):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "offending"
    )
    scored = score_toxicity(docs.union(docs), model)
    min_score = 1 / (1 + np.exp(-model.noisy_or.leak))
    assert rows(scored.select("score", "offending")) == [
        (pytest.approx(min_score), [])
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert "Exchange" not in get_physical_plan(scored)
    assert_conflicting_columns_preserved(scored)
    assert rows(score_toxicity(docs.limit(0), model)) == []


def test_drops_document_with_score_equal_to_threshold(spark, model):
    docs = documents(spark, ["Ba de.", "Gronk."])
    max_score = max(row.score for row in score_toxicity(docs, model).collect())
    assert rows(drop_toxic(docs, model, max_score)) == [(0, "Ba de.")]


@pytest.mark.parametrize(
    "bound", [{"max_training_rows": 4}, {"max_training_bytes": 2000}, {"max_cues": 0}]
)
def test_training_respects_limits(training, bound):
    assert len(train_toxicity_model(*training, **bound).cues) == 0


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, known):
    docs = documents(spark, ["Gronk.", "Gronk gronk."])
    assert rows(
        drop_toxic(docs, train_toxicity_model(docs, labels(spark, known)), 0.05)
    ) == rows(docs)
