"""Topic modeling with probabilistic latent semantic analysis (PLSA; Hofmann, 1999)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, pmod, posexplode, xxhash64

from termloom.functions.numbers import total
from termloom.models.algebra import SparseMatrix, elements, scaled
from termloom.models.clustering import fit_clusters_from_counts
from termloom.models.convergence import NotConvergedError
from termloom.models.weighting import build_count_matrix
from termloom.workspace import IterationTables, materialize

# Initial weight of the topic matching a document's cluster. The remainder is spread uniformly over all topics.
_INITIAL_TOPIC_WEIGHT = 0.9
_INIT_CLUSTERING_TOLERANCE = 0.1


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model.

    ``words`` has columns ``word, topic, weight``, with weights summing to 1 per topic.
    ``mixes`` has columns ``doc, topic, weight``, with weights summing to 1 per document.
    """

    words: DataFrame
    mixes: DataFrame


def fit_topics(
    postings: DataFrame, k: int = 6, min_gain: float = 0.005, max_iterations: int = 400
) -> TopicModel:
    """Fit ``k`` topics, iterating until the mean per-token log-likelihood improves by less than ``min_gain``.

    Expectation-maximization (EM) is very slow from a random start, so it is initialized from a rough clustering.
    Raises ``NotConvergedError`` if it has not converged after ``max_iterations``.
    """
    topic_size_aggs = [total(count) for count in elements("vector", k)]
    tables = IterationTables()
    with build_count_matrix(postings) as counts:
        doc_topics = materialize(_init_topic_mixtures(counts, k))
        word_counts = materialize(counts.transposed_times(doc_topics, k))
        word_probs = _normalize_word_counts(
            word_counts, word_counts.agg(*topic_size_aggs).first()
        )
        score = -math.inf
        for _ in range(max_iterations):
            em_result = tables.materialize(
                _run_em_step(counts, word_probs, doc_topics, k)
            )
            tables.advance()
            doc_topics = em_result.dropna(subset="doc").withColumn(
                "vector", F.slice("vector", 1, k)
            )
            word_counts = em_result.dropna(subset="word")
            log_likelihood, *topic_sizes = word_counts.agg(
                total(col("vector")[k]), *topic_size_aggs
            ).first()
            word_probs = _normalize_word_counts(word_counts, topic_sizes)
            prev_score, score = score, log_likelihood / max(sum(topic_sizes), 1)
            if score - prev_score < min_gain:
                return TopicModel(
                    _explode_topic_vectors(word_probs, "word"),
                    _explode_topic_vectors(doc_topics, "doc"),
                )
    raise NotConvergedError("topic model", max_iterations)


def _init_topic_mixtures(counts: SparseMatrix, k: int) -> DataFrame:
    members = fit_clusters_from_counts(counts, k, _INIT_CLUSTERING_TOLERANCE).members
    initial_topic = coalesce("cluster_no", pmod(xxhash64("doc"), k))
    weights = (
        (initial_topic == topic).cast("double") * _INITIAL_TOPIC_WEIGHT
        + (1 - _INITIAL_TOPIC_WEIGHT) / k
        for topic in range(k)
    )
    docs = counts.keys("doc").join(members, "doc", "left")
    return docs.select("doc", array(*weights).alias("vector"))


def _run_em_step(
    counts: SparseMatrix, word_probs: DataFrame, doc_topics: DataFrame, k: int
) -> DataFrame:
    """Run one EM step, distributing each token across the topics by posterior probability.

    Returns the updated topic mixture for each ``doc`` and, under the updated mixtures, the expected per-topic counts
    for each ``word``. Each ``vector`` has one extra trailing element; for a word, it is the log-likelihood of its tokens.
    """

    def compute_expected_stats(
        tf: np.ndarray, topic_weights: np.ndarray, word_weights: np.ndarray
    ) -> np.ndarray:
        joint = word_weights * topic_weights[:k]
        marginal = joint.sum(axis=0)
        return np.vstack([joint * (tf / marginal), tf * np.log(marginal)])

    return counts.totals_in_turn(
        compute_expected_stats,
        lambda sums: sums / sums[:k].sum(axis=0),
        doc_topics,
        word_probs,
        k + 1,
    )


def _normalize_word_counts(
    word_counts: DataFrame, topic_sizes: Sequence[float]
) -> DataFrame:
    return word_counts.withColumn(
        "vector", scaled("vector", [1 / (size or 1) for size in topic_sizes])
    )


def _explode_topic_vectors(df: DataFrame, key: str) -> DataFrame:
    exploded = df.select(key, posexplode("vector").alias("topic", "weight"))
    return exploded.withColumn("topic", col("topic").cast("long"))
