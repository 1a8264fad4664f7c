"""Document quality classifier using gradient-boosted trees over full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    rlike,
    when,
    xxhash64,
)

from termloom.llm.boosting import BoostedTrees, BoostingOptions, fit_trees
from termloom.llm.columns import whole_text
from termloom.llm.sampling import hash_sample
from termloom.llm.tasks import slabs
from termloom.llm.text_statistics import compute_text_statistics
from termloom.workspace import materialize

MAX_TRAINING_ROWS = 50_000


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.column_stack(list(compute_text_statistics(chunk).values()))
            for chunk in slabs(texts)
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Train a classifier on ``labels`` (``doc_id``, and ``quality`` as 0 or 1) using only the ``text`` of ``docs``.

    At most ``max_training_rows`` labelled documents are sampled by a hash of their ID. Features are computed on
    the executors, so the text is never collected to the driver. Null labels and IDs are ignored, duplicate rows
    count once, and conflicting labels are averaged. With no labels, every text containing a letter scores 0.5.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)))

    valid_labels = labels.select("doc_id", col("quality").cast("double")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = materialize(
        hash_sample(
            valid_labels, xxhash64(lit(options.seed), "doc_id"), max_training_rows
        )
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id", "quality", extract_features(whole_text()).alias("features")
    )
    examples = examples.groupBy("doc_id", "quality").agg(
        F.max("features").alias("features")
    )
    examples = examples.toArrow().sort_by("doc_id")
    return fit_trees(
        np.array(list(examples["features"].to_numpy())),
        examples["quality"].to_numpy(),
        options,
    )


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Text with no letters, including null or blank, scores 0.

    Scoring a very long text needs about 15 times its size in memory.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_build_feature_matrix(texts)))

    return when(rlike(text, lit(r"\p{L}")), score(whole_text(text))).otherwise(0.0)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add :func:`quality_score` to ``docs`` as ``score``, replacing any existing column of that name.

    Rows are scored independently with no shuffle, so duplicates are preserved and empty input gives empty output.
    """
    return docs.withColumn("score", quality_score(model))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float
) -> DataFrame:
    """Filter ``docs`` to rows whose :func:`quality_score` is at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)
