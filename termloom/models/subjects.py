"""Document subject classification using multinomial naive Bayes over log-scaled term frequencies."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    element_at,
    lit,
    log,
    log1p,
    when,
)

from termloom.functions.numbers import total
from termloom.operators.joins import attach
from termloom.sources.results import read_table, write_table
from termloom.sources.snapshots import new_snapshot, resolve_snapshot_path
from termloom.workspace import materialize

SMOOTHING = 0.1

# Scores are summed as integer multiples of this unit, so predictions don't depend on summation order.
_SCORE_UNIT = 1e-6


@dataclass(frozen=True)
class SubjectModel:
    """A sparse naive Bayes model that stores only the word-subject pairs seen in training.

    ``subjects`` has columns ``subject, log_prior, log_unseen``, where ``log_unseen`` is the log-probability
    of a word never seen with that subject. ``evidence`` has columns ``word, subject, bonus``, where ``bonus``
    is the word's log-probability minus ``log_unseen``.
    """

    subjects: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, postings: DataFrame, labels: DataFrame) -> "SubjectModel":
        """Train on the documents that have a subject in ``labels`` (``doc, subject``)."""
        labeled = attach(postings, labels.select("doc", "subject").dropna(), "doc")
        term_weights = materialize(
            labeled.groupBy("word", "subject").agg(F.sum(_sublinear_tf()).alias("mass"))
        )
        vocab_size = term_weights.select("word").distinct().count()
        priors = labeled.groupBy("subject").agg(
            log(count_distinct("doc")).alias("log_prior")
        )
        log_unseen = log(SMOOTHING / (F.sum("mass") + SMOOTHING * vocab_size)).alias(
            "log_unseen"
        )
        return cls(
            priors.join(term_weights.groupBy("subject").agg(log_unseen), "subject"),
            term_weights.select(
                "word", "subject", log1p(col("mass") / SMOOTHING).alias("bonus")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubjectModel":
        snapshot_path = resolve_snapshot_path(spark, path)
        return cls(
            read_table(spark, f"{snapshot_path}/subjects"),
            read_table(spark, f"{snapshot_path}/evidence"),
        )

    def save(self, path: str) -> None:
        """Save the model as the current snapshot at ``path``."""
        with new_snapshot(self.subjects.sparkSession, path) as snapshot_path:
            write_table(self.subjects, f"{snapshot_path}/subjects")
            write_table(self.evidence, f"{snapshot_path}/evidence")

    def predict(self, postings: DataFrame) -> DataFrame:
        """Return ``doc, subject`` for every document in ``postings``. The subject is null if the model has none."""
        subjects = self.subjects.orderBy("subject").collect()
        if not subjects:
            return postings.select(
                "doc", lit(None).cast("string").alias("subject")
            ).distinct()
        log_probs = (
            total(when(col("subject") == row.subject, col("bonus"))) + row.log_unseen
            for row in subjects
        )
        word_log_probs = materialize(
            self.evidence.groupBy("word").agg(
                array(*log_probs).alias("log_probabilities")
            )
        )

        def score_subject(index: int) -> Column:
            quantized = (
                _sublinear_tf() * col("log_probabilities")[index] / _SCORE_UNIT
            ).cast("long")
            return total(quantized) * _SCORE_UNIT + subjects[index].log_prior

        by_doc = attach(postings, word_log_probs, "word", "left").groupBy("doc")
        scores = by_doc.agg(
            array(*map(score_subject, range(len(subjects)))).alias("scores")
        )
        best_position = array_position("scores", array_max("scores")).cast("int")
        return scores.select(
            "doc",
            element_at(lit([row.subject for row in subjects]), best_position).alias(
                "subject"
            ),
        )


def accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a single row with the number of predictions that have a label (``n_docs``) and their ``accuracy``."""
    labeled = predictions.join(
        labels.select("doc", col("subject").alias("label")).dropna(), "doc"
    )
    is_correct = col("subject").eqNullSafe(col("label")).cast("double")
    return labeled.agg(count("*").alias("n_docs"), avg(is_correct).alias("accuracy"))


def _sublinear_tf() -> Column:
    """Return ``log(1 + tf)``, since repeats in one document are less informative than occurrences across many."""
    return log1p("tf")
