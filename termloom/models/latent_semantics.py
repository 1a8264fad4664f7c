"""Latent semantic indexing (LSI): project documents into a low-dimensional topic space."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from termloom.models.algebra import unit_rows
from termloom.models.svd import truncated_svd
from termloom.models.weighting import build_count_matrix, build_normalized_tf_idf
from termloom.operators.joins import attach
from termloom.workspace import materialize


@dataclass(frozen=True)
class SemanticSpace:
    """A fitted LSI model. Components are numbered from 1.

    ``coordinates`` has columns ``doc, component, coordinate, singular_value``.
    ``word_weights`` has columns ``word, idf, component, weight`` and is sufficient to project new documents.
    """

    coordinates: DataFrame
    word_weights: DataFrame


def fit_semantic_space(
    postings: DataFrame, k: int = 10, tolerance: float = 0.08
) -> SemanticSpace:
    """Reduce the L2-normalized tf-idf document vectors to their top ``k`` components using truncated SVD."""
    with build_count_matrix(postings) as counts:
        matrix = build_normalized_tf_idf(counts)
        svd = truncated_svd(matrix, k, tolerance)
        loadings = materialize(
            matrix.transposed_times(svd.vectors, max(len(svd.values), 1))
        )

    exploded = posexplode("vector").alias("index", "element")
    component = (col("index") + 1).cast("long").alias("component")
    singular_value = lit(svd.values.tolist()).cast("array<double>")[col("index")]
    docs = svd.vectors.select("doc", exploded)
    words = loadings.join(matrix.factors["word"].toDF("word", "idf"), "word").select(
        "word", "idf", exploded
    )
    return SemanticSpace(
        docs.select(
            "doc",
            component,
            (col("element") * singular_value).alias("coordinate"),
            singular_value.alias("singular_value"),
        ),
        words.select(
            "word", "idf", component, (col("element") / singular_value).alias("weight")
        ),
    )


def project_documents(postings: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Project unseen documents into a fitted space, returning ``doc, component, coordinate``."""
    with_idf = attach(postings, word_weights.select("word", "idf").distinct(), "word")
    vectors = unit_rows(
        with_idf.select("doc", "word", (col("tf") * col("idf")).alias("value")), "doc"
    )
    grouped = attach(vectors, word_weights, "word").groupBy("doc", "component")
    return grouped.agg(F.sum(col("value") * col("weight")).alias("coordinate"))
