"""Document-term matrices used to train the models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sqrt

from termloom.models.algebra import SparseMatrix
from termloom.operators.keywords import compute_idf


def build_count_matrix(postings: DataFrame) -> SparseMatrix:
    """Build the term frequency matrix, with a row per ``doc`` and a column per ``word``."""
    return SparseMatrix(postings.withColumnRenamed("tf", "value"), "doc", "word")


def build_normalized_tf_idf(counts: SparseMatrix) -> SparseMatrix:
    """Build L2-normalized tf-idf document vectors, reusing the blocks of ``counts``. Zero vectors are excluded."""
    word_idf = compute_idf(counts.entries.withColumnRenamed("value", "tf"))
    idf_vectors = {"word": word_idf.select("word", array("idf").alias("vector"))}
    sq_norms = counts.totals("doc", lambda tf, idf: (tf * idf) ** 2, idf_vectors, 1)
    return counts.scaled("word", word_idf).scaled(
        "doc", sq_norms.select("doc", 1 / sqrt(col("vector")[0]))
    )
