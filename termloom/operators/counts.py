"""Counting, ranking and ordering words."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from termloom.operators.ordering import SortedRows, top_rows

# Words with a count above this threshold are stop words. Reports list the top ten words.
STOP_WORD_THRESHOLD = 4000
REPORT_TOP_N = 10


def word_count(tokens: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count each word's occurrences as ``freq``, either overall or grouped by ``group_cols``."""
    return tokens.groupBy(*group_cols, "word").agg(count("*").alias("freq"))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Union the counts and sum ``freq``, grouping by all other columns."""
    merged = reduce(DataFrame.unionByName, counts)
    return merged.groupBy(*merged.drop("freq").columns).agg(F.sum("freq").alias("freq"))


def frequent_words(
    counts: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> DataFrame:
    """Return the rows whose count is strictly above ``threshold``."""
    return counts.filter(col("freq") > threshold)


def flag_stop_words(
    counts: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> DataFrame:
    """Add ``is_stop_word``: whether the count is strictly above ``threshold``."""
    return counts.withColumn("is_stop_word", col("freq") > threshold)


def rank_order() -> list[Column]:
    """Return the sort order for ranking: descending frequency, with ties broken by word."""
    return [desc("freq"), asc("word")]


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Return the counts in rank order, with a 1-based rank in ``place``."""
    return (
        SortedRows(counts, rank_order())
        .numbered("place")
        .select("place", *counts.columns)
    )


def top_words(counts: DataFrame, k: int = REPORT_TOP_N) -> DataFrame:
    """Return the first ``k`` rows of :func:`rank_by_frequency` without a full sort."""
    return top_rows(counts, rank_order(), k).select("place", *counts.columns)


def sort_by_word(df: DataFrame) -> DataFrame:
    """Sort counts, postings or an index by word in UTF-8 byte order.

    Rows with the same word are ordered by segment or document, which lets a hot key span partitions.
    """
    return df.orderBy(
        "word", *(name for name in ("segment", "doc") if name in df.columns)
    )
