"""Filters based on word lists.

Entries are matched literally, without pattern expansion, trimming or case folding. Apply a list
after aggregating where possible. If it is small, Spark pushes the filter down to the scan automatically;
if it is large, the join shuffles aggregated counts instead of individual occurrences.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from termloom.operators.joins import attach, fits_broadcast
from termloom.workspace import materialize

# Maximum number of words to inline in a query plan as literals.
_MAX_LITERALS = 5000


def drop_words(
    df: DataFrame, words: DataFrame | None, column: str = "word"
) -> DataFrame:
    """Return the rows whose ``column`` is not in the word list, or all rows if ``words`` is ``None``."""
    if words is None:
        return df
    return attach(df, words.select("word").toDF(column), column, "left_anti").select(
        *df.columns
    )


def keep_words(df: DataFrame, words: DataFrame) -> DataFrame:
    """Return the rows whose word is in the word list."""
    return attach(df, words.select("word"), "word", "left_semi").select(*df.columns)


def sort_partitions_by_word(df: DataFrame) -> DataFrame:
    """Sort each partition by word before writing, without a shuffle.

    :func:`fetch_words` then has to open every file, but can skip Parquet pages using their min/max statistics.
    """
    return df.sortWithinPartitions("word")


def fetch_words(table: DataFrame, words: DataFrame) -> DataFrame:
    """Apply :func:`keep_words` to a stored table sorted by word. A small list lets the scan skip most files."""
    return make_word_fetcher(words)(table)


def make_word_fetcher(words: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies :func:`fetch_words` to any table, collecting the list at most once."""
    literals = _collect_if_small(words)
    return lambda table: (
        keep_words(table, words)
        if literals is None
        else table.filter(col("word").isin(literals))
    )


def skip_words(df: DataFrame, skip_list: DataFrame | None) -> DataFrame:
    """Remove the words that the user has excluded from counting."""
    return drop_words(df, skip_list)


def remove_stopwords(df: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Remove stop words, which are too common to be worth indexing."""
    return drop_words(df, stopwords)


def drop_from_arrays(sequences: DataFrame, words: DataFrame | None) -> DataFrame:
    """Remove the listed words from each array in the ``words`` column, preserving element order.

    A small list is applied as an array filter. A large one requires exploding the arrays for an anti join.
    """
    if words is None:
        return sequences.select("words")
    literals = _collect_if_small(words)
    if literals is not None:
        return sequences.select(
            F.filter("words", lambda word: ~word.isin(literals)).alias("words")
        )
    with_ids = materialize(
        sequences.select(monotonically_increasing_id().alias("sequence"), "words")
    )
    filtered = drop_words(
        with_ids.select("sequence", posexplode("words").alias("index", "word")), words
    )
    sorted_tokens = sort_array(collect_list(struct("index", "word")))
    return (
        filtered.groupBy("sequence")
        .agg(sorted_tokens["word"].alias("words"))
        .drop("sequence")
    )


def _collect_if_small(words: DataFrame) -> list[str] | None:
    """Collect the sorted, distinct words to the driver, or return None if the list is too large to inline."""
    if not fits_broadcast(words):
        return None
    collected = [
        row.word for row in words.dropna(subset="word").take(_MAX_LITERALS + 1)
    ]
    return sorted(set(collected)) if len(collected) <= _MAX_LITERALS else None
