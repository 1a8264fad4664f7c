"""Tokenize text into word occurrences. Columns other than ``text`` pass through unchanged."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    rtrim,
)

from termloom.functions import text

# Sentinel token emitted once per line. It cannot collide with a word or a word list entry.
LINE_SEPARATOR = "\n"


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """Union corpora that have the same columns, without deduplicating."""
    return reduce(DataFrame.unionByName, corpora)


def fold_case(corpus: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Lowercase the text unless ``case_sensitive`` is set."""
    return corpus if case_sensitive else corpus.withColumn("text", lower("text"))


def split_lines(corpus: DataFrame) -> DataFrame:
    """Explode the text into one row per line. Single-line and null rows are unchanged."""
    return corpus.withColumn("text", explode(text.lines(col("text"))))


def split_lines_with_offsets(documents: DataFrame, key: str) -> DataFrame:
    """Split documents into lines, adding each line's ``line_no`` and UTF-8 ``byte_offset``.

    ``key`` must uniquely identify the rows of ``documents``, so a window never spans more than one input row.
    Null and empty documents produce no lines.
    """
    passthrough_cols = documents.drop("text").columns
    exploded_line = posexplode(text.split_lines_keepends(col("text"))).alias(
        "_index", "_line"
    )
    lines = documents.filter(col("text") != "").select(*passthrough_cols, exploded_line)
    window = (
        Window.partitionBy(key)
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_bytes = octet_length("_line")
    return lines.select(
        *passthrough_cols,
        (col("_index").cast("long") + 1).alias("line_no"),
        (F.sum(line_bytes).over(window) - line_bytes).alias("byte_offset"),
        rtrim("_line", lit("\r\n")).alias("text"),
    )


def split_fragments(corpus: DataFrame) -> DataFrame:
    """Split the text on word boundaries into one row per ``fragment``: a word, number or run of punctuation."""
    return (
        split_lines(corpus)
        .withColumn("fragment", explode(text.fragments(col("text"))))
        .drop("text")
    )


def keep_words(fragments: DataFrame, mode: str = "ascii") -> DataFrame:
    """Filter to the fragments that the tokenizer ``mode`` accepts and rename the column to ``word``."""
    return fragments.filter(text.is_word(col("fragment"), mode)).withColumnRenamed(
        "fragment", "word"
    )


def tokenize(
    corpus: DataFrame, case_sensitive: bool = False, mode: str = "ascii"
) -> DataFrame:
    """Return one row per ``word`` occurrence. Null text produces no rows.

    The ``ascii`` mode extracts words in a single regex pass; ``legacy`` splits into fragments and filters them.
    """
    normalized = fold_case(corpus, case_sensitive)
    if mode == "ascii":
        return normalized.withColumn("word", explode(text.words(col("text")))).drop(
            "text"
        )
    return keep_words(split_fragments(normalized), mode)


def tokenize_marking_lines(
    lines: DataFrame, case_sensitive: bool = False, mode: str = "ascii"
) -> DataFrame:
    """Tokenize single non-null lines, adding a ``LINE_SEPARATOR`` token and ``line_size`` (fragment count) to each.

    This lets a word count also count lines in the same pass, and both counts stay exact when tasks are rerun.
    """
    line = col("text") if case_sensitive else lower("text")
    words = (
        text.words(line)
        if mode == "ascii"
        else F.filter(
            text.fragments(line), lambda fragment: text.is_word(fragment, mode)
        )
    )
    with_line_size = lines.withColumn("line_size", text.fragment_count(col("text")))
    return with_line_size.withColumn(
        "word", explode(array_append(words, LINE_SEPARATOR))
    ).drop("text")


def posexplode_words(sequences: DataFrame) -> DataFrame:
    """Explode the ``words`` array into ``word`` and its 0-based ``index``, keeping the array column.

    Using ``posexplode_outer`` prevents Spark from inferring a filter that would repeat the tokenization.
    """
    tokens = sequences.select("*", posexplode_outer("words").alias("index", "word"))
    return tokens.filter(col("word").isNotNull())
