"""Word co-occurrence statistics, and distinctive or trending words per folder or week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    stack,
)

from termloom.functions.dates import utc_week
from termloom.functions.numbers import keyness, total
from termloom.functions.text import extract_lowercase_words
from termloom.operators.counts import word_count
from termloom.operators.graphs import page_rank
from termloom.operators.joins import attach
from termloom.operators.ordering import top_per_group
from termloom.operators.tokens import tokenize, posexplode_words
from termloom.operators.word_lists import drop_from_arrays, drop_words, remove_stopwords
from termloom.workspace import materialize

_DAYS_PER_WEEK = 7
# Wide enough for any count, so that the product of two counts is exact.
_INTEGRAL_DECIMAL_TYPE = "decimal(19, 0)"


def count_word_pairs(
    sequences: DataFrame, max_distance: int = 1, stopwords: DataFrame | None = None
) -> DataFrame:
    """Count how often ``second_word`` occurs at most ``max_distance`` positions after ``first_word`` in ``words``.

    Pairs containing a stop word are dropped, but stop words still count towards the distance.
    """
    counts = (
        _explode_word_pairs(sequences, max_distance)
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("freq"))
    )
    return drop_words(
        drop_words(counts, stopwords, "first_word"), stopwords, "second_word"
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Sum pair counts regardless of word order and return ``word, neighbour, freq`` in both directions.

    Pairs of a word with itself are dropped.
    """
    first = col("first_word")
    second = col("second_word")
    pair_key = least(first, second).alias("low"), greatest(first, second).alias("high")
    unordered = (
        pairs.filter(first != second)
        .groupBy(*pair_key)
        .agg(F.sum("freq").alias("freq"))
    )
    return unordered.select(
        stack(lit(2), "low", "high", "high", "low").alias("word", "neighbour"), "freq"
    )


def count_cooccurrences(
    lines: DataFrame, stopwords: DataFrame | None = None, max_distance: int = 4
) -> DataFrame:
    """Count how often each word occurs within ``max_distance`` positions of each ``neighbour`` in a line."""
    if stopwords is None:
        return symmetrize_pairs(
            _explode_word_pairs(_tokenize_lines(lines), max_distance).withColumn(
                "freq", lit(1)
            )
        )
    return symmetrize_pairs(
        count_word_pairs(_tokenize_lines(lines), max_distance, stopwords)
    )


def top_neighbours(
    lines: DataFrame,
    stopwords: DataFrame | None = None,
    max_distance: int = 4,
    k: int = 10,
) -> DataFrame:
    """Return each word's ``k`` most frequent neighbours, with their ``share`` of all its co-occurrences."""
    cooccurrences = materialize(count_cooccurrences(lines, stopwords, max_distance))
    totals = cooccurrences.groupBy("word").agg(F.sum("freq").alias("n_meetings"))
    top_k = top_per_group(cooccurrences, ["word"], [desc("freq"), "neighbour"], k).join(
        totals, "word"
    )
    return top_k.select(
        "word",
        "place",
        "neighbour",
        "freq",
        (col("freq") / col("n_meetings")).alias("share"),
    )


def find_collocations(
    lines: DataFrame, stopwords: DataFrame | None = None, min_freq: int = 5
) -> DataFrame:
    """Return the bigrams that occur at least ``min_freq`` times, with their pointwise mutual information."""
    pairs = materialize(count_word_pairs(_tokenize_lines(lines), 1, stopwords))
    n_pairs = pairs.agg(total("freq")).first()[0]
    frequent = pairs.filter(col("freq") >= min_freq)
    for side in ("first", "second"):
        totals = materialize(
            pairs.groupBy(f"{side}_word").agg(F.sum("freq").alias(f"{side}_total"))
        )
        frequent = attach(frequent, totals, f"{side}_word")
    pmi = log2(
        col("freq")
        * float(n_pairs)
        / (col("first_total").cast("double") * col("second_total"))
    )
    return frequent.select("first_word", "second_word", "freq", pmi.alias("pmi"))


def rank_words_by_centrality(
    lines: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return ``word, n_links, score`` from PageRank over words that are adjacent after stop word removal."""
    edges = symmetrize_pairs(
        count_word_pairs(drop_from_arrays(_tokenize_lines(lines), stopwords))
    )
    return page_rank(edges.toDF("node", "other", "weight")).withColumnRenamed(
        "node", "word"
    )


def find_distinctive_words(counts: DataFrame, group_col: str, k: int = 25) -> DataFrame:
    """Return each group's ``k`` most overrepresented words by ``keyness``, given counts per group and word."""
    counts = materialize(counts)
    group_sizes = materialize(
        counts.groupBy(group_col).agg(F.sum("freq").alias("size"))
    )
    n_tokens = group_sizes.agg(total("size")).first()[0]
    word_totals = materialize(
        counts.groupBy("word").agg(F.sum("freq").alias("overall"))
    )
    with_totals = attach(attach(counts, word_totals, "word"), group_sizes, group_col)

    freq = col("freq")
    other_freq = col("overall") - col("freq")
    size = col("size")
    other_size = n_tokens - col("size")
    decimals = [
        value.cast(_INTEGRAL_DECIMAL_TYPE)
        for value in (freq, other_size, other_freq, size)
    ]
    overrepresented = with_totals.filter(
        decimals[0] * decimals[1] > decimals[2] * decimals[3]
    ).withColumns(
        {
            "other_freq": other_freq,
            "keyness": keyness(freq, other_freq, size, other_size),
        }
    )
    top_k = top_per_group(
        overrepresented, [group_col], [F.round("keyness", 6).desc(), "word"], k
    )
    return top_k.select(group_col, "place", "word", "freq", "other_freq", "keyness")


def find_trending_words(
    lines: DataFrame, stopwords: DataFrame | None = None, min_freq: int = 5, k: int = 10
) -> DataFrame:
    """Return, for each UTC week, the ``k`` words with the highest week-over-week lift in relative frequency."""
    dated_lines = lines.filter(col("written_at").isNotNull()).select(
        utc_week("written_at").alias("week_start"), "text"
    )
    weekly_counts = materialize(
        remove_stopwords(word_count(tokenize(dated_lines), "week_start"), stopwords)
    )

    def lag_one_week(df: DataFrame, metric_col: str) -> DataFrame:
        shifted = df.withColumn("week_start", date_add("week_start", _DAYS_PER_WEEK))
        return shifted.withColumnRenamed(metric_col, f"previous_{metric_col}")

    week_sizes = weekly_counts.groupBy("week_start").agg(
        F.sum("freq").cast("double").alias("size")
    )
    weeks = materialize(week_sizes.join(lag_one_week(week_sizes, "size"), "week_start"))
    frequent = weekly_counts.filter(col("freq") >= min_freq)
    with_previous = frequent.join(
        lag_one_week(weekly_counts, "freq"), ["week_start", "word"], "left"
    )
    lift = (
        (col("freq") + 1)
        * col("previous_size")
        / ((col("previous_freq") + 1) * col("size"))
    )
    with_lift = attach(
        with_previous.fillna({"previous_freq": 0}), weeks, "week_start"
    ).withColumn("lift", lift)
    top_k = top_per_group(
        with_lift, ["week_start"], [F.round("lift", 9).desc(), "word"], k
    )
    return top_k.select("week_start", "place", "word", "freq", "previous_freq", "lift")


def _explode_word_pairs(sequences: DataFrame, max_distance: int) -> DataFrame:
    tokens = posexplode_words(sequences.select("words"))
    following_word = explode(F.slice("words", col("index") + 2, max_distance))
    return tokens.select(
        col("word").alias("first_word"), following_word.alias("second_word")
    )


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    return lines.select(extract_lowercase_words("text").alias("words"))
