"""Discover stop words and evaluate stop word lists and frequency thresholds."""

import math
from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from termloom.functions.numbers import total
from termloom.operators.counts import (
    STOP_WORD_THRESHOLD,
    frequent_words,
    rank_by_frequency,
    word_count,
)
from termloom.operators.joins import attach
from termloom.operators.tokens import tokenize
from termloom.operators.word_lists import skip_words
from termloom.workspace import materialize

SWEEP_THRESHOLDS = (250, 1000, 4000, 16000, 64000, 256000, 1024000)


def discover_stopwords(
    corpus: DataFrame,
    threshold: int = STOP_WORD_THRESHOLD,
    skip: DataFrame | None = None,
    case_sensitive: bool = False,
    mode: str = "ascii",
) -> DataFrame:
    """Return ``place, word, freq`` in rank order for words that occur more than ``threshold`` times."""
    counts = skip_words(word_count(tokenize(corpus, case_sensitive, mode)), skip)
    return rank_by_frequency(frequent_words(counts, threshold))


def audit_stop_list(
    counts: DataFrame, stop_list: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> DataFrame:
    """Validate a manually maintained stop list against word counts, and report frequent words it omits.

    The ``finding`` is ``unusable`` if the entry can never match a lowercase word, and otherwise
    ``missing``, ``unused``, ``rare`` or ``confirmed``.
    """
    listed = stop_list.select("word", lit(1).alias("n_listed"))
    entries = (
        counts.unionByName(listed, allowMissingColumns=True)
        .groupBy(col("word").alias("entry"))
        .agg(total("n_listed").alias("n_listed"), total("freq").alias("freq"))
    )
    finding = (
        when(~col("entry").rlike(r"\A[a-z]+\z"), "unusable")
        .when(col("n_listed") == 0, "missing")
        .when(col("freq") == 0, "unused")
        .when(col("freq") <= threshold, "rare")
        .otherwise("confirmed")
    )
    return entries.filter((col("n_listed") > 0) | (col("freq") > threshold)).withColumn(
        "finding", finding
    )


def sweep_thresholds(
    stats: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute the index size for each threshold in a single pass over ``word, freq, n_docs``."""

    def build_metrics(threshold: int):
        is_indexed = col("freq") <= threshold
        return struct(
            lit(threshold).cast("long").alias("threshold"),
            count_if(~is_indexed).alias("n_stop_words"),
            count_if(is_indexed).alias("n_words"),
            total(when(is_indexed, col("freq"))).alias("n_tokens"),
            total(when(is_indexed, col("n_docs"))).alias("n_postings"),
            coalesce(F.max(when(is_indexed, col("n_docs"))), lit(0)).alias(
                "longest_list"
            ),
        )

    return stats.agg(array(*map(build_metrics, thresholds)).alias("outcomes")).select(
        inline("outcomes")
    )


def find_widespread_words(lines: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Return the words that occur in more than ``min_share`` of each folder's files.

    Unlike a total count, document frequency cannot be skewed by a single large file.
    """
    file_word_counts = word_count(tokenize(lines), "folder", "doc")
    doc_freqs = file_word_counts.groupBy("folder", "word").agg(
        count("*").alias("n_files"), F.sum("freq").alias("freq")
    )
    folder_sizes = materialize(
        lines.groupBy("folder").agg(count_distinct("doc").alias("folder_files"))
    )
    shares = attach(doc_freqs, folder_sizes, "folder").withColumn(
        "file_share", col("n_files") / col("folder_files")
    )
    return shares.filter(col("file_share") > min_share).select(
        "folder", "word", "n_files", "file_share", "freq"
    )


def prune_dominant_words(counts: DataFrame, one_in: int = 500) -> DataFrame:
    """Iteratively remove words that exceed ``1 / one_in`` of the remaining tokens, until none do.

    Returns the removed words with their ``round_no`` and that round's ``remaining_tokens``.

    Each removed word reduces the remaining tokens by more than ``1 / one_in``, so fewer than
    ``one_in * (ln(tokens) + 1)`` words can be removed: about 16,000 for 100 TB of text. The rounds are therefore
    computed on the driver from that many of the highest counts, instead of running a Spark job per round.
    """
    spark = counts.sparkSession
    counts = materialize(counts)
    n_tokens = counts.agg(total("freq")).first()[0]
    max_removed = math.ceil(one_in * (math.log1p(n_tokens) + 1))
    freq_buckets = (
        counts.groupBy("freq")
        .agg(F.sum("freq").alias("tokens"))
        .orderBy(desc("freq"))
        .take(max_removed)
    )
    rounds = spark.createDataFrame(
        list(_iter_pruning_rounds(freq_buckets, n_tokens, one_in)),
        "freq long, round_no long, remaining_tokens long",
    )
    return counts.join(broadcast(rounds), "freq").select(
        "word", "freq", "round_no", "remaining_tokens"
    )


def _iter_pruning_rounds(
    freq_buckets: list[Row], remaining_tokens: int, one_in: int
) -> Iterator[tuple[int, int, int]]:
    round_no = 1
    while dominant := list(
        takewhile(lambda bucket: bucket.freq * one_in > remaining_tokens, freq_buckets)
    ):
        yield from ((bucket.freq, round_no, remaining_tokens) for bucket in dominant)
        remaining_tokens -= sum(bucket.tokens for bucket in dominant)
        freq_buckets = freq_buckets[len(dominant) :]
        round_no += 1


def compare_stop_words(
    before: DataFrame, after: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> DataFrame:
    """Diff the stop words of two sets of counts, labeling each as ``kept``, ``added`` or ``dropped``."""
    combined = (
        before.withColumnRenamed("freq", "freq_before")
        .unionByName(
            after.withColumnRenamed("freq", "freq_after"), allowMissingColumns=True
        )
        .groupBy("word")
        .agg(
            total("freq_before").alias("freq_before"),
            total("freq_after").alias("freq_after"),
        )
    )
    was_stopword = col("freq_before") > threshold
    is_stopword = col("freq_after") > threshold
    status = (
        when(was_stopword & is_stopword, "kept")
        .when(is_stopword, "added")
        .otherwise("dropped")
    )
    return combined.filter(was_stopword | is_stopword).withColumn("status", status)
