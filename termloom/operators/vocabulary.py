"""Vocabulary operators: term dictionary, case variants, coverage and growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    least,
    left,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from termloom.functions.dates import utc_date
from termloom.functions.numbers import idf, total
from termloom.operators.counts import rank_order, word_count
from termloom.operators.index import count_documents, word_stats
from termloom.operators.ordering import SortedRows, top_per_group
from termloom.operators.tokens import tokenize
from termloom.operators.word_lists import remove_stopwords
from termloom.workspace import materialize, checkpoint_reliably


def build_dictionary(postings: DataFrame) -> DataFrame:
    """Return ``word_id, word, freq, n_docs, idf`` sorted by word, with the same ids an index would assign."""
    postings = materialize(postings)
    numbered = SortedRows(word_stats(postings), ["word"]).numbered("word_id")
    word_idf = idf(col("n_docs"), count_documents(postings))
    return numbered.select("word_id", "word", "freq", "n_docs", word_idf.alias("idf"))


def map_word_ids(presence: DataFrame) -> DataFrame:
    """Map each word's ``old_id`` to its ``new_id`` after a vocabulary change. An id is null where the word is absent.

    Each row of ``presence`` flags whether a word occurrence exists ``before`` and ``after`` the change.
    """
    words = presence.groupBy("word").agg(
        bool_or("before").alias("before"), bool_or("after").alias("after")
    )
    presence_flags = {"old_id": col("before"), "new_id": col("after")}
    numbered = SortedRows(words, ["word"]).with_totals(
        {name: present.cast("long") for name, present in presence_flags.items()}
    )
    return numbered.select(
        "word",
        *(
            when(present, col(name)).alias(name)
            for name, present in presence_flags.items()
        )
    )


def find_case_variants(counts: DataFrame) -> DataFrame:
    """Return words with multiple case variants in case-sensitive counts, with the most frequent one as ``usual``."""
    spellings = counts.select(
        lower("word").alias("word"), col("word").alias("spelling"), "freq"
    )
    variants = spellings.groupBy("word").agg(
        count("*").alias("n_spellings"),
        F.sum("freq").alias("freq"),
        min_by("spelling", struct(-col("freq"), "spelling")).alias("usual"),
        F.max("freq").alias("usual_freq"),
    )
    return variants.filter(col("n_spellings") > 1)


def coverage(counts: DataFrame) -> DataFrame:
    """Return all words in rank order with their cumulative share of tokens."""
    running_totals = {"place": lit(1), "running_freq": col("freq")}
    ranked = checkpoint_reliably(
        SortedRows(counts, rank_order()).with_totals(running_totals)
    )
    n_tokens = ranked.agg(total("freq")).first()[0]
    return ranked.select(
        "place",
        "word",
        "freq",
        "running_freq",
        (col("running_freq") / n_tokens).alias("coverage"),
    )


def compute_daily_growth(
    lines: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return the number of new words and the cumulative index size for each UTC day on which lines arrived."""
    dated_lines = lines.select(
        "doc", "text", utc_date("arrived_at").alias("arrived_on")
    )
    daily_counts = materialize(
        remove_stopwords(
            word_count(tokenize(dated_lines), "arrived_on", "doc"), stopwords
        )
    )

    def get_first_seen(count_col: str, *keys: str) -> DataFrame:
        return (
            daily_counts.groupBy(*keys)
            .agg(F.min("arrived_on").alias("arrived_on"), lit(1).alias(count_col))
            .drop(*keys)
        )

    events = daily_counts.select("arrived_on", "freq")
    for df in (
        get_first_seen("words", "word"),
        get_first_seen("postings", "word", "doc"),
        dated_lines.select("arrived_on"),
    ):
        events = events.unionByName(df, allowMissingColumns=True)
    daily_totals = events.groupBy("arrived_on").agg(
        *(total(name).alias(name) for name in ("freq", "words", "postings"))
    )
    running_totals = {
        "total_tokens": col("freq"),
        "total_words": col("words"),
        "total_postings": col("postings"),
    }
    growth = SortedRows(daily_totals, ["arrived_on"]).with_totals(running_totals)
    return growth.select(
        "arrived_on", col("words").alias("n_new_words"), *running_totals
    )


def build_prefix_completions(
    stats: DataFrame, max_prefix: int = 4, k: int = 5
) -> DataFrame:
    """Return the top ``k`` words by document frequency for each prefix of up to ``max_prefix`` letters."""
    lengths = sequence(lit(1), least(F.length("word"), lit(max_prefix)))
    prefixes = transform(lengths, lambda length: left("word", length))
    candidates = stats.select(explode(prefixes).alias("prefix"), "word", "n_docs")
    completions = top_per_group(candidates, ["prefix"], [desc("n_docs"), "word"], k)
    return completions.select("prefix", "place", "word", "n_docs")
