"""Merge, audit and reconcile the parsed counts and indexes saved by earlier runs, identified by ``run_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    lower,
    size,
    when,
)

from termloom.operators.counts import (
    STOP_WORD_THRESHOLD,
    flag_stop_words,
    frequent_words,
    merge_counts,
    rank_order,
)
from termloom.operators.index import merge_postings
from termloom.operators.joins import attach
from termloom.operators.layouts import filter_valid_lines
from termloom.operators.ordering import PositionedRows, SortedRows
from termloom.workspace import materialize

_ERROR_COUNT_COLUMNS = (
    "n_malformed",
    "n_repeated_words",
    "n_unsorted",
    "n_split_postings",
    "n_id_breaks",
)


def explode_line_documents(parsed: DataFrame) -> DataFrame:
    """Explode each valid line of a document index into one row per distinct document."""
    doc = explode(array_distinct("docs")).alias("doc")
    return filter_valid_lines(parsed).select(
        "run_id", "line_no", "word", doc, "word_id"
    )


def explode_line_postings(parsed: DataFrame) -> DataFrame:
    """Explode each valid line of a frequency index into one row per document, summing partial counts."""
    exploded = filter_valid_lines(parsed).select(
        "run_id", "line_no", "word", "word_id", inline("postings")
    )
    aggregated = exploded.groupBy("run_id", "line_no", "word", "doc", "word_id").agg(
        F.sum("tf").alias("tf")
    )
    return aggregated.select("run_id", "line_no", "word", "doc", "tf", "word_id")


def merge_run_counts(
    parsed: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> DataFrame:
    """Return each word's total count across runs, the number of runs containing it, and a stop word flag."""
    grouped = filter_valid_lines(parsed).groupBy("word")
    totals = grouped.agg(
        F.sum("freq").alias("freq"), count_distinct("run_id").alias("n_runs")
    )
    return flag_stop_words(totals, threshold)


def rank_run_counts(
    parsed: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> DataFrame:
    """Rank the stop words of each run. The threshold is applied per line, before aggregation."""
    counts = merge_counts(
        frequent_words(filter_valid_lines(parsed), threshold).select(
            "run_id", "word", "freq"
        )
    )
    ranked = SortedRows(counts, rank_order(), within=["run_id"]).numbered("place")
    return ranked.select("run_id", "place", "word", "freq")


def upsert_postings(
    parsed: DataFrame, postings: DataFrame, docs: DataFrame
) -> DataFrame:
    """Replace the saved postings of ``docs`` with the new ``postings``. Saved words are lowercased and merged."""
    saved_postings = merge_postings(
        filter_valid_lines(parsed).select(
            lower("word").alias("word"), inline("postings")
        )
    )
    reindexed_docs = materialize(docs.select("doc").distinct())
    return postings.unionByName(
        attach(saved_postings, reindexed_docs, "doc", "left_anti")
    )


def audit_frequency_index(parsed: DataFrame) -> DataFrame:
    """Count data quality errors in each run's frequency index; ``sound`` is true if there are none.

    The checks cover malformed lines, duplicate words, unsorted words, lines that list a document
    more than once, and ids that break the sequence 1, 2, 3.
    """
    doc_names = col("postings.doc")
    has_duplicate_docs = (size(array_distinct(doc_names)) < size(doc_names)).alias(
        "is_split"
    )
    lines = materialize(
        parsed.select(
            "run_id", "line_no", "word", "word_id", "problem", has_duplicate_docs
        )
    )
    valid_lines = lines.filter(col("problem").isNull())

    def add_previous_value(column: str) -> DataFrame:
        non_null_df = valid_lines.select("run_id", "line_no", column).dropna()
        return PositionedRows(non_null_df, ["run_id"], col("line_no")).with_previous(
            column, "previous"
        )

    breaks_sequence = col("word_id") != coalesce("previous", lit(0)) + 1
    metrics = lines.groupBy("run_id").agg(
        count("*").alias("n_lines"),
        count("problem").alias("n_malformed"),
        (count("word") - count_distinct("word")).alias("n_repeated_words"),
        count_if("is_split").alias("n_split_postings"),
    )
    unsorted = add_previous_value("word").filter(col("word") < col("previous"))
    id_breaks = add_previous_value("word_id").filter(breaks_sequence)
    for name, violations in (("n_unsorted", unsorted), ("n_id_breaks", id_breaks)):
        metrics = metrics.join(
            violations.groupBy("run_id").agg(count("*").alias(name)), "run_id", "left"
        )
    return metrics.fillna(0, _ERROR_COUNT_COLUMNS).select(
        "run_id",
        "n_lines",
        *_ERROR_COUNT_COLUMNS,
        (greatest(*_ERROR_COUNT_COLUMNS) == 0).alias("sound")
    )


def reconcile_counts(
    counts: DataFrame, index: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> DataFrame:
    """Return the words whose saved count differs from the sum of their saved postings.

    ``finding`` is ``uncounted``, ``stop_word`` (correctly excluded from the index), ``unindexed`` or ``differs``.
    """
    saved_counts = filter_valid_lines(counts).select("run_id", "word", "freq")
    index_counts = filter_valid_lines(index).select(
        "run_id", "word", explode("postings.tf").alias("tf")
    )
    totals = (
        saved_counts.unionByName(index_counts, allowMissingColumns=True)
        .groupBy("run_id", "word")
        .agg(F.sum("freq").alias("saved_freq"), F.sum("tf").alias("index_freq"))
    )
    saved_freq = col("saved_freq")
    index_freq = col("index_freq")
    finding = (
        when(saved_freq.isNull(), "uncounted")
        .when(index_freq.isNull() & (saved_freq > threshold), "stop_word")
        .when(index_freq.isNull(), "unindexed")
        .otherwise("differs")
    )
    return totals.filter(~saved_freq.eqNullSafe(index_freq)).withColumn(
        "finding", finding
    )


def compare_indexes(plain_index: DataFrame, frequency_index: DataFrame) -> DataFrame:
    """Return the postings found in only one of a run's two indexes; ``only_in`` is ``plain`` or ``frequency``."""

    def explode_word_doc_pairs(
        parsed: DataFrame, docs_col: str, is_plain: bool
    ) -> DataFrame:
        doc = explode(docs_col).alias("doc")
        return filter_valid_lines(parsed).select(
            "run_id", "word", doc, lit(is_plain).alias("is_plain")
        )

    combined = explode_word_doc_pairs(plain_index, "docs", True).unionByName(
        explode_word_doc_pairs(frequency_index, "postings.doc", False)
    )
    presence = combined.groupBy("run_id", "word", "doc").agg(
        bool_or("is_plain").alias("in_plain"),
        bool_or(~col("is_plain")).alias("in_frequency"),
    )
    only_in = when(col("in_plain"), "plain").otherwise("frequency").alias("only_in")
    return presence.filter(col("in_plain") != col("in_frequency")).select(
        "run_id", "word", "doc", only_in
    )
