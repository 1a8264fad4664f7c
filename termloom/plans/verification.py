"""Verification of a stored frequency index against the current corpus."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from termloom.functions.numbers import total
from termloom.operators.index import flatten_postings, merge_postings
from termloom.plans.text_input import TextInput, TextOptions
from termloom.sources.publishing import publishing
from termloom.sources.results import read_table, read_word_list, write_table

log = logging.getLogger(__name__)

FINDING_KINDS = ("missing", "extra", "miscounted")

# Output subdirectories.
FINDINGS = "findings"
SUMMARY = "summary"


def compare_postings(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return ``word, doc, stored_tf, corpus_tf, finding`` for each mismatched posting; a count of 0 means absent.

    Newly aggregated postings keep their partitioning for the join, so only the stored side is shuffled. Duplicate
    postings are summed.
    """
    tf_cols = ("stored_tf", "corpus_tf")
    stored, current = (
        merge_postings(df).withColumnRenamed("tf", name)
        for df, name in zip((stored, current), tf_cols)
    )
    mismatches = stored.join(current, ["word", "doc"], "full").filter(
        ~col("stored_tf").eqNullSafe(col("corpus_tf"))
    )
    # Null join keys never match, so postings with a null document name are paired by this aggregation instead.
    counts = mismatches.groupBy("word", "doc").agg(
        *(total(name).alias(name) for name in tf_cols)
    )
    missing, extra, miscounted = FINDING_KINDS
    finding = (
        when(col("stored_tf") == 0, missing)
        .when(col("corpus_tf") == 0, extra)
        .otherwise(miscounted)
    )
    return counts.filter(col("stored_tf") != col("corpus_tf")).withColumn(
        "finding", finding
    )


def verify_index(index: str, postings: DataFrame, output: str) -> DataFrame:
    """Compare the table at ``index``, nested or flat, with a corpus's ``postings``, and return the findings.

    Creates the directory ``output`` with the ``findings`` and a ``summary`` of their counts by kind. The index is
    not modified.
    """
    spark = postings.sparkSession
    with publishing(spark, output) as staging:
        findings = write_table(
            compare_postings(flatten_postings(read_table(spark, index)), postings),
            staging / FINDINGS,
        )
        summary = findings.agg(
            *(count_if(col("finding") == kind).alias(kind) for kind in FINDING_KINDS)
        )
        log.info(
            "Postings of %s: %s",
            index,
            write_table(summary, staging / SUMMARY).first().asDict(),
        )
    return read_table(spark, f"{output}/{FINDINGS}")


def run_verify_index(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    stop_list: str,
    index: str,
    options: TextOptions = TextOptions(),
    allow_missing_stop_list: bool = False,
) -> DataFrame:
    """Verify every posting of a stored frequency index against text files.

    Creates the directory ``output`` with the missing, extra and miscounted postings in ``findings``, and a ``summary``.
    """
    source = TextInput(spark, inputs, options, stop_list, [output, index])
    return verify_index(
        index,
        source.postings(read_word_list(spark, stop_list, allow_missing_stop_list)),
        output,
    )
