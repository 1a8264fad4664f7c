"""Queries on the raw text: files, lines, fragments and tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from termloom.functions.text import is_word
from termloom.operators import stats, tokens
from termloom.operators.revisions import revision_texts
from termloom.sources.results import write_doc_sizes
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty, hidden, missing, truncated and unlisted files before indexing."""
    tables = Tables(spark, data_dir)
    return stats.reconcile_files(
        tables.read("corpus_lines"), tables.read("corpus_files")
    )


def split_documents_into_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each revision's text into lines with byte offsets, the input format of line-based operators."""
    revisions = revision_texts(Tables(spark, data_dir).read("doc_revisions"))
    deduplicated_revisions = revisions.select(
        "revision_id", "doc", "text"
    ).dropDuplicates(["revision_id"])
    return tokens.split_lines_with_offsets(deduplicated_revisions, "revision_id")


def fragment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every lowercased fragment between word boundaries, including words, numbers and punctuation."""
    fragments = tokens.split_fragments(
        tokens.fold_case(Tables(spark, data_dir).lines())
    )
    return fragments.groupBy("fragment").agg(
        count("*").alias("freq"), is_word(col("fragment")).alias("is_word")
    )


def dropped_tokens_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tokens the letters-only tokenizer drops, by folder and reason."""
    return stats.count_token_kinds(Tables(spark, data_dir).lines())


def document_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the fragments in each document and replace the saved sizes."""
    return write_doc_sizes(
        stats.doc_sizes(Tables(spark, data_dir).lines()),
        output or new_scratch_path(spark),
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, lines, indexed tokens and distinct indexed words."""
    tables = Tables(spark, data_dir)
    return stats.corpus_stats(tables.lines(), tables.stop_list())
