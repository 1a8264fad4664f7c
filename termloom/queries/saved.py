"""Load, validate and merge the raw text output of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import layouts, saved_runs
from termloom.plans import saved_files
from termloom.plans.indexing import INDEX
from termloom.sources.results import read_table, write_table
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def read_saved_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the valid count lines to the ``counts`` table and return every line with its parse error, if any."""
    output = output or new_scratch_path(spark)
    parsed = saved_files.quarantine_malformed_lines(
        _counts(spark, data_dir), output, strict
    )
    write_table(layouts.filter_valid_lines(parsed), f"{output}/counts")
    return parsed.drop("line")


def read_saved_index(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the valid lines of the saved document indexes to the ``postings`` table."""
    output = output or new_scratch_path(spark)
    parsed = saved_files.quarantine_malformed_lines(
        _read_document_indexes(spark, data_dir), output, strict
    )
    return write_table(saved_runs.explode_line_documents(parsed), f"{output}/postings")


def read_saved_frequency_index(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the valid saved frequency index lines to the ``postings`` table. Document names may contain commas."""
    output = output or new_scratch_path(spark)
    parsed = saved_files.quarantine_malformed_lines(
        _read_frequency_indexes(spark, data_dir, commas_in_names=True), output, strict
    )
    return write_table(saved_runs.explode_line_postings(parsed), f"{output}/postings")


def merge_saved_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Sum the word counts of all runs without rereading the source text."""
    lines = Tables(spark, data_dir).read("saved_count_lines")
    return saved_files.merge_count_lines(
        lines, output or new_scratch_path(spark), strict
    )


def merge_saved_and_new_index(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the saved frequency indexes, whose source text is no longer available, with the corpus into one index."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    saved_lines = tables.read("saved_frequency_lines", spread=True)
    saved_files.merge_with_corpus(
        saved_lines, tables.lines(), tables.stop_list(), output, strict
    )
    return layouts.build_frequency_index_report(
        read_table(spark, f"{output}/{INDEX}")
    ).select("word_id", "word", "postings")


def audit_saved_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved frequency index for malformed lines, duplicates, unsorted words and non-sequential IDs."""
    return saved_runs.audit_frequency_index(_read_frequency_indexes(spark, data_dir))


def reconcile_counts_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose saved count differs from the sum of their term frequencies in the saved index."""
    return saved_runs.reconcile_counts(
        _counts(spark, data_dir), _read_frequency_indexes(spark, data_dir)
    )


def compare_saved_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that appear in a run's document index or its frequency index, but not both."""
    return saved_runs.compare_indexes(
        _read_document_indexes(spark, data_dir),
        _read_frequency_indexes(spark, data_dir),
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.parse_counts(Tables(spark, data_dir).read("saved_count_lines"))


def _read_document_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.parse_index(
        Tables(spark, data_dir).read("saved_index_lines", spread=True)
    )


def _read_frequency_indexes(
    spark: SparkSession, data_dir: str, commas_in_names: bool = False
) -> DataFrame:
    lines = Tables(spark, data_dir).read("saved_frequency_lines", spread=True)
    return layouts.parse_frequency_index(lines, commas_in_names=commas_in_names)
