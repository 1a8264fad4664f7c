"""Streaming jobs backfilled from the source tables. Rerunning a job with the same ``output`` resumes it."""

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.streams import replay_table
from termloom.sources.tables import Tables
from termloom.streaming.counts import (
    DailyTopWordStream,
    NewWordStream,
    StopWordStream,
    WordCountStream,
)
from termloom.streaming.indexes import (
    LineIndexStream,
    RevisionIndexStream,
    SearchAlertStream,
)
from termloom.streaming.job import StreamJob
from termloom.workspace import new_scratch_path


def stream_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the word counts as lines arrive."""
    tables = Tables(spark, data_dir)
    return _backfill(
        WordCountStream(spark, output or new_scratch_path(spark), tables.skip_list()),
        tables,
    )


def stream_stop_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update ``stop_list`` and record the date on which each word crossed the threshold."""
    output = output or new_scratch_path(spark)
    return _backfill(
        StopWordStream(spark, output, f"{output}/stop_list"), Tables(spark, data_dir)
    )


def stream_daily_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ten most frequent indexed words per day, quarantining lines that arrive too late."""
    tables = Tables(spark, data_dir)
    return _backfill(
        DailyTopWordStream(
            spark, output or new_scratch_path(spark), tables.stop_list()
        ),
        tables,
    )


def stream_new_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the event time and document of each word's first occurrence."""
    return _backfill(
        NewWordStream(spark, output or new_scratch_path(spark)), Tables(spark, data_dir)
    )


def stream_frequency_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the postings, deduplicating redelivered lines."""
    tables = Tables(spark, data_dir)
    return _backfill(
        LineIndexStream(spark, output or new_scratch_path(spark), tables.stop_list()),
        tables,
    )


def stream_revision_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an index of active documents from out-of-order updates and deletes."""
    tables = Tables(spark, data_dir)
    job = RevisionIndexStream(
        spark, output or new_scratch_path(spark), tables.stop_list()
    )
    return _backfill(job, tables, "doc_revisions")


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert once the lines received for a document contain all terms of a saved search."""
    tables = Tables(spark, data_dir)
    job = SearchAlertStream(
        spark, output or new_scratch_path(spark), tables.searches(), tables.stop_list()
    )
    return _backfill(job, tables)


def _backfill(
    job: StreamJob, tables: Tables, table_name: str = "corpus_lines"
) -> DataFrame:
    return job.catch_up(replay_table(tables, table_name, f"{job.folder}/replay"))
