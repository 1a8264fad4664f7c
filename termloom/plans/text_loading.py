"""Job that converts a text index back to Parquet."""

from pyspark.sql import SparkSession

from termloom.sources import files
from termloom.sources.results import read_index, write_frequency_index, write_index
from termloom.workspace import temporary_tables


def run_load_text(
    spark: SparkSession,
    index: str,
    output: str,
    with_tf: bool = False,
    with_ids: bool = False,
) -> None:
    """Load a text index with lines of any length and write it as Parquet, preserving word ids.

    A long line is split across tasks and becomes several consecutive rows. A malformed line fails the job, and the
    new directory ``output`` is published atomically.
    """
    files.require_not_exists(spark, output)
    write = write_frequency_index if with_tf else write_index
    with temporary_tables(spark):
        write(
            read_index(spark, index, with_tf, with_ids, in_segments=True),
            output,
            presorted=True,
        )
