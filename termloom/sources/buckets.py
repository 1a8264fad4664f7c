"""Store postings in sorted buckets so that two indexes can be joined without a shuffle.

Bucketing by both word and document avoids skew, even for the most frequent words. Spark keeps bucketing metadata in
its catalog; here the bucket count is stored in a marker file alongside the data, so any session can read it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.joins import get_shuffle_partitions
from termloom.sources import files
from termloom.sources.publishing import publishing

_BUCKET_COLUMNS = ("word", "doc")
_BUCKET_MARKER_PREFIX = "_BUCKETS-"


def write_bucketed_postings(
    postings: DataFrame, path: str, n_buckets: int | None = None
) -> DataFrame:
    """Publish ``word, doc, tf`` to a new directory with one file per bucket, and return the table read back.

    Indexes that will be joined need the same ``n_buckets``, which defaults to the number of shuffle partitions.
    """
    spark = postings.sparkSession
    n_buckets = n_buckets or get_shuffle_partitions(spark)
    with publishing(spark, path) as staged, _temp_table_name(spark) as table_name:
        writer = (
            postings.select(*_BUCKET_COLUMNS, "tf")
            .repartition(n_buckets, *_BUCKET_COLUMNS)
            .write.bucketBy(n_buckets, *_BUCKET_COLUMNS)
        )
        writer.sortBy(*_BUCKET_COLUMNS).saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, staged.folder)
        )
        files.touch(spark, staged / f"{_BUCKET_MARKER_PREFIX}{n_buckets}")
    return read_bucketed_postings(spark, path)


def read_bucketed_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings at ``path`` as a table bucketed by word and document."""
    markers = files.list_names(spark, path, f"{_BUCKET_MARKER_PREFIX}*")
    if not markers:
        raise FileNotFoundError(f"There are no bucketed postings at {path}")
    location = (
        files.literal(files.qualify_path(spark, path))
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} (word string, doc string, tf long) USING parquet"
            f" CLUSTERED BY (word, doc) SORTED BY (word, doc) INTO {int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX))} BUCKETS"
            f" LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are preserved."""
    table_name = f"termloom_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
