"""Read tables as streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from termloom.settings import BATCH_BYTES
from termloom.sources import files
from termloom.sources.balance import get_scan_bytes
from termloom.sources.results import get_or_build_table
from termloom.sources.snapshots import resolve_snapshot_path
from termloom.sources.tables import SCHEMAS, Tables


def read_folder_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, using the schema of ``table``.

    Micro-batch size is limited by ``spark.termloom.batchBytes``, unless ``files_per_batch`` is given.
    """
    limit_option = "maxFilesPerTrigger" if files_per_batch else "maxBytesPerTrigger"
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        limit_option, files_per_batch or BATCH_BYTES.get(spark)
    )
    return reader.parquet(files.literal(path))


def replay_table(
    tables: Tables, table: str, staging_path: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table in micro-batches of ``spark.termloom.batchBytes`` to backfill a streaming job.

    A table that fits in one batch is still split into about ``n_batches``. Batches consist of whole files, so a table
    with too few files is first repartitioned into ``staging_path``, where the same files are reused on restart.
    """
    spark = tables.spark
    df = tables.read(table)
    path = tables.path(table)
    if get_scan_bytes(df) > BATCH_BYTES.get(spark):
        return read_folder_stream(spark, path, table)
    if len(df.inputFiles()) < n_batches:
        repartitioned = _split_by_arrival(
            df, n_batches * spark.sparkContext.defaultParallelism
        )
        df = get_or_build_table(spark, staging_path, lambda: repartitioned)
        path = resolve_snapshot_path(spark, staging_path)
    return read_folder_stream(
        spark, path, table, max(1, math.ceil(len(df.inputFiles()) / n_batches))
    )


def _split_by_arrival(df: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition by arrival time, with a tiebreaker to avoid skew when most rows share a timestamp."""
    with_row_id = df.withColumn("serial", monotonically_increasing_id())
    return with_row_id.repartitionByRange(n_partitions, "arrived_at", "serial").drop(
        "serial"
    )
