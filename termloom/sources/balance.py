"""Repartition inputs that are too small to split evenly, so that all cores are used.

Tokenizing is far more expensive than reading, so shuffling the text of a small input is worth the cost. Inputs
with at least one full split per core are not repartitioned, and that check never scans the data.
"""

import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from termloom.settings import SPLIT_BYTES

# Maximum files per task, unless the session sets spark.sql.files.openCostInBytes.
_FILES_PER_SPLIT = 256


def rebalance_table_scan(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan if a partition has over twice the rows per core, as row groups can't be split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions > num_cores:
        return df
    if 2 * num_partitions > num_cores:
        partition_row_counts = df.groupBy(spark_partition_id()).count()
        if partition_row_counts.agg(
            F.max("count") * num_cores <= 2 * F.sum("count")
        ).first()[0]:
            return df
    return df.repartition(num_cores)


def rebalance_file_scan(lines: DataFrame) -> DataFrame:
    """Repartition a scan of many small files if Spark packed them by file count rather than by size.

    Packing by count causes skew because all the largest files end up in the first task.
    """
    spark = lines.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = get_scan_bytes(lines) < num_cores * min(
        SPLIT_BYTES.get(spark), get_session_split_bytes(spark)
    )
    return (
        lines.repartition(num_cores)
        if is_small and lines.rdd.getNumPartitions() > 2 * num_cores
        else lines
    )


def scan_with_split_size(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame], split_bytes: int
) -> DataFrame:
    """Return the DataFrame from ``read_fn``, read in splits of at most ``split_bytes``.

    Spark takes the split size from the session that opened the files. To leave the caller's configuration
    unchanged, the files are opened in a separate session and shared through a global temporary view.
    """
    scan_session = spark.newSession()
    view_name = f"scan_{uuid.uuid4().hex}"
    scan_conf = {
        "spark.sql.files.openCostInBytes": str(split_bytes // _FILES_PER_SPLIT),
        **spark.conf.getAll,
        "spark.sql.files.maxPartitionBytes": str(
            min(split_bytes, get_session_split_bytes(spark))
        ),
    }
    for key, value in scan_conf.items() - scan_session.conf.getAll.items():
        # Spark rejects application-level settings that a builder may have left in the session. Scans don't need them.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_session_split_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per partition for files read in this session."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_scan_bytes(df: DataFrame) -> int:
    """Return the size of a file scan in bytes, which Spark derives from the file listing."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
