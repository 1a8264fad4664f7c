"""Size thresholds for choosing between a fast plan and one that is safe at any scale.

Each threshold is a Spark setting, so it can be tuned per cluster with ``--conf``. They affect how rows are
shuffled and stored, never the words, documents or counts in the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A lookup table is broadcast only if its measured size is below this threshold.
BROADCAST_BYTES = Setting("spark.termloom.broadcastBytes", 64 * 1024 * 1024)

# Maximum postings per row of a packed index. Longer posting lists are split across multiple rows.
SEGMENT_POSTINGS = Setting("spark.termloom.segmentPostings", 100_000)

# Maximum total file size per micro-batch. Files are never split, and each batch includes at least one.
BATCH_BYTES = Setting("spark.termloom.batchBytes", 64 * 1024**3)

# Maximum bytes a task reads from text files or a Parquet table, unless a single row group is larger.
SPLIT_BYTES = Setting("spark.termloom.splitBytes", 16 * 1024 * 1024)
