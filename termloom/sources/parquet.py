"""Read and write Parquet tables in splits small enough for a task to aggregate or sort in memory.

Text and postings take 10 to 30 times as much space in a hash table or sort buffer as they do in Parquet, so they
would spill at Spark's default split size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.settings import SPLIT_BYTES
from termloom.sources.balance import (
    get_scan_bytes,
    scan_with_split_size,
    get_session_split_bytes,
)


def write_parquet(df: DataFrame, path: str, growth: int = 1) -> None:
    """Write a new table with row groups sized to match the splits of :func:`read_parquet` for the same ``growth``.

    Uses Zstandard compression unless the session configures a codec.
    """
    spark = df.sparkSession
    row_group_bytes = SPLIT_BYTES.get(spark) // growth
    options = {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd"),
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": row_group_bytes,
        # Parquet falls back to plain encoding once a dictionary is full, by default at about 50,000 words or names.
        "parquet.dictionary.page.size": row_group_bytes,
    }
    df.write.options(**options).parquet(path)


def read_parquet(
    spark: SparkSession, schema: StructType | str | None, *paths: str, growth: int = 1
) -> DataFrame:
    """Read a table with a bounded split size, divided by ``growth`` to allow for downstream row expansion."""

    def scan(session: SparkSession) -> DataFrame:
        return (
            session.read if schema is None else session.read.schema(schema)
        ).parquet(*paths)

    df = scan(spark)
    split_bytes = SPLIT_BYTES.get(spark) // growth
    if (
        get_session_split_bytes(spark) <= split_bytes
        or get_scan_bytes(df) <= split_bytes
    ):
        return df
    return scan_with_split_size(spark, scan, split_bytes)
