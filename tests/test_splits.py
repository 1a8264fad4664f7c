"""Table scan partitions stay small enough for a task to aggregate or sort in memory."""

from pyspark.sql.functions import col, sha2, spark_partition_id

from termloom.settings import SPLIT_BYTES
from termloom.sources.tables import Tables
from termloom.workspace import materialize
from tests.support import configured, rows


def test_large_table_scan_has_bounded_partition_size(spark, tmp_path):
    lines = spark.range(0, 20_000, 1, 20).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    lines.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    with configured(spark, {SPLIT_BYTES.key: 100_000}):
        original_conf = spark.conf.getAll
        for scan in (
            Tables(spark, str(tmp_path)).lines(),
            materialize(lines.coalesce(1)),
        ):
            partition_sizes = [
                size for _, size in rows(scan.groupBy(spark_partition_id()).count())
            ]
            assert sum(partition_sizes) == 20_000
            assert max(partition_sizes) <= 3000
        assert spark.conf.getAll == original_conf
