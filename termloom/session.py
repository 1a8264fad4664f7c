"""SparkSession factory with default configuration tuned for these jobs."""

from pyspark.sql import SparkSession

# Results do not depend on these settings; they only improve performance or reduce clutter.
DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each job runs in its own application, and generated code compiles faster without a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative jobs repeatedly execute the same few dozen plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, opening a file is far cheaper than tokenizing it, so pack files into partitions by size.
LOCAL_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": str(16 * 1024),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("termloom").config(map=DEFAULT_SPARK_CONF)
    if master is not None:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONF if master.startswith("local") else {}
        )
    return builder.config(map=settings or {}).getOrCreate()
