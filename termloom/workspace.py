"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.balance import get_scan_bytes
from termloom.sources.files import literal, locate, qualify_path
from termloom.sources.parquet import read_parquet, write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Above this table size, freeing the shuffle files' disk space is worth a GC pause.
_LARGE_TABLE_BYTES = 128 * 1024 * 1024

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own subfolder of ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        f"{qualify_path(spark, configured_dir)}/"
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        folder = _create_local_temp_folder(context.master)
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def _create_local_temp_folder(master: str) -> str:
    """Create a temporary folder for a local-mode session. It is deleted when Python exits."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="termloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, label: str = "output") -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, growth: int = 1) -> DataFrame:
    """Write ``rows`` to a Parquet table and return that table. Already materialized input is returned as is.

    Downstream steps can reuse the table, prune its columns, and be planned with accurate size statistics. If they
    multiply the row count, set ``growth`` to reduce the input per task by that factor.
    """
    if rows in _materialized_paths:
        return rows
    spark = rows.sparkSession
    path = f"{_temporary_folder.get() or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    write_parquet(rows, path, growth)
    table = read_parquet(spark, rows.schema, literal(path), growth=growth)
    _materialized_paths[table] = path
    if get_scan_bytes(table) > _LARGE_TABLE_BYTES:
        _release_shuffles(spark)
    return table


def _release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC, since Spark only cleans up finished shuffles after one (by default every 30 minutes)."""
    spark._jvm.System.gc()


class IterationTables:
    """Track the tables materialized in a loop, deleting each iteration's tables once the next one completes."""

    def __init__(self):
        self._earlier: list[DataFrame] = []
        self._current: list[DataFrame] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a new table owned by the current iteration."""
        self._current.append(materialize(rows.select("*")))
        return self._current[-1]

    def advance(self) -> None:
        """End the current iteration and delete the previous iteration's tables."""
        for table in self._earlier:
            fs, hadoop_path = locate(table.sparkSession, _materialized_paths.pop(table))
            fs.delete(hadoop_path, True)
        self._earlier, self._current = self._current, []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Write the tables materialized in this block to a temporary folder, and delete it on exit.

    Use this for work that publishes all its results before the block ends, such as a job or a micro-batch.
    """
    folder = new_scratch_path(spark, "temporary")
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs, hadoop_path = locate(spark, folder)
        fs.delete(hadoop_path, True)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within the block, preserving row order. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
