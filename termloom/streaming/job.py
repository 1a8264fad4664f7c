"""Base class for streaming jobs, covering the output folder, checkpointing and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termloom.workspace import temporary_tables

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoint under ``folder``.

    To resume, restart the same job with the same source and folder. Spark replays the interrupted
    batch, so :meth:`store` must be idempotent. The number of state store partitions is fixed at
    ``spark.sql.shuffle.partitions`` when the job first starts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations here are stateful and emit only updated rows."""
        return source

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch of :meth:`prepare` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored results as of the last completed batch. Safe to call while the stream is running."""

    def start(
        self, source: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. With ``None``, process the available input and stop."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start(source, interval=None).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.store(batch, batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB within the block to keep state off-heap, unless the session already sets a provider."""
    is_provider_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if is_provider_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if is_provider_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
