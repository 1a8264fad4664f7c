"""Contiguous, size-balanced sharding based on global prefix sums of document sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from termloom.llm.columns import byte_count, pack_rows, unpack_rows
from termloom.llm.prefix_sums import prefix_sums

# Per-record overhead in a shard: an id and a length.
RECORD_HEADER_BYTES = 16


def record_bytes(text: Column | str = "text") -> Column:
    """Return a document's size in a shard, in bytes. A null text counts only the header."""
    return byte_count(text) + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based index within its shard.

    Documents are sorted by ``order_by`` (default ``doc_id``), and their cumulative ``size`` (default
    :func:`record_bytes`) is split into ``n_shards`` equal ranges. Each document goes to the range containing its
    midpoint, so no shard deviates from its target size by more than the largest document. Duplicate texts get no
    special handling; order by a hash of the text to make them adjacent.

    A null or negative size counts as 0 and null keys sort first. Duplicate rows each get a slot. Some shards
    stay empty if there are too few documents, and empty input gives empty output. Other columns pass through the
    single shuffle, so select only those you need. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    packed_df = pack_rows(
        docs,
        key=col("doc_id") if order_by is None else order_by,
        size=greatest(record_bytes() if size is None else size, lit(0)).cast("long"),
        serial=monotonically_increasing_id(),
        one=lit(1).cast("long"),
    )
    # The serial column is a tiebreaker that lets the rows of a hot key span partitions.
    offsets_df, totals = prefix_sums(
        packed_df, ["key", "size", "serial"], {"offset": "size", "place": "one"}
    )

    # Use decimals because bytes times shards can overflow 64 bits.
    twice_midpoint = (2 * col("offset") + col("size")).cast("decimal(20, 0)")
    shard = call_function(
        "div", twice_midpoint * n_shards, lit(max(2 * totals["offset"], 1))
    )
    offsets_df = offsets_df.withColumn(
        "shard", least(shard, lit(n_shards - 1)).cast("int")
    )

    shard_starts_df = offsets_df.groupBy("shard").agg(
        F.min("place").alias("first_place")
    )
    joined_df = offsets_df.join(broadcast(shard_starts_df), "shard")
    return unpack_rows(
        joined_df.withColumn("slot", col("place") - col("first_place")), "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by the ``shard`` from :func:`assign_shards`.

    Several tasks may write to the same ``shard=N`` subdirectory, each producing a file sorted by slot.
    """
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
