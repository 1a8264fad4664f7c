"""Pack flat rows into sorted array segments whose size is bounded regardless of corpus size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termloom.functions.numbers import integer_divide, total
from termloom.operators.joins import attach
from termloom.operators.ordering import SortedRows
from termloom.settings import SEGMENT_POSTINGS
from termloom.workspace import materialize

# A list with up to this many segments is processed by one task. Longer lists are split across tasks.
_SEGMENTS_PER_TASK = 32
# Merging holds rows in several hash tables and sorts at once, so limit each task to roughly this many rows.
_MAX_MERGED_ROWS_PER_TASK = 1_000_000

_RANGES_PER_SEGMENT = 16
_MAX_RANGES = 4096
_SAMPLES_PER_RANGE = 8


def pack_segments(
    df: DataFrame,
    key: str,
    member: str,
    item: Column,
    output_col: str,
    key_id: str | None = None,
) -> DataFrame:
    """Collect each key's items into the array ``output_col``, one item per ``member`` and in ``member`` order.

    Long lists are split into consecutive fixed-size rows with a 0-based ``segment`` number, which bounds row and
    task size. If ``key_id`` is given, that column holds a 1-based id for each key. List lengths and ids both come
    from a single count by key. The result is sorted by key and segment. ``df`` is scanned several times.
    """
    segment_size = SEGMENT_POSTINGS.get(df.sparkSession)
    keys = df.groupBy(key).agg(
        integer_divide(count("*") - 1, segment_size).alias("_last")
    )
    keys = SortedRows(keys, [key]).numbered(key_id) if key_id else materialize(keys)
    max_segments = (keys.agg(F.max("_last")).first()[0] or 0) + 1
    if max_segments == 1:
        group_cols = [key]
        aggregates = [lit(0).cast("long").alias("segment")]
    else:
        hot_keys = materialize(keys.filter(col("_last") > 0).select(key, "_last"))
        group_cols = [key, "segment"]
        aggregates = []
        df = _assign_segments(df, hot_keys, key, member, max_segments)
    if key_id:
        # Send the ids through the same shuffle as the items, which avoids a join at any key cardinality.
        id_rows = keys.select(
            key, key_id, explode(sequence(lit(0), "_last")).alias("segment")
        )
        df = df.drop(key_id).unionByName(id_rows, allowMissingColumns=True)
        item = when(col(key_id).isNull(), item)
        aggregates.append(F.max(key_id).alias(key_id))
    sorted_items = sort_array(collect_list(item)).alias(output_col)
    partitioned = df.repartitionByRange(
        *(group_cols if max_segments > _SEGMENTS_PER_TASK else [key])
    )
    packed = partitioned.groupBy(*group_cols).agg(*aggregates, sorted_items)
    return packed.select(*filter(None, [key_id, key, "segment", output_col])).orderBy(
        key, "segment"
    )


def merge_and_pack_segments(
    df: DataFrame,
    key: str,
    member: str,
    item: Column,
    output_col: str,
    key_id: str | None = None,
) -> DataFrame:
    """Like :func:`pack_segments`, but merge rows with the same key and member using the aggregate ``item``.

    If every list fits in one task, merging, segmenting and sorting share a single shuffle.
    """
    spark, df = df.sparkSession, materialize(df)
    segment_size = SEGMENT_POSTINGS.get(spark)
    id_cols = [key_id] if key_id else []
    key_counts = materialize(df.groupBy(key).count())
    n_rows, max_rows_per_key = key_counts.agg(
        total("count"), coalesce(F.max("count"), lit(0))
    ).first()
    if max_rows_per_key > _SEGMENTS_PER_TASK * segment_size:
        merged = materialize(df.groupBy(key, member).agg(item.alias("_item")))
        return pack_segments(merged, key, member, col("_item"), output_col, key_id)
    if key_id:
        df = df.unionByName(
            SortedRows(key_counts.select(key), [key]).numbered(key_id),
            allowMissingColumns=True,
        )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, n_rows // _MAX_MERGED_ROWS_PER_TASK
    )
    merged = (
        df.repartitionByRange(n_tasks, key)
        .groupBy(key, member, *id_cols)
        .agg(item.alias("_item"))
    )

    # Each key's id is in a separate row that sorts before the key's items.
    window = (
        Window.partitionBy(key)
        .orderBy(*map(desc, id_cols), member)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = row_number().over(window) - 1 - len(id_cols)
    ranked = merged.withColumns(
        {"_rank": rank, **{id_col: F.max(id_col).over(window) for id_col in id_cols}}
    )
    segments = ranked.filter(col("_rank") >= 0).groupBy(
        *id_cols, key, integer_divide(col("_rank"), segment_size).alias("segment")
    )
    return segments.agg(sort_array(collect_list("_item")).alias(output_col)).orderBy(
        key, "segment"
    )


def _assign_segments(
    df: DataFrame, hot_keys: DataFrame, key: str, member: str, max_segments: int
) -> DataFrame:
    """Assign each row a ``segment`` based on its rank within its key.

    Rows of hot keys are counted per range of ``member`` values. Most ranges fall within a single segment, so only
    rows in the few ranges that span a segment boundary are shuffled for ranking.
    """
    segment_size = SEGMENT_POSTINGS.get(df.sparkSession)
    range_keys = [key, "_range"]
    hot_rows = attach(df, hot_keys, key)
    fine_range_id = _member_range_id(
        hot_rows, key, member, min(_RANGES_PER_SEGMENT * max_segments, _MAX_RANGES)
    )
    hot_rows = materialize(
        hot_rows.withColumn(
            "_range", integer_divide(fine_range_id * (col("_last") + 1), max_segments)
        ).drop("_last")
    )
    ranges = hot_rows.groupBy(*range_keys).agg(count("*").alias("_rows"))
    ranges = ranges.withColumn(
        "_end", F.sum("_rows").over(Window.partitionBy(key).orderBy("_range"))
    )
    hot_rows = attach(hot_rows, materialize(ranges), range_keys)
    start = col("_end") - col("_rows")

    spans_boundary = integer_divide(start, segment_size) < integer_divide(
        col("_end") - 1, segment_size
    )
    rank = (
        start + row_number().over(Window.partitionBy(*range_keys).orderBy(member)) - 1
    )
    boundary_rows = hot_rows.filter(spans_boundary).withColumn(
        "segment", integer_divide(rank, segment_size)
    )
    interior_rows = hot_rows.filter(~spans_boundary).withColumn(
        "segment", integer_divide(start, segment_size)
    )
    cold_rows = attach(df, hot_keys, key, "left_anti").withColumn(
        "segment", lit(0).cast("long")
    )
    return cold_rows.union(interior_rows.select(*cold_rows.columns)).union(
        materialize(boundary_rows.select(*cold_rows.columns))
    )


def _member_range_id(df: DataFrame, key: str, member: str, n_ranges: int) -> Column:
    """Return a range id that increases with ``member`` and splits the rows into about ``n_ranges`` even ranges.

    The id is found by binary search over hash-sampled bounds. Skewed bounds affect performance, but not the
    resulting segments.
    """
    sample = (
        df.dropna(subset=member)
        .orderBy(xxhash64(key, member))
        .select(member)
        .take(n_ranges * _SAMPLES_PER_RANGE)
    )
    if not (bounds := sorted(value for (value,) in sample)[::_SAMPLES_PER_RANGE]):
        return lit(0)

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lit(bounds), index + step - 1) <= col(member), index + step
        ).otherwise(index)

    return aggregate(
        lit([2**power for power in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        advance,
    )


def is_segmented(packed: DataFrame) -> bool:
    """Return whether any list has more than one segment."""
    return (
        "segment" in packed.columns and not packed.filter(col("segment") > 0).isEmpty()
    )


def find_multi_segment_keys(packed: DataFrame, key: str) -> DataFrame | None:
    """Return the keys with multiple segments and their ``last_segment``, or None if there are none."""
    if not is_segmented(packed):
        return None
    return materialize(
        packed.filter(col("segment") > 0)
        .groupBy(key)
        .agg(F.max("segment").alias("last_segment"))
    )


def concat_segments(
    segments: DataFrame,
    key: str,
    text_col: str,
    separator: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, concatenating ``text_col`` in segment order and summing ``sum_cols``.

    Intended for reports that must show a complete list. This is the only step whose row size grows with the
    corpus, so no persisted data depends on it. Single-segment lists skip the shuffle.
    """
    if (multi_segment_keys := find_multi_segment_keys(segments, key)) is None:
        return segments.drop("segment")
    ordered_texts = sort_array(collect_list(struct("segment", text_col)))[text_col]
    concatenated = attach(segments, multi_segment_keys, key, "left_semi").groupBy(
        *segments.drop("segment", text_col, *sum_cols).columns
    )
    concatenated = concatenated.agg(
        array_join(ordered_texts, separator).alias(text_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    return (
        attach(segments, multi_segment_keys, key, "left_anti")
        .select(*segments.drop("segment").columns)
        .unionByName(concatenated)
    )
