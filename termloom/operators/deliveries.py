"""Deduplication of lines that may be delivered more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, lit, pmod, xxhash64

from termloom.functions.numbers import BITS_PER_LONG, bit_mask, integer_divide
from termloom.workspace import materialize

# Duplicate key hashes are flagged in a bitmap of at most this many 64-bit cells, small enough to broadcast.
_CELLS = 2**19


def distinct_lines(lines: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Deduplicate rows of ``folder, doc, byte_offset`` and any other columns, dropping those that match a ``seen`` row.

    A hash of each line's ``folder, doc, byte_offset`` key is shuffled to find candidate duplicates, and only those are
    compared in full. The other lines are not shuffled, so a document's word counts can still be aggregated map-side.
    Hash collisions add comparisons but don't affect the result. ``lines`` is read three times.
    """
    digest = xxhash64("folder", "doc", "byte_offset")
    key_hashes = (
        lines.select(digest)
        if seen is None
        else lines.select(digest).union(seen.select(digest))
    )
    duplicate_hashes = (
        key_hashes.toDF("digest").groupBy("digest").count().filter(col("count") > 1)
    )
    by_cell = duplicate_hashes.groupBy(_cell(col("digest")).alias("_cell"))
    bitmap = broadcast(
        materialize(by_cell.agg(bit_or(bit_mask(col("digest"))).alias("_marks")))
    )

    def filter_by_bitmap(df: DataFrame, flagged: bool) -> DataFrame:
        is_flagged = coalesce("_marks", lit(0)).bitwiseAND(bit_mask(digest)) != 0
        with_bitmap = df.withColumn("_cell", _cell(digest)).join(
            bitmap, "_cell", "left"
        )
        return with_bitmap.filter(is_flagged == flagged).select(*df.columns)

    deduplicated = filter_by_bitmap(lines, flagged=True).distinct()
    if seen is not None:
        deduplicated = deduplicated.join(
            filter_by_bitmap(seen, flagged=True), seen.columns, "left_anti"
        )
    return filter_by_bitmap(lines, flagged=False).unionByName(deduplicated)


def _cell(digest: Column) -> Column:
    return pmod(integer_divide(digest, BITS_PER_LONG), _CELLS)
