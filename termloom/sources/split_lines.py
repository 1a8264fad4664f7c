"""Read text indexes whose lines may be too long for a single row or task.

Files are scanned with the item separator as the record delimiter, so Spark can split them in the middle of a line.
Each scan task concatenates its items into chunks, so individual items are never stored or shuffled. Running totals of
line breaks and items then locate each chunk in its file, and the chunks are regrouped into short lines of the same
format, which the standard parsers accept.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    rtrim,
    substring_index,
    when,
)

from termloom.functions.numbers import integer_divide
from termloom.operators.joins import attach, broadcast_if_small
from termloom.operators.layouts import DOC_SEPARATOR, FIELD_SEPARATOR, POSTING_SEPARATOR
from termloom.settings import SEGMENT_POSTINGS
from termloom.sources.text_files import read_records
from termloom.workspace import materialize

_LINE_KEY = ("path", "line_no")
_LINE_BREAK = r"\r\n|[\r\n]"
_CHUNKS_PER_SEGMENT = 10

# For each separator, the pattern the preceding text matches when it delimits two items and is not part of a name.
_ITEM_END_PATTERNS = {DOC_SEPARATOR: r"[^\t\r\n]\z", POSTING_SEPARATOR: r" #[0-9]+\z"}


def read_split_lines(
    spark: SparkSession, path: str, separator: str, with_ids: bool
) -> DataFrame:
    """Read an index as ``path, line_no, segment, line``, splitting each line into segments of bounded item count.

    Every segment repeats the word and its ID, if any, and ``segment`` is zero-based. Empty lines are skipped. The
    largest intermediate row is a sequence of consecutive lines that contain no separator.
    """
    pieces = materialize(_pieces(read_records(spark, path, separator), separator))
    last_item = btrim(substring_index(rtrim("text"), " ", -1), lit(separator))
    word = when(col("opens"), substring_index("text", FIELD_SEPARATOR, 1))
    piece_bounds = pieces.select(
        *_LINE_KEY, "piece", word.alias("word"), last_item.alias("last_item")
    )
    line_bounds = piece_bounds.groupBy(*_LINE_KEY).agg(
        F.min("piece").alias("first"),
        F.max("piece").alias("last"),
        F.max("word").alias("word"),
        max_by("last_item", "piece").alias("last_item"),
    )
    pieces = attach(
        pieces,
        materialize(line_bounds.filter(col("first") < col("last"))),
        _LINE_KEY,
        "left",
    )
    if with_ids:
        is_number = col("text").rlike(rf"\A[{separator}]*[0-9]+[{separator}]*\z")
        is_id_only = col("piece").eqNullSafe(col("last")) & is_number
        word_id = when(col("piece") < col("last"), col("last_item"))
        pieces = pieces.filter(~is_id_only).withColumn(
            "text", concat_ws(separator, "text", word_id)
        )
    line = concat_ws(FIELD_SEPARATOR, when(~col("opens"), col("word")), "text")
    segment = col("piece") - coalesce("first", "piece")
    return pieces.select(*_LINE_KEY, segment.alias("segment"), line.alias("line"))


def _pieces(records: DataFrame, separator: str) -> DataFrame:
    """Return the ``text`` of each line within each bounded ``piece`` of its file. ``opens`` flags a line's start."""
    segment_size = SEGMENT_POSTINGS.get(records.sparkSession)
    chunk_size = math.ceil(segment_size / _CHUNKS_PER_SEGMENT)
    chunk_cols = {
        "serial": monotonically_increasing_id(),
        "n_breaks": regexp_count("text", lit(_LINE_BREAK)),
    }
    chunks = materialize(
        _chunk_records(records, separator, chunk_size).withColumns(chunk_cols)
    )

    running_window = (
        Window.partitionBy("path")
        .orderBy("split", "serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        name: F.sum(name).over(running_window) - col(name)
        for name in ("n_items", "n_breaks")
    }
    positions = chunks.select(
        "serial",
        # Leave headroom so that the last chunk starting in a piece fits within the segment size.
        integer_divide(offsets["n_items"], segment_size - chunk_size + 1).alias(
            "piece"
        ),
        (offsets["n_breaks"] + 1).alias("first_line"),
    )
    positioned_chunks = chunks.join(
        broadcast_if_small(materialize(positions)), "serial"
    )
    piece_chunks = positioned_chunks.select(
        "path", "piece", "first_line", "split", "serial", "text"
    )

    # Process one piece at a time; collect_list would keep over a hundred of them on the heap per task.
    def concat_chunks(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by([("split", "ascending"), ("serial", "ascending")])
        texts = piece["text"].combine_chunks()
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts),
            pa.scalar(separator, texts.type),
        )
        return piece.drop_columns("text").slice(0, 1).append_column("text", text)

    concatenated = piece_chunks.groupBy("path", "piece").applyInArrow(
        concat_chunks, piece_chunks.schema
    )
    exploded_lines = posexplode(F.split("text", _LINE_BREAK)).alias("index", "text")
    pieces = concatenated.select("path", "piece", "first_line", exploded_lines).select(
        "path",
        (col("first_line") + col("index")).alias("line_no"),
        "piece",
        "text",
        ((col("index") > 0) | (col("piece") == 0)).alias("opens"),
    )
    return pieces.filter(
        when(col("opens"), col("text") != "").otherwise(
            col("text").rlike(f"[^{separator}]")
        )
    )


def _chunk_records(records: DataFrame, separator: str, max_items: int) -> DataFrame:
    """Concatenate records into ``path, split, n_items, text`` chunks that end on an item boundary or contain none."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("path", "split")
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
            ):
                split = batch.slice(start, end - start)
                item_ends = np.flatnonzero(split["ends_item"]) + 1
                texts = split["record"]
                offsets = np.unique(
                    [
                        0,
                        *item_ends[max_items - 1 :: max_items],
                        *item_ends[-1:],
                        len(split),
                    ]
                ).astype(np.int32)
                text = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, texts),
                    pa.scalar(separator, texts.type),
                )
                key_cols = {
                    name: split[name].take(offsets[:-1]) for name in ("path", "split")
                }
                yield pa.record_batch(
                    {
                        **key_cols,
                        "n_items": np.diff(item_ends.searchsorted(offsets, "right")),
                        "text": text,
                    }
                )

    flagged_records = records.withColumn(
        "ends_item", col("record").rlike(_ITEM_END_PATTERNS[separator])
    )
    return flagged_records.mapInArrow(
        chunk_batches, "path string, split long, n_items long, text string"
    )
