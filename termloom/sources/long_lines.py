"""Sink for text indexes whose lines may be too long to fit in a single row.

Spark's text writer ends a line after every row, so tasks stream line segments through Arrow's file systems instead.
Where Arrow can't write, :mod:`termloom.sources.stitched_lines` is the fallback and produces the same lines. The choice
depends only on the destination, never on data size, so a destination that works for a sample works for the full corpus.

Each task attempt writes its own file. Once the job succeeds, the files of the attempts that Spark accepted are renamed
to part files and the directory is published. Output from lost or discarded speculative attempts is never committed.
"""

import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from termloom.operators.layouts import FIELD_SEPARATOR
from termloom.operators.segments import is_segmented
from termloom.sources import files
from termloom.sources.arrow_files import resolve_arrow_path
from termloom.sources.publishing import publishing
from termloom.sources.stitched_lines import write_stitched_lines

log = logging.getLogger(__name__)

_RENAMING_THREADS = 16


class UnreachableDestinationError(OSError):
    """Raised when files cannot be created at a destination."""


def require_writable(spark: SparkSession, path: str) -> None:
    """Raise :class:`UnreachableDestinationError` unless ``path`` is writable. Call this before indexing."""
    with files.folder_beside(spark, path) as staging_dir:
        try:
            files.touch(spark, f"{staging_dir}/probe")
        except Py4JJavaError as error:
            raise UnreachableDestinationError(
                f"Nothing can be written at {path}"
            ) from error


def write_segmented_lines(
    segments: DataFrame, path: str, separator: str, presorted: bool = False
) -> None:
    """Publish ``word, postings`` to the new directory ``path`` as part files with one line per word, sorted by word.

    If there is a ``segment`` column, each word's segments are concatenated in order, delimited by ``separator``.
    ``presorted`` input keeps its partitioning and is shuffled only if the partitions' word ranges overlap.
    """
    spark = segments.sparkSession
    if "segment" not in segments.columns:
        segments = segments.withColumn("segment", lit(0))
    with publishing(spark, path) as staged, files.folder_beside(
        spark, staged.folder
    ) as attempts_dir:
        if (arrow_location := _prepare_arrow_folder(spark, attempts_dir)) is None:
            write_stitched_lines(
                _in_order(segments, presorted), staged.folder, separator
            )
            return
        attempts = _write_attempts(
            _format_line_segments(segments, separator, presorted), *arrow_location
        ).collect()
        if presorted and any(
            prev.last_word >= curr.first_word for prev, curr in pairwise(attempts)
        ):
            attempts = _write_attempts(
                _format_line_segments(segments, separator, presorted=False),
                *arrow_location,
            ).collect()

        def commit_attempt(attempt: Row) -> None:
            files.rename(
                spark,
                f"{attempts_dir}/{attempt.name}",
                staged / f"part-{attempt.partition:08d}.txt",
            )

        files.make_folder(spark, staged.folder)
        with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
            list(pool.map(commit_attempt, attempts))


def _in_order(segments: DataFrame, presorted: bool) -> DataFrame:
    """Return the rows sorted by word and ``segment``, with all segments of a line in the same partition."""
    can_skip_shuffle = presorted and not is_segmented(segments)
    return (
        segments
        if can_skip_shuffle
        else segments.repartitionByRange("word").sortWithinPartitions("word", "segment")
    )


def _format_line_segments(
    segments: DataFrame, separator: str, presorted: bool
) -> DataFrame:
    """Return the ``word`` and output ``text`` of each segment, in order. Each line is prefixed with a newline."""
    prefix = when(
        col("segment") == 0, concat(lit("\n"), "word", lit(FIELD_SEPARATOR))
    ).otherwise(separator)
    # Spark optimizes away a sort that precedes a join, so even presorted input may be unsorted within a partition.
    sorted_segments = (
        segments.sortWithinPartitions("word", "segment")
        if presorted
        else _in_order(segments, presorted)
    )
    word = coalesce("word", lit("")).cast("binary")
    return sorted_segments.select(
        word.alias("word"), concat(prefix, "postings").alias("text")
    )


def _write_attempts(parts: DataFrame, system: fs.FileSystem, folder: str) -> DataFrame:
    """Write each non-empty partition to a new file in ``folder``; return its ID, file ``name`` and word range."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundary_words = []

        def serialize_batch(batch: pa.RecordBatch) -> pa.Buffer:
            boundary_words.extend(batch["word"][i].as_py() for i in (0, -1))
            text_list = pa.ListArray.from_arrays([0, len(batch)], batch["text"])
            return pc.binary_join(text_list, pa.scalar("", text_list.type.value_type))[
                0
            ].as_buffer()

        buffers = map(serialize_batch, batches)
        if (first_buffer := next(buffers, None)) is None:
            return
        file_name = uuid.uuid4().hex
        with system.open_output_stream(f"{folder}/{file_name}") as stream:
            stream.write(first_buffer[len(b"\n") :])
            for buffer in buffers:
                stream.write(buffer)
            stream.write(b"\n")
        word_range = {
            "first_word": [boundary_words[0]],
            "last_word": [boundary_words[-1]],
        }
        yield pa.record_batch(
            {
                "partition": [TaskContext.get().partitionId()],
                "name": [file_name],
                **word_range,
            }
        )

    return parts.mapInArrow(
        write_partition,
        "partition long, name string, first_word binary, last_word binary",
    )


def _prepare_arrow_folder(
    spark: SparkSession, folder: str
) -> tuple[fs.FileSystem, str] | None:
    """Create ``folder`` and return its Arrow file system and path, or ``None`` unless Hadoop sees Arrow's writes."""
    files.make_folder(spark, folder)
    try:
        arrow_fs, arrow_path = resolve_arrow_path(spark, files.unmounted(spark, folder))
        arrow_fs.open_output_stream(f"{arrow_path}/probe").close()
        files.require_exists(spark, f"{folder}/probe")
    except (OSError, pa.ArrowException) as error:
        log.info("Writing through Hadoop, as Arrow can't reach %s: %s", folder, error)
        return None
    return arrow_fs, arrow_path
