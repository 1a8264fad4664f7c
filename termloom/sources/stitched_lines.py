"""Write lines of any length with Spark's built-in text writer, for file systems accessible only through Hadoop.

That writer ends every row with the same terminator, so each multi-segment line gets its own file, written with the
item separator as the terminator. Tasks omit the line's last item, which is appended with the newline at commit time.
The single-segment lines between two such files are written normally.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lag,
    lead,
    left,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    substring_index,
    when,
)

from termloom.operators.joins import broadcast_if_small
from termloom.operators.layouts import FIELD_SEPARATOR
from termloom.sources import files
from termloom.workspace import materialize, checkpoint_reliably

_COMMIT_THREADS = 16
_COPY_BUFFER_BYTES = 1024 * 1024


def write_stitched_lines(segments: DataFrame, folder: str, separator: str) -> None:
    """Write ``word, segment, postings`` as part files in the staging ``folder``, one line per word.

    The input must be sorted, with all segments of a line in the same partition.
    """
    spark = segments.sparkSession
    rows = _build_file_rows(segments, separator)
    with files.folder_beside(spark, folder) as temp_dir:
        for is_long, terminator in ((False, "\n"), (True, separator)):
            rows_to_write = (
                rows.filter(col("is_long") == is_long)
                .dropna(subset="value")
                .repartition("file")
            )
            writer = (
                rows_to_write.sortWithinPartitions("file", "serial")
                .select("file", "value")
                .write.partitionBy("file")
            )
            writer.option("maxRecordsPerFile", 0).text(
                f"{temp_dir}/{is_long}", "none", terminator
            )

        def commit_file(part_number: int, file: Row) -> None:
            partition_dir = f"{temp_dir}/{file.is_long}/file={file.file}"
            part_path = f"{folder}/part-{part_number:08d}.txt"
            (file_name,) = files.list_names(spark, partition_dir, "part-*")
            if file.is_long:
                _finalize_part_file(
                    spark,
                    f"{partition_dir}/{file_name}",
                    part_path,
                    f"{file.last_item}\n".encode(),
                )
            else:
                files.rename(spark, f"{partition_dir}/{file_name}", part_path)

        manifest = (
            rows.groupBy("file", "is_long")
            .agg(F.max("last_item").alias("last_item"))
            .orderBy("file")
            .collect()
        )
        files.make_folder(spark, folder)
        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            list(pool.map(commit_file, range(len(manifest)), manifest))


def _build_file_rows(segments: DataFrame, separator: str) -> DataFrame:
    """Return each segment's ``file``, ``serial`` sort key, ``value`` to write and any ``last_item`` to append later."""
    text = concat_ws(
        FIELD_SEPARATOR, when(col("segment") == 0, col("word")), "postings"
    )
    position_cols = {
        "slice": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    positioned = checkpoint_reliably(
        segments.withColumns(position_cols).select(
            *position_cols, "segment", text.alias("text")
        )
    )
    file_assignments = broadcast_if_small(
        materialize(_assign_segments_to_files(positioned.drop("text")))
    )
    ends_long_line = col("ends_long")
    last_item = substring_index("text", separator, -1)
    return positioned.join(file_assignments, "serial").select(
        "file",
        "serial",
        "is_long",
        when(ends_long_line, _text_before_last_item(last_item, separator))
        .otherwise(col("text"))
        .alias("value"),
        when(ends_long_line, last_item).alias("last_item"),
    )


def _assign_segments_to_files(positions: DataFrame) -> DataFrame:
    """Assign each segment to an output file, returning ``serial, file, is_long, ends_long``.

    The input must not include the text column, because a window buffers thousands of rows on the heap.
    """
    window = Window.partitionBy("slice").orderBy("serial")
    is_line_start = col("segment") == 0
    adjacent_segments = {
        "next": lead("segment", default=0),
        "previous": lag("segment", default=1),
    }
    positions = positions.withColumns(
        {name: segment.over(window) for name, segment in adjacent_segments.items()}
    )
    has_next_segment = col("next") > 0
    is_file_start = is_line_start & (has_next_segment | (col("previous") > 0))
    return positions.select(
        "serial",
        F.max(when(is_file_start, col("serial"))).over(window).alias("file"),
        (~is_line_start | has_next_segment).alias("is_long"),
        (~is_line_start & ~has_next_segment).alias("ends_long"),
    )


def _text_before_last_item(last_item: Column, separator: str) -> Column:
    """Return ``text`` without its last item and the preceding separator, or null if it has only one item."""
    prefix_length = length("text") - length(last_item) - len(separator)
    return when(prefix_length >= 0, left("text", prefix_length))


def _finalize_part_file(
    spark: SparkSession, temp_path: str, part_path: str, suffix: bytes
) -> None:
    """Create ``part_path`` from ``temp_path`` plus ``suffix``, using a buffered copy if append is unsupported."""
    (fs, source), target = (
        files.locate(spark, temp_path),
        files.locate(spark, part_path)[1],
    )
    if fs.hasPathCapability(source, "fs.capability.paths.append"):
        with closing(fs.append(source)) as output_stream:
            output_stream.write(suffix)
        files.rename(spark, temp_path, part_path)
        return
    with closing(fs.open(source)) as input_stream, closing(
        fs.create(target, False)
    ) as output_stream:
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            input_stream, output_stream, _COPY_BUFFER_BYTES
        )
        output_stream.write(suffix)
