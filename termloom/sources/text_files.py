"""Read and write plain text files: the corpus and line-based saved results."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from termloom.functions.paths import base_name, dirname, parent_dir_name, percent_decode
from termloom.operators.joins import broadcast_if_small
from termloom.operators.layouts import FIELD_SEPARATOR
from termloom.settings import SPLIT_BYTES
from termloom.sources import files
from termloom.sources.balance import scan_with_split_size
from termloom.workspace import materialize

# Excludes hidden files, whose names start with "_" or ".".
_VISIBLE_FILES_GLOB = "[!_.]*"


def read_corpus(
    spark: SparkSession,
    *paths: str,
    recursive: bool = False,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Read the given files and folders into one ``folder, doc, text`` row per line.

    Documents are identified by base name, so files with the same name in different folders form one document. A file
    is read once for each path that refers to it or its folder. Lines may end in LF, CRLF or CR. A leading byte-order
    mark is dropped. Hidden and empty files produce no rows, and a missing path raises ``FileNotFoundError``.
    Subfolders are read only if ``recursive`` is set. ``exclude`` lists paths to skip even if they are under an input
    path, such as word lists.
    """
    return CorpusFiles(spark, paths, recursive, exclude).lines()


class CorpusFiles:
    """The input files of :func:`read_corpus`. Filters are applied to the file listing rather than to every line."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        recursive: bool = False,
        exclude: Sequence[str] = (),
    ):
        _require_inputs(spark, paths)
        excluded_paths = [files.qualify_path(spark, path) for path in exclude]
        self._scans = [
            (_scan_matching_files(spark, roots, recursive, excluded_paths), n_reads)
            for roots, n_reads in _group_disjoint_paths(
                [files.qualify_path(spark, path) for path in paths]
            )
        ]

    def lines(self) -> DataFrame:
        """Return ``folder, doc, text`` for each line, repeated once per read of its file."""
        folder = percent_decode(parent_dir_name("_metadata.file_path"))
        doc = percent_decode(col("_metadata.file_name"))

        def select_lines(scan: DataFrame, n_reads: int) -> DataFrame:
            lines_df = scan.select(
                folder.alias("folder"), doc.alias("doc"), col("value").alias("text")
            )
            return (
                lines_df
                if n_reads == 1
                else lines_df.select(inline(array_repeat(struct("*"), n_reads)))
            )

        return reduce(
            DataFrame.union, (select_lines(*scan_entry) for scan_entry in self._scans)
        )

    def placed_lines(self) -> DataFrame:
        """Return ``folder, doc, byte_offset, text`` for operators that depend on line order within a file.

        ``folder`` is a full path, and ``byte_offset`` holds the line number instead of a real offset. Repeated reads
        of a file produce identical rows, which those operators deduplicate.
        """
        lines = reduce(
            DataFrame.union, (_add_line_numbers(scan) for scan, _ in self._scans)
        )
        positioned_lines = lines.select(
            dirname("path"), base_name("path"), "line_no", "line"
        )
        return positioned_lines.toDF("folder", "doc", "byte_offset", "text")

    def listing(self) -> DataFrame:
        """Return ``path, doc, n_reads`` for each file, keyed by full path and including empty files."""
        reads = reduce(
            DataFrame.union,
            (
                _list_scan_files(scan).withColumn("n_reads", lit(n))
                for scan, n in self._scans
            ),
        )
        return reads.groupBy("path", base_name("path").alias("doc")).agg(
            F.sum("n_reads").alias("n_reads")
        )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the given files and folders into one ``path, line`` row per line."""
    _require_inputs(spark, paths)
    return _scan_text(spark, paths).select(
        _file_path_column(), col("value").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, *paths: str, terminator: str | None = None
) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` within each file.

    Large files are still read in parallel: each task numbers its own split, and the line counts of
    the preceding splits are added afterwards. ``terminator`` overrides the default line separators.
    """
    _require_inputs(spark, paths)
    return _add_line_numbers(_scan_text(spark, paths, terminator))


def read_records(spark: SparkSession, path: str, terminator: str) -> DataFrame:
    """Read ``terminator``-delimited records as ``path, split, record``, where ``split`` is the split's file offset.

    Each task emits the records of a split contiguously and in file order.
    """
    _require_inputs(spark, [path])
    split = col("_metadata.file_block_start").alias("split")
    return _scan_text(spark, [path], terminator).select(
        _file_path_column(), split, col("value").alias("record")
    )


def write_lines(df: DataFrame, path: str, folder_by: Sequence[str] = ()) -> None:
    """Write each row as a line of tab-separated fields, without quoting, to a new folder.

    Reading the files in name order preserves the row order of ``df``. The ``folder_by`` columns
    partition the output into subfolders and are not written as fields.
    """
    files.require_not_exists(df.sparkSession, path)
    line = concat_ws(FIELD_SEPARATOR, *df.drop(*folder_by).columns)
    df.select(*folder_by, line.alias("value")).write.partitionBy(*folder_by).text(path)


def _require_inputs(spark: SparkSession, paths: Sequence[str]) -> None:
    if not paths:
        raise ValueError("At least one input path is needed")
    for path in paths:
        files.require_exists(spark, path)


def _group_disjoint_paths(paths: Sequence[str]) -> list[tuple[list[str], int]]:
    """Group paths by occurrence count, keeping nested paths apart because a scan reads each file only once."""
    path_counts = Counter(paths)
    groups = defaultdict(list)
    for path, n_reads in sorted(path_counts.items()):
        n_ancestors = sum(
            path[:end] in path_counts
            for end, character in enumerate(path)
            if character == "/"
        )
        groups[n_ancestors, n_reads].append(path)
    return [(group, n_reads) for (_, n_reads), group in groups.items()]


def _scan_text(
    spark: SparkSession, paths: Sequence[str], terminator: str | None = None
) -> DataFrame:
    escaped_paths = list(map(files.literal, paths))
    # Without recursive lookup, a key=value subfolder triggers partition discovery and Spark skips its sibling files.
    return spark.read.text(
        escaped_paths,
        lineSep=terminator,
        recursiveFileLookup=True,
        pathGlobFilter=_VISIBLE_FILES_GLOB,
    )


def _scan_corpus(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan with a split size that packs many small files into each task but keeps its aggregation in memory."""
    return scan_with_split_size(
        spark,
        lambda session: _scan_text(session, paths).select("value", "_metadata"),
        SPLIT_BYTES.get(spark),
    )


def _scan_matching_files(
    spark: SparkSession, roots: list[str], recursive: bool, excluded_paths: list[str]
) -> DataFrame:
    """Scan the roots directly, or scan an explicit list of matching files if any must be filtered out."""
    scan = _scan_corpus(spark, roots)
    path = col("path")
    is_in_root = dirname(path).isin([root.rstrip("/") for root in roots])
    is_included = lit(recursive) | is_in_root | path.isin(roots)
    for excluded_path in excluded_paths:
        is_included &= (path != excluded_path) & ~path.startswith(f"{excluded_path}/")
    listing = _list_scan_files(scan)
    if listing.filter(~is_included).isEmpty():
        return scan
    return _scan_corpus(
        spark, [row.path for row in listing.filter(is_included).collect()]
    )


def _add_line_numbers(scan: DataFrame) -> DataFrame:
    lines = materialize(
        scan.select(
            _file_path_column(),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("path", "split").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("last")
    split_offsets = materialize(
        split_stats.select("path", "split", line_offset.alias("shift"))
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(split_offsets), ["path", "split"]
    )
    return lines_with_offsets.select(
        "path", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def _list_scan_files(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan, reusing Spark's cached file listing."""
    spark = scan.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    file_uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(file_uris.toDF(), spark).select(
        percent_decode(regexp_replace("value", ":///", ":/")).alias("path")
    )


def _file_path_column() -> Column:
    return percent_decode(col("_metadata.file_path")).alias("path")
