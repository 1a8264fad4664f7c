"""Read and write counts, word lists, indexes and document sizes."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    substring_index,
    when,
)

from termloom.operators import layouts
from termloom.operators.counts import rank_order, sort_by_word
from termloom.sources import files
from termloom.sources.long_lines import write_segmented_lines
from termloom.sources.parquet import read_parquet, write_parquet
from termloom.sources.publishing import publishing
from termloom.sources.snapshots import (
    find_latest_snapshot,
    new_snapshot,
    resolve_snapshot_path,
)
from termloom.sources.split_lines import read_split_lines
from termloom.sources.text_files import read_lines, write_lines

log = logging.getLogger(__name__)

FORMATS = ("parquet", "text")

# Any number with this many digits fits in a 64-bit integer.
_MAX_LONG_DIGITS = 18


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new directory, and return the table read back."""
    spark = df.sparkSession
    files.require_not_exists(spark, path)
    write_parquet(df, path)
    return read_parquet(spark, df.schema, files.literal(path))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table as a new snapshot of ``path``, and return the table read back."""
    with new_snapshot(df.sparkSession, path) as snapshot_dir:
        return write_table(df, snapshot_dir)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, using its latest snapshot if it is versioned."""
    return read_parquet(spark, None, files.literal(resolve_snapshot_path(spark, path)))


def get_or_build_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    fingerprint: str = "",
) -> DataFrame:
    """Return the table at ``path``, building and saving it first unless its latest snapshot matches ``fingerprint``.

    ``fingerprint`` identifies the table's inputs, for example as returned by ``Tables.fingerprint``.
    """
    marker = f"_INPUTS{fingerprint}"
    latest_snapshot = find_latest_snapshot(spark, path)
    if latest_snapshot and files.exists(spark, f"{latest_snapshot}/{marker}"):
        return read_table(spark, latest_snapshot)
    with new_snapshot(spark, path) as snapshot_dir:
        df = write_table(build(), snapshot_dir)
        files.touch(spark, f"{snapshot_dir}/{marker}")
    return df


def write_counts(counts: DataFrame, path: str, ranked: bool = False) -> None:
    """Publish ``word<TAB>count`` lines to a new directory, sorted by word, or by rank if ``ranked``."""
    sorted_counts = counts.orderBy(*rank_order()) if ranked else sort_by_word(counts)
    with publishing(counts.sparkSession, path) as staged:
        write_lines(sorted_counts.select("word", "freq"), staged.folder)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines. A malformed line fails the job that reads it."""
    parsed = layouts.parse_counts(
        read_lines(spark, resolve_snapshot_path(spark, path)), _MAX_LONG_DIGITS
    )
    return _fail_on_parse_errors(parsed).select("word", "freq")


def write_word_list(counts: DataFrame, path: str) -> None:
    """Overwrite the word list at ``path``, one word per line, most frequent first.

    The output is a single file, even when empty. It is staged next to ``path`` and then renamed, so readers see
    either the old or the new list. If ``path`` is a directory, the list is written as a new snapshot instead.
    """
    spark = counts.sparkSession
    words = (
        counts.select("word", "freq")
        .repartition(1)
        .sortWithinPartitions(*rank_order())
        .select("word")
    )
    if files.is_folder(spark, path):
        with new_snapshot(spark, path) as folder:
            write_lines(words, folder)
        return
    with files.folder_beside(spark, path) as folder:
        write_lines(words, folder)
        (part_file,) = files.list_names(spark, folder, "part-*")
        files.replace_file(spark, f"{folder}/{part_file}", path)


def read_word_list(
    spark: SparkSession, path: str, missing_ok: bool = False
) -> DataFrame:
    """Read a manually maintained or previously saved word list with one literal word per line.

    A missing list raises ``FileNotFoundError``. With ``missing_ok``, it logs a warning and is treated as empty.
    """
    try:
        resolved_path = resolve_snapshot_path(spark, path)
    except FileNotFoundError:
        if not missing_ok:
            raise
        log.warning("There is no word list at %s; carrying on without it", path)
        return spark.range(0).select(lit("").alias("word"))
    return read_lines(spark, resolved_path).select(col("line").alias("word"))


def write_index(
    index: DataFrame,
    path: str,
    fmt: str = "parquet",
    presorted: bool = False,
    allow_spaces: bool = False,
) -> None:
    """Atomically publish a document index to a new directory, sorted by word. ``presorted`` avoids a sort.

    The text format has one line per word, regardless of length. Document names are space-delimited, so a name
    containing whitespace fails the job. ``allow_spaces`` relaxes this to reject only tabs and line breaks.
    """
    if not _is_text_format(fmt):
        _write_index_table(index, path, presorted)
        return
    has_unsafe_name = array_join("docs", "").rlike(
        r"[\t\r\n]" if allow_spaces else layouts.INDEX_UNSAFE_NAME_PATTERN
    )
    error_message = concat(
        lit("The text layout can't hold a name with white space, under the word "),
        "word",
    )
    validated = index.withColumn(
        "docs", when(has_unsafe_name, raise_error(error_message)).otherwise(col("docs"))
    )
    write_segmented_lines(
        layouts.format_index(validated), path, layouts.DOC_SEPARATOR, presorted
    )


def write_frequency_index(
    index: DataFrame, path: str, fmt: str = "parquet", presorted: bool = False
) -> None:
    """Atomically publish a frequency index to a new directory, sorted by word. ``presorted`` avoids a sort.

    The text format has one line per word, regardless of length. Document names are not escaped, so only Parquet
    can be read back if any name matches ``layouts.FREQUENCY_INDEX_UNSAFE_NAME_PATTERN``, such as ``vol 2, draft``.
    """
    if _is_text_format(fmt):
        write_segmented_lines(
            layouts.format_frequency_index(index),
            path,
            layouts.POSTING_SEPARATOR,
            presorted,
        )
    else:
        _write_index_table(index, path, presorted)


def read_index(
    spark: SparkSession,
    path: str,
    with_tf: bool,
    with_ids: bool,
    in_segments: bool = False,
) -> DataFrame:
    """Read a text-format index, one row per line. A malformed line fails the job that reads it.

    ``in_segments`` supports lines of any length at the cost of two shuffles: a long line is split across tasks and
    becomes several rows of bounded length, numbered by ``segment``. The result is then sorted by word.
    """
    resolved_path = resolve_snapshot_path(spark, path)
    separator = layouts.POSTING_SEPARATOR if with_tf else layouts.DOC_SEPARATOR
    if in_segments:
        # A global sort evaluates its input twice, so sort before the much more expensive parsing step.
        word = substring_index("line", layouts.FIELD_SEPARATOR, 1)
        lines = read_split_lines(spark, resolved_path, separator, with_ids).orderBy(
            word, "segment"
        )
    else:
        lines = read_lines(spark, resolved_path)
    lines = lines.withColumn("numbered", lit(with_ids))
    if with_tf:
        parsed = layouts.parse_frequency_index(
            lines, _MAX_LONG_DIGITS, commas_in_names=True
        )
        postings_col = "postings"
    else:
        parsed = layouts.parse_index(lines, _MAX_LONG_DIGITS)
        postings_col = "docs"
    index = _fail_on_parse_errors(parsed).select(
        "word_id", "word", *(["segment"] if in_segments else []), postings_col
    )
    return index if with_ids else index.drop("word_id")


def write_doc_sizes(sizes: DataFrame, path: str) -> DataFrame:
    """Replace the document sizes table at ``path``, and return the table read back."""
    return replace_table(sizes.select("doc", "n_fragments"), path)


def _is_text_format(fmt: str) -> bool:
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}, not {fmt!r}")
    return fmt == "text"


def _write_index_table(index: DataFrame, path: str, presorted: bool) -> None:
    with publishing(index.sparkSession, path) as staged:
        (index if presorted else sort_by_word(index)).write.parquet(staged.folder)


def _fail_on_parse_errors(parsed: DataFrame) -> DataFrame:
    error_message = format_string(
        "Malformed line (%s) in %s: %s", "problem", "path", "line"
    )
    return parsed.filter(assert_true(col("problem").isNull(), error_message).isNull())
