"""Jobs that build and write an index. Each publishes its output directory atomically."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.operators.counts import STOP_WORD_THRESHOLD, frequent_words
from termloom.operators.index import (
    build_inverted_index,
    build_postings,
    frequency_index,
    inverted_index,
    split_stop_words,
    word_stats,
)
from termloom.operators.index_forms import N_SHARDS, assign_shards, shard_manifest
from termloom.operators.layouts import (
    FREQUENCY_INDEX_UNSAFE_NAME_PATTERN,
    INDEX_UNSAFE_NAME_PATTERN,
)
from termloom.operators.word_lists import remove_stopwords
from termloom.plans.text_input import TOTALS, TextScanResult, TextInput, TextOptions
from termloom.sources import files
from termloom.sources.long_lines import require_writable
from termloom.sources.publishing import StagedOutput, publishing
from termloom.sources.results import (
    read_table,
    read_word_list,
    write_doc_sizes,
    write_frequency_index,
    write_index,
    write_table,
    write_word_list,
)
from termloom.workspace import cached, materialize, temporary_tables

log = logging.getLogger(__name__)

# Output subdirectories.
INDEX = "index"
INDEX_TEXT = "index_text"
UNNUMBERED = "unnumbered"
UNNUMBERED_TEXT = "unnumbered_text"
UNSAFE_NAMES = "unsafe_names"
REJECTED_DOCS = "rejected_docs"
SHARDS = "shards"
MANIFEST = "manifest"


def run_inverted_index(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    stop_list: str,
    sizes: str,
    options: TextOptions = TextOptions(),
    allow_missing_stop_list: bool = False,
    report_totals: bool = False,
    text: bool = False,
) -> None:
    """Build an inverted index of text files, mapping each word to the documents that contain it.

    Creates the directory ``output`` with ``unnumbered`` and the numbered ``index``, both sorted by word. They
    are Parquet tables, so document names with spaces are preserved. With ``text``, also writes them as
    ``unnumbered_text`` and ``index_text``, and lists the names that text readers would split in ``unsafe_names``.
    Overwrites the table at ``sizes``.
    """
    files.require_not_file(spark, sizes)
    source = TextInput(spark, inputs, options, stop_list, [output, sizes])
    stopwords = read_word_list(spark, stop_list, allow_missing_stop_list)
    if text:
        require_writable(spark, output)
    with temporary_tables(spark), publishing(spark, output) as staging:
        scan_result = source.tally_postings(stopwords, with_sizes=True)
        with cached(
            inverted_index(scan_result.words, stored=True, numbered=True)
        ) as index:
            write_index(index.drop("word_id"), staging / UNNUMBERED, presorted=True)
            write_index(index, staging / INDEX, presorted=True)
            if text:
                _write_index_texts(index, scan_result.words, staging)
        if report_totals:
            _report_totals(source, "inverted_index", scan_result, staging)
        write_doc_sizes(scan_result.lines, staging.place_of(sizes))


def run_frequency_index(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    stop_list: str,
    options: TextOptions = TextOptions(),
    allow_missing_stop_list: bool = False,
    report_totals: bool = False,
) -> None:
    """Build a frequency index of text files, with each word's term frequency per document.

    Creates the directory ``output`` with ``unnumbered`` and ``index_text`` in text format and the Parquet
    table ``index``, all sorted by word. The table ``unsafe_names`` lists any documents whose names can only
    be read back from the Parquet table.
    """
    source = TextInput(spark, inputs, options, stop_list, [output])
    stopwords = read_word_list(spark, stop_list, allow_missing_stop_list)
    require_writable(spark, output)
    with temporary_tables(spark), publishing(spark, output) as staging:
        scan_result = source.tally_postings(stopwords)
        with cached(
            frequency_index(scan_result.words, stored=True, numbered=True)
        ) as index:
            write_numbered_frequency_index(index, scan_result.words, staging)
            write_frequency_index(
                index.drop("word_id"), staging / UNNUMBERED, "text", presorted=True
            )
        if report_totals:
            _report_totals(source, "frequency_index", scan_result, staging)


def run_publish_text(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    stop_list: str,
    options: TextOptions = TextOptions(),
    threshold: int = STOP_WORD_THRESHOLD,
    report_totals: bool = False,
) -> None:
    """Publish the stop words and the inverted index of text files as plain text for downstream tools.

    Overwrites the file ``stop_list`` and builds the index with the list read back from it. Creates the directory
    ``output`` with ``unnumbered_text``, ``index_text`` and the table ``unsafe_names``, which lists the documents
    whose names would be split by readers of the text format.
    """
    source = TextInput(spark, inputs, options, stop_list, [output])
    require_writable(spark, output)
    with temporary_tables(spark), publishing(spark, output) as staging:
        (postings, line_stats), stop_list = source.tally_postings(), staging.place_of(
            stop_list
        )
        write_word_list(frequent_words(word_stats(postings), threshold), stop_list)
        postings = remove_stopwords(
            postings, materialize(read_word_list(spark, stop_list))
        )
        with cached(inverted_index(postings, stored=True, numbered=True)) as index:
            _write_index_texts(index, postings, staging)
            if report_totals:
                source.report_totals(
                    "publish_text",
                    line_stats,
                    word_stats(postings),
                    index,
                    staging / TOTALS,
                )


def write_numbered_frequency_index(
    index: DataFrame, postings: DataFrame, staging: StagedOutput
) -> None:
    """Write the sorted frequency index of ``postings`` as ``index`` and ``index_text``, with its ``unsafe_names``."""
    write_frequency_index(index, staging / INDEX, presorted=True)
    write_frequency_index(index, staging / INDEX_TEXT, "text", presorted=True)
    write_unsafe_names(
        postings, FREQUENCY_INDEX_UNSAFE_NAME_PATTERN, staging / UNSAFE_NAMES
    )


def write_unsafe_names(postings: DataFrame, pattern: str, path: str) -> None:
    """Write the document names that match ``pattern``, and log a warning if there are any."""
    n_unsafe = write_table(
        postings.select("doc").distinct().filter(col("doc").rlike(pattern)), path
    ).count()
    if n_unsafe:
        log.warning(
            "%d document names can't be read back from the text layout; they are listed in %s",
            n_unsafe,
            path,
        )


def _write_index_texts(
    index: DataFrame, postings: DataFrame, staging: StagedOutput
) -> None:
    for name, df in ((UNNUMBERED_TEXT, index.drop("word_id")), (INDEX_TEXT, index)):
        write_index(df, staging / name, "text", presorted=True, allow_spaces=True)
    write_unsafe_names(postings, INDEX_UNSAFE_NAME_PATTERN, staging / UNSAFE_NAMES)


def _report_totals(
    source: TextInput, job_name: str, scan_result: TextScanResult, staging: StagedOutput
) -> None:
    written_index = read_table(staging.spark, staging / INDEX)
    source.report_totals(
        job_name,
        scan_result.lines,
        word_stats(scan_result.words),
        written_index,
        staging / TOTALS,
    )


def index_corpus(
    corpus: DataFrame, output: str, stop_list: str, threshold: int = STOP_WORD_THRESHOLD
) -> None:
    """Compute the stop words of a corpus table and write its frequency ``index``, tokenizing only once."""
    with temporary_tables(corpus.sparkSession), publishing(
        corpus.sparkSession, output
    ) as staging:
        stopwords, postings = split_stop_words(build_postings(corpus), threshold)
        write_frequency_index(
            frequency_index(postings, stored=True, numbered=True),
            staging / INDEX,
            presorted=True,
        )
        write_word_list(stopwords, staging.place_of(stop_list))


def export_text_index(
    corpus: DataFrame, stopwords: DataFrame | None, output: str
) -> None:
    """Write the numbered inverted index as ``index_text``, for tools that read the text format.

    That format can't represent document names containing whitespace. Such documents are excluded and listed
    in the table ``rejected_docs``.
    """
    spark = corpus.sparkSession
    has_unsafe_name = col("doc").rlike(INDEX_UNSAFE_NAME_PATTERN)
    require_writable(spark, output)
    with temporary_tables(spark), publishing(spark, output) as staging:
        with cached(
            build_inverted_index(corpus.filter(~has_unsafe_name), stopwords)
        ) as index:
            write_index(index, staging / INDEX_TEXT, "text", presorted=True)
        write_table(
            corpus.filter(has_unsafe_name).select("doc").distinct(),
            staging / REJECTED_DOCS,
        )


def write_shards(
    postings: DataFrame, output: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Range-partition the postings by word into balanced shards, and write ``shards/shard=N`` and a ``manifest``.

    Multiple tasks can write to one shard, so shard size doesn't limit parallelism. Returns the manifest,
    which is computed from the data actually written.
    """
    spark = postings.sparkSession
    with temporary_tables(spark), publishing(spark, output) as staging:
        sharded = assign_shards(postings, n_shards)
        sharded.orderBy("shard", "word", "doc").write.partitionBy("shard").parquet(
            staging / SHARDS
        )
        written_shards = spark.read.schema(sharded.schema).parquet(
            files.literal(staging / SHARDS)
        )
        write_table(shard_manifest(written_shards), staging / MANIFEST)
    return read_table(spark, f"{output}/{MANIFEST}")
