"""Jobs that post-process, load or merge the text output of earlier runs.

These files may be corrupt. Each job writes malformed lines to the table ``quarantine``, along with their
source and the error. With ``strict`` it raises instead, before anything is published.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace

from termloom.functions.paths import parent_dir_name
from termloom.operators import layouts, saved_runs
from termloom.operators.counts import STOP_WORD_THRESHOLD
from termloom.operators.index import (
    build_postings,
    frequency_index,
    merge_index_entries,
)
from termloom.operators.word_lists import remove_stopwords
from termloom.plans.indexing import INDEX, INDEX_TEXT
from termloom.plans.stop_words import COUNTS, STOP_WORDS
from termloom.sources import files
from termloom.sources.long_lines import require_writable
from termloom.sources.publishing import publishing
from termloom.sources.results import (
    read_table,
    write_counts,
    write_frequency_index,
    write_index,
    write_table,
)
from termloom.sources.snapshots import new_snapshot
from termloom.sources.text_files import read_numbered_lines, write_lines
from termloom.workspace import (
    cached,
    materialize,
    checkpoint_reliably,
    temporary_tables,
)

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"


class MalformedLinesError(ValueError):
    """Raised in strict mode when input lines don't match the expected format."""


def quarantine_malformed_lines(
    parsed: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Create ``output`` with the quarantine table, and return all lines, materialized so they are parsed only once."""
    files.require_not_exists(parsed.sparkSession, output)
    parsed = materialize(parsed)
    malformed = layouts.filter_malformed_lines(parsed)
    n_malformed = malformed.count()
    if n_malformed and strict:
        raise MalformedLinesError(
            f"{n_malformed} malformed lines, such as {malformed.drop('line').first().asDict()}"
        )
    write_table(malformed, f"{output}/{QUARANTINE}")
    log.info("Quarantined %d malformed lines in %s/%s", n_malformed, output, QUARANTINE)
    return parsed


def run_rank_counts(
    spark: SparkSession,
    runs: str,
    output: str,
    stop_lists: str,
    threshold: int = STOP_WORD_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Rank the stop words of earlier runs from their saved counts.

    Each subdirectory of ``runs``, named ``NAME`` or ``run_id=NAME``, contains one run's files. Writes
    ``stop_words/run_id=NAME`` in the new directory ``output``, and atomically replaces these runs' word lists under
    ``stop_lists``; other runs' lists are preserved. An index job reads a list from ``STOP_LISTS/run_id=NAME``.
    A run without stop words gets an empty list. Returns the ranked stop words of all runs.
    """
    run_id = regexp_replace(parent_dir_name("path"), r"\Arun_id=", "")
    run_names = [
        name
        for name in files.list_names(spark, runs, "[^_.]*")
        if files.is_folder(spark, f"{runs}/{name}")
    ]

    def write_partitioned_by_run(ranked: DataFrame, path: str, *columns: str) -> None:
        sorted_df = ranked.sortWithinPartitions("run_id", "place")
        write_lines(sorted_df.select("run_id", *columns), path, folder_by=["run_id"])
        for name in run_names:
            files.make_folder(
                spark,
                f"{path}/run_id={files.escape_partition_value(spark, name.removeprefix('run_id='))}",
            )

    with temporary_tables(spark), publishing(spark, output) as staging:
        lines = read_numbered_lines(spark, runs).withColumn("run_id", run_id)
        ranked = checkpoint_reliably(
            saved_runs.rank_run_counts(
                quarantine_malformed_lines(
                    layouts.parse_counts(lines), staging.folder, strict
                ),
                threshold,
            )
        )
        write_partitioned_by_run(ranked, staging / STOP_WORDS, "word", "freq")
        with new_snapshot(spark, staging.place_of(stop_lists)) as snapshot_dir:
            write_partitioned_by_run(ranked, snapshot_dir, "word")
    return ranked


def run_number_index(
    spark: SparkSession,
    unnumbered: Sequence[str],
    numbered: Sequence[str],
    output: str,
    with_tf: bool,
    strict: bool = False,
    tables: Sequence[str] = (),
) -> None:
    """Merge saved inverted indexes, or frequency indexes if ``with_tf`` is set, into one numbered index.

    Inputs are text files with or without ids, or Parquet ``tables``, which support any document name. Words and
    names are lowercased, partial counts are summed, and existing ids are discarded. Creates the directory ``output``
    with the table ``index`` and its text version ``index_text``.
    """
    if not (unnumbered or numbered or tables):
        raise ValueError("At least one input path is needed")
    require_writable(spark, output)
    parse = (
        partial(layouts.parse_frequency_index, commas_in_names=True)
        if with_tf
        else layouts.parse_index
    )
    write = (
        write_frequency_index if with_tf else partial(write_index, allow_spaces=True)
    )
    input_dfs = [read_table(spark, path) for path in tables]
    with temporary_tables(spark), publishing(spark, output) as staging:
        if unnumbered or numbered:
            parsed = quarantine_malformed_lines(
                parse(_read_index_lines(spark, unnumbered, numbered)),
                staging.folder,
                strict,
            )
            input_dfs.append(layouts.filter_valid_lines(parsed))
        entries = reduce(
            DataFrame.union,
            (df.select("word", "postings" if with_tf else "docs") for df in input_dfs),
        )
        with cached(merge_index_entries(entries, numbered=True)) as index:
            write(index, staging / INDEX, presorted=True)
            write(index, staging / INDEX_TEXT, "text", presorted=True)


def merge_count_lines(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Sum the count lines (``run_id, line``) of multiple runs, write the totals to ``counts``, and return them."""
    with publishing(lines.sparkSession, output) as staging:
        totals = materialize(
            saved_runs.merge_run_counts(
                quarantine_malformed_lines(
                    layouts.parse_counts(lines), staging.folder, strict
                )
            )
        )
        write_counts(totals, staging / COUNTS)
    return totals


def merge_with_corpus(
    lines: DataFrame,
    corpus: DataFrame,
    stopwords: DataFrame | None,
    output: str,
    strict: bool = False,
) -> None:
    """Upsert a corpus into saved frequency-index lines and write a numbered ``index``, applying one stop list to both.

    A corpus document replaces all saved postings with the same document name.
    """
    with temporary_tables(corpus.sparkSession), publishing(
        corpus.sparkSession, output
    ) as staging:
        parsed = quarantine_malformed_lines(
            layouts.parse_frequency_index(lines), staging.folder, strict
        )
        postings = saved_runs.upsert_postings(parsed, build_postings(corpus), corpus)
        index = frequency_index(remove_stopwords(postings, stopwords), numbered=True)
        write_frequency_index(index, staging / INDEX, presorted=True)


def _read_index_lines(
    spark: SparkSession, unnumbered: Sequence[str], numbered: Sequence[str]
) -> DataFrame:
    input_dfs = [
        read_numbered_lines(spark, *paths).withColumn("numbered", lit(has_ids))
        for has_ids, paths in ((False, unnumbered), (True, numbered))
        if paths
    ]
    return reduce(DataFrame.unionByName, input_dfs)
