"""Input handling shared by all jobs that read text files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, size, when

from termloom.functions.numbers import total
from termloom.models.segmentation import fit_segmenter, tokenize_unspaced
from termloom.operators.counts import word_count
from termloom.operators.index import term_frequency
from termloom.operators.tokens import LINE_SEPARATOR, tokenize, tokenize_marking_lines
from termloom.operators.word_lists import remove_stopwords, skip_words
from termloom.sources import files
from termloom.sources.balance import rebalance_file_scan
from termloom.sources.results import read_word_list, write_table
from termloom.sources.text_files import CorpusFiles
from termloom.workspace import materialize

log = logging.getLogger(__name__)

# Output subdirectory for a job's totals.
TOTALS = "totals"


class OutputInCorpusError(ValueError):
    """Raised when an output path is inside the corpus, where a later run would read it as input."""


@dataclass(frozen=True)
class TextOptions:
    """Options for reading and tokenizing files: case sensitivity, tokenizer mode, skip list and recursive listing.

    With ``unspaced``, a word segmenter is fitted on the files so that words in scripts without spaces are counted too.
    This requires two extra passes over the text.
    """

    case_sensitive: bool = False
    mode: str = "ascii"
    skip_file: str | None = None
    recursive: bool = False
    unspaced: bool = False


class TextScanResult(NamedTuple):
    """The materialized result of one text scan: counts or postings in ``words``, and line statistics in ``lines``."""

    words: DataFrame
    lines: DataFrame


class TextInput:
    """A corpus of text files and directories with its read options. Invalid paths fail before any output is written.

    The job's ``stop_list`` and skip file are always excluded from the corpus. Its ``output_paths`` are directories, so
    they may be inside an input directory unless the input is read recursively.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        options: TextOptions,
        stop_list: str,
        output_paths: Sequence[str],
    ):
        if options.recursive:
            input_roots = tuple(f"{files.qualify_path(spark, path)}/" for path in paths)
            for output in output_paths:
                if f"{files.qualify_path(spark, output)}/".startswith(input_roots):
                    raise OutputInCorpusError(
                        f"Subfolders are read, so no output may lie in an input: {output}"
                    )
        word_list_paths = [
            path for path in (stop_list, options.skip_file) if path is not None
        ]
        self.files = CorpusFiles(spark, paths, options.recursive, word_list_paths)
        self.corpus = rebalance_file_scan(self.files.lines())
        self._options = options
        self._skip = (
            None
            if options.skip_file is None
            else read_word_list(spark, options.skip_file)
        )

    def postings(self, stopwords: DataFrame | None = None) -> DataFrame:
        """Return the postings, excluding skipped words and stop words."""
        return remove_stopwords(
            skip_words(term_frequency(self._tokens(tokenize)), self._skip), stopwords
        )

    def tally_counts(self) -> TextScanResult:
        """Compute the word counts, excluding skipped words, and ``n_lines``."""
        return self._tally(word_count(self._tokens(tokenize_marking_lines)), "freq")

    def tally_postings(
        self, stopwords: DataFrame | None = None, with_sizes: bool = False
    ) -> TextScanResult:
        """Compute the :meth:`postings` and ``n_lines`` per ``doc``, plus ``n_fragments`` if ``with_sizes`` is set."""
        size_aggs = [
            F.sum(when(col("word") == LINE_SEPARATOR, col("line_size"))).alias(
                "n_fragments"
            )
        ] * with_sizes
        counts = (
            self._tokens(tokenize_marking_lines)
            .groupBy("word", "doc")
            .agg(count("*").alias("tf"), *size_aggs)
        )
        return self._tally(remove_stopwords(counts, stopwords), "tf")

    def report_totals(
        self,
        job_name: str,
        line_stats: DataFrame,
        word_counts: DataFrame,
        output_df: DataFrame,
        path: str,
    ) -> None:
        """Log a job's totals from ``line_stats``, its filtered ``word_counts`` and ``output_df``, and write them to ``path``.

        Files are identified by full path, and empty files are counted. The totals come from the file listing and
        materialized tables, so they need no extra text scan and can't be inflated by retried or speculative tasks.
        """
        postings_col = next(
            (name for name in ("docs", "postings") if name in output_df.columns), None
        )
        n_tokens, n_words = word_counts.agg(total("freq"), count("*")).first()
        input_metrics = {
            "n_files": self.files.listing().count(),
            "n_lines": line_stats.agg(total("n_lines")).first()[0],
            "n_tokens": n_tokens,
            "n_words": n_words,
        }
        totals = output_df.agg(
            lit(job_name).alias("job"),
            *(
                lit(value).cast("long").alias(name)
                for name, value in input_metrics.items()
            ),
            count_distinct("word").alias("n_written"),
            (total(size(postings_col)) if postings_col else lit(None))
            .cast("long")
            .alias("n_postings"),
        )
        log.info("Totals: %s", write_table(totals, path).first().asDict())

    def _tokens(
        self, tokenizer: Callable[[DataFrame, bool, str], DataFrame]
    ) -> DataFrame:
        tokens = tokenizer(
            self.corpus, self._options.case_sensitive, self._options.mode
        )
        if not self._options.unspaced:
            return tokens
        return tokens.unionByName(
            tokenize_unspaced(self.corpus, fit_segmenter(self.corpus)),
            allowMissingColumns=True,
        )

    def _tally(self, counts: DataFrame, count_col: str) -> TextScanResult:
        materialized = materialize(skip_words(counts, self._skip))
        is_line_marker = col("word") == LINE_SEPARATOR
        line_stats = (
            materialized.filter(is_line_marker)
            .drop("word")
            .withColumnRenamed(count_col, "n_lines")
        )
        return TextScanResult(
            materialized.filter(~is_line_marker).drop("n_fragments"), line_stats
        )
