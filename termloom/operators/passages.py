"""Detect passages copied verbatim from an earlier file, such as a boilerplate notice.

A run of at least n words occurs in an earlier file only if all its n-word windows do, and each such window is
itself a qualifying run. Copied text is therefore the union of the windows first seen in another file, and a single
aggregation over the windows finds it. No pairwise file comparison is needed.

Most windows are pruned before that aggregation. A window's anchor is the minimum hash of its shorter n-grams, as in
winnowing (Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so if an anchor is unique to one
file, its windows are too. Adjacent windows usually share an anchor, so there are far fewer anchors than windows.

Files are split into chunks (the ``stretch`` column) that overlap by a window, so a large file spans many tasks.
"""

from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    pandas_udf,
    replace,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from termloom.functions.numbers import integer_divide
from termloom.operators.counts import STOP_WORD_THRESHOLD
from termloom.operators.joins import attach, broadcast_if_small
from termloom.operators.ordering import PositionedRows, SortedRows
from termloom.operators.positions import FILE, numbered_lines
from termloom.workspace import materialize

MIN_PASSAGE_WORDS = 20
CHUNK_WORDS = 4096

_CHUNK_KEY = ("file_no", "stretch")
_FINGERPRINT_COLUMNS = ("high", "low")

# Anchor n-gram length as a fraction of the window. Shorter n-grams give fewer anchors but more chance matches.
_ANCHOR_RATIO = 0.4
_HASH_BASE = 0x2545F4914F6CDD1D


class CopiedTextDetector:
    """Find runs of at least ``min_words`` words in ``lines`` that also occur in an earlier file.

    Files are ordered by ``doc``, then ``folder``. Case, punctuation, line breaks and repetition within a file are
    ignored, and redelivered lines are deduplicated. Windows are compared by 128-bit fingerprints.
    """

    def __init__(
        self,
        lines: DataFrame,
        min_words: int = MIN_PASSAGE_WORDS,
        chunk_words: int = CHUNK_WORDS,
    ):
        if min_words < 1:
            raise ValueError("min_words must be at least 1")
        self._min_words = min_words
        self._stretch_words = chunk_words
        self._own_start = col("stretch") * chunk_words
        self._own_end = (col("stretch") + 1) * chunk_words
        chunks = materialize(self._cut_stretches(numbered_lines(lines)))
        self._files = SortedRows(
            chunks.select(*FILE).distinct(), ["doc", "folder"]
        ).numbered("file_no")
        self._stretches = attach(chunks, self._files, FILE).select(
            *_CHUNK_KEY, "doc", "words_before", "text"
        )
        self._spans = materialize(self._covered_spans(self._copied_windows()))

    def passages(self) -> DataFrame:
        """Return ``folder, doc, first_word_no, n_words`` for each maximal copied passage. Word numbers are 1-based."""
        endpoints = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "step")
        boundaries = (
            self._spans.select("file_no", endpoints)
            .groupBy("file_no", "at")
            .agg(F.sum("step").alias("step"))
        )
        boundaries = PositionedRows(
            materialize(boundaries.where(col("step") != 0)), ["file_no"], col("at")
        )
        intervals = attach(
            boundaries.with_previous("at", "start").where(col("step") < 0),
            self._files,
            "file_no",
        )
        start = col("start")
        return intervals.select(
            *FILE,
            (start + 1).alias("first_word_no"),
            (col("at") - start).alias("n_words"),
        )

    def counts(self) -> DataFrame:
        """Return each ``word`` with its total ``freq``, split into copied (``n_copied``) and original (``own_freq``)."""
        counts = (
            self._occurrences()
            .groupBy("word")
            .agg(
                count_if(~col("is_copy")).alias("freq"),
                count_if("is_copy").alias("n_copied"),
            )
        )
        return counts.withColumn("own_freq", col("freq") - col("n_copied"))

    def own_postings(self) -> DataFrame:
        """Return ``word, doc, tf`` excluding copied text, so a passage is indexed only under its earliest file."""
        tf = F.sum(when(col("is_copy"), -1).otherwise(1)).alias("tf")
        return self._occurrences().groupBy("word", "doc").agg(tf).where(col("tf") > 0)

    def _occurrences(self) -> DataFrame:
        """Return ``doc, word, is_copy``: one row per occurrence, plus an extra flagged row for each copied one."""
        all_words = _split_text_into_words(self._stretches).select(
            "doc", _explode_word_range(self._own_start, self._own_end), lit(False)
        )
        spans = self._spans.groupBy(*_CHUNK_KEY).agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        copied_words = self._beside_words(spans).select(
            "doc", "words_before", "words", inline("spans")
        )
        copied_words = copied_words.select(
            "doc", _explode_word_range(col("start"), col("end")), lit(True)
        )
        return all_words.union(copied_words).toDF("doc", "word", "is_copy")

    def _cut_stretches(self, lines: DataFrame) -> DataFrame:
        """Split files into chunks. ``text`` covers all windows overlapping a chunk; ``words_before`` is its offset."""
        overlap = self._min_words - 1
        offset = col("words_before")
        bounds = (
            greatest(offset - overlap, lit(0)),
            offset + size("words") - 1 + overlap,
        )
        chunk_id = explode(
            sequence(*(integer_divide(bound, self._stretch_words) for bound in bounds))
        )
        start = greatest(self._own_start - overlap, offset)
        fragment = struct(
            start.alias("start"),
            array_join(_slice(start, self._own_end + overlap), " ").alias("text"),
        )
        text = array_join(sort_array(collect_list("piece"))["text"], " ").alias("text")
        fragments = lines.withColumn("stretch", chunk_id).select(
            *FILE, "stretch", fragment.alias("piece")
        )
        return fragments.groupBy(*FILE, "stretch").agg(
            F.min("piece.start").alias("words_before"), text
        )

    def _beside_words(self, df: DataFrame) -> DataFrame:
        """Join each chunk's ``words`` to its row in ``df``. Broadcast ``df`` if small to avoid shuffling the text."""
        return _split_text_into_words(
            self._stretches.join(broadcast_if_small(materialize(df)), list(_CHUNK_KEY))
        )

    def _suspect_runs(self) -> DataFrame:
        """Return each chunk's ``runs``: ``[start, end)`` ranges of windows whose anchors also occur in another file."""
        n_words = length("text") - length(replace("text", lit(" "))) + 1
        eligible_chunks = _split_text_into_words(
            self._stretches.where(n_words >= self._min_words)
        )
        runs = eligible_chunks.select(
            *_CHUNK_KEY, _anchor_runs(_word_hashes(), self._min_words).alias("runs")
        )
        runs = runs.select(*_CHUNK_KEY, "runs.*")
        anchors = materialize(
            runs.select(*_CHUNK_KEY, inline_outer(arrays_zip("anchor", "start", "end")))
        )
        candidates = attach(
            anchors,
            _find_multi_file_keys(anchors, "anchor").select("anchor"),
            "anchor",
            "left_semi",
        )
        boundaries = candidates.groupBy(*_CHUNK_KEY).agg(
            *(collect_list(name).alias(name) for name in ("start", "end"))
        )
        starts = array_except("start", "end")
        ends = array_except("end", "start")
        merged = arrays_zip(
            sort_array(starts).alias("start"), sort_array(ends).alias("end")
        )
        return boundaries.select(*_CHUNK_KEY, merged.alias("runs"))

    def _suspect_windows(self) -> DataFrame:
        """Return the ``start`` and fingerprint of each candidate window that may also occur in another file."""
        candidates = self._beside_words(self._suspect_runs())
        hashed = candidates.select(
            *_CHUNK_KEY, "words_before", "runs", _word_hashes().alias("hashes")
        )
        indexes = flatten(
            transform("runs", lambda run: sequence(run["start"], run["end"] - 1))
        )
        window = F.slice("hashes", (col("index") + 1).cast("int"), self._min_words)
        return (
            hashed.withColumn("indexes", indexes)
            .withColumn("index", explode_outer("indexes"))
            .select(
                *_CHUNK_KEY,
                (col("words_before") + col("index")).alias("start"),
                *(
                    xxhash64(lit(name), window).alias(name)
                    for name in _FINGERPRINT_COLUMNS
                ),
            )
        )

    def _copied_windows(self) -> DataFrame:
        """Return the ``start`` of each window found in an earlier file. Only windows in multiple files are joined."""
        windows = materialize(self._suspect_windows())
        shared_fingerprints = _find_multi_file_keys(windows, *_FINGERPRINT_COLUMNS)
        return attach(windows, shared_fingerprints, _FINGERPRINT_COLUMNS).where(
            col("file_no") > col("first")
        )

    def _covered_spans(self, windows: DataFrame) -> DataFrame:
        """Merge overlapping or adjacent windows into ``[start, end)`` spans, clipped to exclude the chunk overlap."""
        starts = windows.groupBy(*_CHUNK_KEY).agg(
            sort_array(collect_list("start")).alias("starts")
        )

        def find_boundaries(direction: int) -> Column:
            def has_gap(start: Column, index: Column) -> Column:
                return coalesce(
                    F.abs(get("starts", index + direction) - start) > self._min_words,
                    lit(True),
                )

            return F.filter("starts", has_gap)

        def build_span(first: Column, last: Column) -> Column:
            start = greatest(first, self._own_start)
            end = least(last + self._min_words, self._own_end)
            return struct(start.alias("start"), end.alias("end"))

        spans = starts.select(
            *_CHUNK_KEY,
            inline(zip_with(find_boundaries(-1), find_boundaries(1), build_span)),
        )
        return spans.where(col("start") < col("end"))


def inflation(counts: DataFrame, threshold: int = STOP_WORD_THRESHOLD) -> DataFrame:
    """Filter :meth:`CopiedTextDetector.counts` to copied words and add ``false_stop_word``.

    The flag marks words that exceed ``threshold`` only because of copied text.
    """
    is_false_stop_word = (col("freq") > threshold) & (col("own_freq") <= threshold)
    return counts.where(col("n_copied") > 0).withColumn(
        "false_stop_word", is_false_stop_word
    )


def _anchor_runs(hashes: Column, min_words: int) -> Column:
    """Run-length encode anchors as three parallel arrays: the 0-based windows ``[start, end)`` share an ``anchor``."""
    ngram_size = ceil(min_words * _ANCHOR_RATIO)

    def compute_runs(
        word_hashes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_ngrams = len(word_hashes) - ngram_size + 1
        n_windows = len(word_hashes) - min_words + 1
        ngram_hashes = reduce(
            lambda acc, i: acc * _HASH_BASE + word_hashes[i : i + n_ngrams],
            range(ngram_size),
            0,
        )
        anchors = reduce(
            np.minimum,
            (
                ngram_hashes[i : i + n_windows]
                for i in range(min_words - ngram_size + 1)
            ),
        )
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        return anchors[starts], starts, np.append(starts[1:], n_windows)

    @pandas_udf("anchor array<long>, start array<long>, end array<long>")
    def anchor_runs(chunks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(compute_runs, chunks)), columns=["anchor", "start", "end"]
        )

    return anchor_runs(hashes)


def _find_multi_file_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``keys`` that occur in more than one file, with the earliest file number as ``first``."""
    file_ranges = df.groupBy(*keys).agg(
        F.min("file_no").alias("first"), F.max("file_no").alias("last")
    )
    return materialize(file_ranges.where(col("first") < col("last")).drop("last"))


def _split_text_into_words(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("words", split("text", " ")).drop("text")


def _word_hashes() -> Column:
    return transform("words", lambda word: xxhash64(word))


def _slice(start: Column, end: Column) -> Column:
    """Slice a row's ``words`` to those whose 0-based position in the file is in ``[start, end)``."""
    return F.slice(
        "words",
        (start - col("words_before") + 1).cast("int"),
        (end - start).cast("int"),
    )


def _explode_word_range(start: Column, end: Column) -> Column:
    return explode(_slice(start, end)).alias("word")
