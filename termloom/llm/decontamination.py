"""Detect benchmark contamination in documents with a single-pass Aho-Corasick scan.

Documents and benchmark items are normalised the same way: A-Z are lowercased, and a word is a run of digits, letters
and non-ASCII characters. The automaton indexes every word n-gram (window) of every question and answer.
"""

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from termloom.llm.automaton import ROOT, UNKNOWN, Automaton
from termloom.llm.columns import byte_count, pack_rows, unpack_rows, whole_text
from termloom.llm.tasks import (
    WorkerCache,
    flatten_non_empty,
    lengths_to_offsets,
    owners,
    iter_chunk_slices,
    spans,
    utf8_bytes,
)
from termloom.workspace import materialize

# An automaton uses about 35 bytes of memory per byte of benchmark text, peaking at 50 during construction.
AUTOMATON_TEXT_BYTES = 16 * 1024 * 1024

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def _split_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised words of all texts as a flat array, and the word count of each text."""
    data, offsets = utf8_bytes(texts)
    normalised_buffer = pa.py_buffer(data.tobytes().translate(_NORMALISATION_TABLE))
    normalised = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), normalised_buffer
    )
    words, text_indices = flatten_non_empty(pc.ascii_split_whitespace(normalised))
    return words, np.bincount(text_indices, minlength=len(texts))


class BenchmarkAutomaton:
    """Matcher for the ``window_words``-word n-grams of ``(item_id, text)`` pairs. A shorter text is a single n-gram."""

    def __init__(self, items: list[tuple[str, str]], window_words: int):
        self._item_ids = np.array([item_id for item_id, _ in items], object)
        words, n_words = _split_normalised_words(
            pa.array([text for _, text in items], pa.large_string())
        )
        words = words.dictionary_encode()
        self._vocabulary = words.dictionary
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        starts = spans(lengths_to_offsets(n_words)[:-1], n_windows)
        item_indices = owners(n_windows)
        lengths = np.minimum(n_words, window_words)[item_indices]
        self._automaton = Automaton(words.indices.to_numpy() + 1, starts, lengths)
        order = np.argsort(self._automaton.accepting)
        self._window_states = self._automaton.accepting[order]
        self._window_items = item_indices[order]

    def scan(self, texts: pa.Array, prior_results: pa.Array) -> Iterator[dict]:
        """Yield ``n_words``, ``item_ids`` and ``spans`` for each text, merged with any ``prior_results``."""
        words, n_words = _split_normalised_words(texts)
        word_ids = (
            pc.add(pc.index_in(words, self._vocabulary), 1)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        # Insert an UNKNOWN separator after each text so that matches can't cross text boundaries.
        matches = self._automaton.longest_matches(
            np.insert(word_ids, np.cumsum(n_words), UNKNOWN)
        )
        offsets = lengths_to_offsets(n_words + 1)
        has_match = np.logical_or.reduceat(matches != ROOT, offsets[:-1])
        for i, (count, result) in enumerate(
            zip(n_words.tolist(), prior_results.to_pylist())
        ):
            result = result or {"n_words": count, "item_ids": [], "spans": []}
            if has_match[i]:
                result = self._with_matches(
                    result, texts[i].as_py(), matches[offsets[i] : offsets[i + 1]]
                )
            yield result

    def _with_matches(self, result: dict, text: str, matches: np.ndarray) -> dict:
        """Merge the ``matches`` ending at each word of ``text`` into ``result``. A word is a hit if a match covers it."""
        positions = np.arange(len(matches))
        match_starts = positions + 1 - self._automaton.depths(matches)
        is_hit = np.minimum.accumulate(match_starts[::-1])[::-1] <= positions
        for span in result["spans"]:
            is_hit[span["first_word"] : span["end_word"]] = True

        states = self._automaton.with_suffixes(matches)
        starts, ends = np.searchsorted(
            self._window_states, np.stack([states, states + 1])
        )
        item_ids = self._item_ids[
            np.unique(self._window_items[spans(starts, ends - starts)])
        ]
        return result | {
            "item_ids": sorted({*result["item_ids"], *item_ids}),
            "spans": _map_spans_to_original(
                text.encode().translate(_NORMALISATION_TABLE), is_hit
            ),
        }


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _map_spans_to_original(
    normalised: bytes, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Return runs of hits as word and code point offsets. ``normalised`` preserves the original byte offsets."""
    data = np.frombuffer(normalised, np.uint8)
    word_starts, word_ends = _find_true_runs(data != ord(" "))
    hit_starts, hit_ends = _find_true_runs(is_hit)
    character_starts = np.flatnonzero(data & 0xC0 != 0x80)
    offsets = np.searchsorted(
        character_starts, [word_starts[hit_starts], word_ends[hit_ends - 1]]
    )
    return list(zip(hit_starts.tolist(), hit_ends.tolist(), *offsets.tolist()))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find ``benchmark`` n-grams in ``text``, adding ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to ``docs``.

    ``benchmark`` must have ``item_id`` and the text columns named in ``fields``, such as a question and its answer.
    A word is a hit if it falls inside any matched n-gram. ``spans`` lists the runs of consecutive hits as word
    offsets (``first_word``, ``end_word``) and as code point offsets into the original text (``start``, ``end``),
    all zero-based and end-exclusive. ``item_ids`` lists the matched benchmark items as sorted strings.

    The benchmark's size is computed up front and its text is broadcast, so the documents aren't shuffled. A
    benchmark larger than ``automaton_bytes`` is partitioned across several automata, each of which scans the texts
    once. The result is the same either way.

    Null and empty texts have no words or n-grams. Items with the same id count as one item, and a null id becomes
    the empty string. Documents aren't deduplicated, empty input returns no rows, and an empty benchmark matches
    nothing. Other columns are preserved, but any with the name of a result column are overwritten. A very long text
    is scanned without chunking and needs tens of times its size in memory.
    """
    scanned = _scan_documents(
        docs, benchmark, window_words, fields, automaton_bytes
    ).select("row", "found.*")
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    return unpack_rows(
        scanned.withColumn("n_hit", n_hit), "n_words", "n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` finds no match."""
    scanned = _scan_documents(docs, benchmark, window_words, fields, automaton_bytes)
    return unpack_rows(scanned.where(size("found.spans") == 0))


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    fields: Sequence[str],
    automaton_bytes: int,
) -> DataFrame:
    """Return the documents packed into ``row``, with their scan results in ``found``."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    texts = explode(array(*map(whole_text, fields))).alias("text")
    items = benchmark.select(whole_text(col("item_id").cast("string")), texts)
    n_shards = math.ceil(
        (items.agg(F.sum(byte_count())).first()[0] or 1) / automaton_bytes
    )

    scanned = pack_rows(docs, found=lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE)))
    for shard in range(n_shards):
        shard_items = [
            tuple(row)
            for row in items.where(
                pmod(xxhash64("text"), lit(n_shards)) == shard
            ).collect()
        ]
        automaton = WorkerCache(
            docs.sparkSession,
            lambda rows: BenchmarkAutomaton(rows, window_words),
            shard_items,
        )
        scanned = (materialize(scanned) if shard else scanned).withColumn(
            "found", _build_scan_column(automaton)
        )
    return scanned


def _build_scan_column(automaton: WorkerCache[BenchmarkAutomaton]) -> Column:
    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        chunks = (
            automaton.get().scan(texts[row_slice], prior_results[row_slice])
            for row_slice in iter_chunk_slices(texts)
        )
        return pa.array(
            [result for chunk in chunks for result in chunk], _SCAN_RESULT_TYPE
        )

    return scan(whole_text("row.text"), "found")
