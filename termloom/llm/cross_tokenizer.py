"""Align a corpus across two tokenizers to transfer labels, logits or embeddings between their vocabularies.

    pair = TokenizerPair(spark)
    tokens = materialize(pair.encode(docs))
    counts = materialize(pair.count_links(tokens))    # link count for each (A id, B id) pair
    pair.align(tokens)                                # links and groups per document
    pair.score(tokens, counts, "doc_id")              # link frequency scores per document

Tokenization is the expensive step, so it runs once and the ids are materialized. Texts and tokens are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)

from termloom.llm.alignment import Alignment, Tokens, align_in_chunks, build_id_strings
from termloom.llm.columns import unpack_rows, whole_text
from termloom.llm.lossless_tokenizers import load_tokenizer
from termloom.llm.tasks import (
    WorkerCache,
    lengths_to_offsets,
    segment_sums,
    iter_chunk_slices,
    utf8_bytes,
)
from termloom.llm.vocabulary import DEFAULT_TOKENIZER_FILE, tokenizer_path
from termloom.workspace import materialize

DEFAULT_TOKENIZER_B_FILE = "piece_bpe_32k.model"

# Maximum number of id pairs to broadcast, most frequent first. Each pair takes 17 bytes.
MAX_BROADCAST_PAIRS = 2_000_000

# Approximate number of tokens per tokenizer that a task aligns in one chunk.
CHUNK_TOKENS = 128 * 1024

_SIZE_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
_DETAIL_FIELD_TYPES = {"groups": "string", "links": "array<struct<a: int, b: int>>"}
_SCORE_FIELD_TYPES = {
    "n_best": "long",
    "count_sum": "long",
    "rare_pairs": "array<long>",
}

Fields = dict[str, np.ndarray | pa.Array]


class TokenizerPair:
    """Tokenizers A and B, each a byte-level BPE file or a SentencePiece model; by default two of ``TOKENIZER_DIR``.

    Only the submitting machine needs the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        a_file: str | None = None,
        b_file: str | None = None,
        stretch: int = CHUNK_TOKENS,
    ):
        paths = a_file or tokenizer_path(
            DEFAULT_TOKENIZER_FILE
        ), b_file or tokenizer_path(DEFAULT_TOKENIZER_B_FILE)
        contents = [Path(path).read_bytes() for path in paths]
        token_lengths = [
            pc.binary_length(load_tokenizer(content).spellings).to_numpy()
            for content in contents
        ]
        self.id_type = np.dtype(
            "<u2" if max(map(len, token_lengths)) <= 2**16 else "<u4"
        )
        self._encoder = WorkerCache(
            spark, partial(_Encoder, id_type=self.id_type), contents
        )
        self._aligner = WorkerCache(
            spark,
            partial(_Aligner, id_type=self.id_type, stretch=stretch),
            token_lengths,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` with a leading space into ``doc_id, a_ids, b_ids``, packing ids as :attr:`id_type` bytes.

        No special tokens are added, and special token strings are treated as plain text. Both id columns are empty
        if the text is null or empty, or fails to round-trip through either tokenizer. Each input row produces one
        output row regardless of its id, and other columns are ignored. A very long text needs about 25 times its
        size in memory.
        """
        encoder = self._encoder

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_chunk_slices(batch["text"]):
                    a_ids, b_ids = encoder.get().encode(batch["text"][row_slice])
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "a_ids": a_ids,
                            "b_ids": b_ids,
                        }
                    )

        texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
        return texts.mapInArrow(
            encode_batches, "doc_id long, a_ids binary, b_ids binary"
        )

    def align(
        self, tokens: DataFrame, details: Sequence[str] = tuple(_DETAIL_FIELD_TYPES)
    ) -> DataFrame:
        """Return ``doc_id, n_a, n_b, n_groups, n_links`` and the requested ``details`` for each :meth:`encode` row.

        ``links`` lists the zero-based positions of each pair of A and B tokens that overlap by at least one byte.
        Token boundaries shared by both tokenizers split the text into ``groups``, whose ids are formatted as
        ``a1,a2|b1;a3|b2,b3``. Rows without tokens get zero counts and empty details.
        """
        return self._described(tokens, details, {}, lambda alignment: {})

    def count_links(self, tokens: DataFrame) -> DataFrame:
        """Count links per id pair across all rows, including duplicates, as ``a_id, b_id, n_links, is_best``.

        ``is_best`` marks the most frequent pair for each B id, including ties.
        """
        aligner = self._aligner

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = (
                    chunk.id_pairs()
                    for _, chunks in aligner.get().slabs(batch)
                    for chunk in chunks
                )
                chunk_counts = pa.Table.from_struct_array(
                    pa.chunked_array(map(pc.value_counts, pairs))
                )
                summed = chunk_counts.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                yield from summed.select(["values", "counts_sum"]).rename_columns(
                    ["pair", "n_links"]
                ).to_batches()

        partial_counts = tokens.select("a_ids", "b_ids").mapInArrow(
            count_batches, "pair long, n_links long"
        )
        counts = partial_counts.groupBy("pair").agg(F.sum("n_links").alias("n_links"))
        a_id = shiftright("pair", 32).cast("int")
        b_id = col("pair").bitwiseAND(2**32 - 1).cast("int")
        counts = counts.select(a_id.alias("a_id"), b_id.alias("b_id"), "n_links")
        return counts.withColumn(
            "is_best",
            col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")),
        )

    def score(
        self,
        tokens: DataFrame,
        counts: DataFrame,
        *cols: Column | str,
        details: Sequence[str] = (),
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Score each row against ``counts``, the materialized output of :meth:`count_links`.

        Returns ``cols`` from :meth:`align`, followed by ``n_best``, the number of links whose id pair is marked
        ``is_best``, and ``count_sum``, the sum of the pair counts of all the row's links. Pairs missing from
        ``counts`` contribute to neither. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast and
        looked up on the executors. The remaining pairs are joined, and are too rare to skew the join.
        """
        pair_key = shiftleft(col("a_id").cast("long"), 32).bitwiseOR(col("b_id"))
        counts = counts.select(pair_key.alias("pair"), "n_links", "is_best")
        min_count = _broadcast_count_threshold(counts, max_broadcast_pairs)
        is_frequent = col("n_links") >= min_count
        scorer = WorkerCache(
            tokens.sparkSession,
            _FrequentPairScorer,
            counts.where(is_frequent).toArrow(),
        )
        scored = self._described(
            tokens,
            details,
            _SCORE_FIELD_TYPES,
            lambda alignment: scorer.get().scores(alignment),
        )
        if not min_count:
            return scored.select(*cols, "n_best", "count_sum")
        return _add_rare_pair_scores(
            scored.select(struct(*cols).alias("row"), *_SCORE_FIELD_TYPES),
            counts.where(~is_frequent),
        )

    def _described(
        self,
        tokens: DataFrame,
        details: Sequence[str],
        extra_types: dict[str, str],
        extra_fn: Callable[..., Fields],
    ) -> DataFrame:
        aligner = self._aligner

        def describe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice, chunks in aligner.get().slabs(batch):
                    parts = [
                        aligner.get().describe(chunk, details) | extra_fn(chunk)
                        for chunk in chunks
                    ]
                    fields = {
                        name: _concat_chunks([part[name] for part in parts])
                        for name in parts[0]
                    }
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][row_slice], **fields}
                    )

        types = (
            dict.fromkeys(("doc_id", *_SIZE_FIELDS), "long")
            | {name: _DETAIL_FIELD_TYPES[name] for name in details}
            | extra_types
        )
        schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        return tokens.select("doc_id", "a_ids", "b_ids").mapInArrow(
            describe_batches, schema
        )


class _Encoder:
    def __init__(self, contents: list[bytes], id_type: np.dtype):
        self._sides = list(map(load_tokenizer, contents))
        self._id_type = id_type

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the packed token ids for tokenizer A, then for tokenizer B."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        encoded = [tokenizer.encode(prefixed) for tokenizer in self._sides]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for tokenizer, (ids, offsets) in zip(self._sides, encoded):
            is_valid &= pc.equal(
                tokenizer.decode(ids, offsets), prefixed.cast(pa.binary())
            ).to_numpy(zero_copy_only=False)
        for ids, offsets in encoded:
            ids = ids[np.repeat(is_valid, np.diff(offsets))].astype(self._id_type)
            byte_offsets = lengths_to_offsets(
                np.diff(offsets) * is_valid * ids.itemsize
            ).astype(np.int32)
            yield pa.Array.from_buffers(
                pa.binary(),
                len(texts),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )


class _Aligner:
    def __init__(
        self, token_lengths: list[np.ndarray], id_type: np.dtype, stretch: int
    ):
        self._widths = token_lengths
        self._id_type = id_type
        self._stretch = stretch
        self._numerals = build_id_strings(max(map(len, token_lengths)))

    def slabs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[slice, Iterator[Alignment]]]:
        """Split the batch into row slices and yield each slice with its alignment chunks."""
        for row_slice in iter_chunk_slices(
            batch["a_ids"], self._stretch * self._id_type.itemsize
        ):
            a, b = map(
                self._unpacked,
                (batch["a_ids"][row_slice], batch["b_ids"][row_slice]),
                self._widths,
            )
            yield row_slice, align_in_chunks(a, b, self._stretch)

    def describe(self, alignment: Alignment, details: Sequence[str]) -> Fields:
        """Return the size fields and requested detail fields for the aligned documents."""
        sizes = (
            np.diff(alignment.a.offsets),
            np.diff(alignment.b.offsets),
            alignment.group_counts(),
        )
        builders = {
            "groups": lambda: alignment.groups(self._numerals),
            "links": alignment.links,
        }
        return dict(zip(_SIZE_FIELDS, (*sizes, np.diff(alignment.link_offsets)))) | {
            name: builders[name]() for name in details
        }

    def _unpacked(self, packed: pa.Array, token_lengths: np.ndarray) -> Tokens:
        data, offsets = utf8_bytes(packed)
        ids = data.view(self._id_type)
        return Tokens(
            ids,
            offsets // ids.itemsize,
            np.cumsum(token_lengths.take(ids), dtype=np.int64),
        )


class _FrequentPairScorer:
    def __init__(self, counts: pa.Table):
        self._index = pd.Index(counts["pair"].to_numpy())
        # Append a zero sentinel, since lookups of missing pairs return index -1.
        self._is_best, self._counts = (
            np.append(counts[name].to_numpy(), 0) for name in ("is_best", "n_links")
        )

    def scores(self, alignment: Alignment) -> Fields:
        """Return each document's partial scores from the frequent pairs, and the id pairs of its remaining links."""
        pairs = alignment.id_pairs()
        offsets = alignment.link_offsets
        indices = self._index.get_indexer(pairs)
        missing = np.flatnonzero(indices < 0)
        return {
            "n_best": segment_sums(self._is_best[indices], offsets, np.int64),
            "count_sum": segment_sums(self._counts[indices], offsets, np.int64),
            "rare_pairs": pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), pairs[missing]
            ),
        }


def _concat_chunks(parts: list[np.ndarray | pa.Array]) -> np.ndarray | pa.Array:
    """Merge a field's per-chunk values for one long document: sum counts, join strings and concatenate lists."""
    if len(parts) == 1:
        return parts[0]
    if isinstance(parts[0], np.ndarray):
        return sum(parts)
    combined = pa.concat_arrays(parts)
    if pa.types.is_string(combined.type):
        return pc.binary_join(
            pa.ListArray.from_arrays([0, len(combined)], combined), ";"
        )
    return pa.ListArray.from_arrays([0, len(combined.values)], combined.values)


def _broadcast_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``max_pairs`` pairs, or 0 if all fit."""
    bit_length = length(F.bin("n_links"))
    for n_bits, n_pairs in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        max_pairs -= n_pairs
        if max_pairs < 0:
            return 2**n_bits
    return 0


def _add_rare_pair_scores(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    scored = materialize(scored.withColumn("row_id", monotonically_increasing_id()))
    links = scored.select("row_id", explode("rare_pairs").alias("pair")).join(
        rare_counts, "pair"
    )
    rare_scores = links.groupBy("row_id").agg(
        count_if("is_best").alias("more_best"), F.sum("n_links").alias("more_sum")
    )
    joined = scored.join(rare_scores, "row_id", "left").fillna(
        0, ["more_best", "more_sum"]
    )
    totals = {
        "n_best": col("n_best") + col("more_best"),
        "count_sum": col("count_sum") + col("more_sum"),
    }
    return unpack_rows(joined.withColumns(totals), *totals)
