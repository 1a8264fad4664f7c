"""Count each document's exclusive shingles: those that appear in no other document in the corpus."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import byte_count, whole_text
from termloom.llm.shingles import build_shingle_sets
from termloom.llm.tasks import flag_run_starts, iter_chunk_slices
from termloom.operators.joins import get_shuffle_partitions

# Shingles are counted in hash buckets. Each bucket receives the shingles of roughly this much text.
_BUCKET_TEXT_BYTES = 16 * 1024 * 1024
_BATCH_TEXT_BYTES = 4 * 1024 * 1024

# Maximum number of packed rows ("parcels") emitted per batch, so they stay large regardless of the bucket count.
_MAX_PARCELS = 4096

# Sentinel owner ID for a shingle that appears in multiple documents.
_SHARED = np.iinfo(np.int64).min

# The destination bucket of each row, and the column arrays keyed by name.
BucketedArrays = tuple[np.ndarray, dict[str, np.ndarray]]


@dataclass(frozen=True)
class _BucketRouter:
    """Routes payloads with the given column ``types`` to their destination buckets.

    Buckets are divided into groups of ``lane_width``. If that exceeds 1, routing takes two shuffles: a sender writes
    all its rows for a group to one relay bucket in that group, which merges the rows from its senders and forwards them.
    """

    n_buckets: int
    lane_width: int
    types: tuple[dict[str, str], ...]

    def schema(self, is_delivered: bool = False) -> str:
        """Return the schema of the packed rows. Relayed rows include destination columns until they are delivered."""
        fields = ["bucket int"]
        for i, column_types in enumerate(self.types):
            routing_field = (
                {} if is_delivered or self.lane_width == 1 else {f"to_{i}": "long"}
            )
            fields += [
                f"{name} array<{dtype}>"
                for name, dtype in (column_types | routing_field).items()
            ]
        return ", ".join(fields)

    def send(self, *payloads: BucketedArrays) -> pa.RecordBatch:
        """Pack one sender's payloads. The relay is derived from the data, so task retries are deterministic."""
        if self.lane_width == 1:
            return _pack_bucket_rows(payloads)
        relay_offset = sum(buckets.sum() for buckets, _ in payloads) % self.lane_width
        tagged = (
            (dest, {**columns, f"to_{i}": dest})
            for i, (dest, columns) in enumerate(payloads)
        )
        return _pack_bucket_rows(
            [
                (dest - dest % self.lane_width + relay_offset, columns)
                for dest, columns in tagged
            ]
        )

    def delivered(self, parcels: DataFrame) -> DataFrame:
        """Return the packed rows keyed by destination bucket, running the relay stage if needed."""
        return (
            parcels
            if self.lane_width == 1
            else _apply_per_bucket(
                parcels, self._pass_on, self.schema(is_delivered=True)
            )
        )

    def _pass_on(self, parcels: list[pa.RecordBatch]) -> pa.RecordBatch:
        unpacked = (
            _concat_payloads(parcels, f"to_{i}", *names)
            for i, names in enumerate(self.types)
        )
        return _pack_bucket_rows(
            [
                (buckets, dict(zip(names, arrays)))
                for (buckets, *arrays), names in zip(unpacked, self.types)
            ]
        )


def count_exclusive_shingles(docs: DataFrame, n_words: int) -> DataFrame:
    """Return ``doc_id, n_rows, size, n_own`` per document, shuffling by shingle bucket and then by document bucket.

    There is one shingle per word in the corpus, so shingles are shuffled as packed arrays instead of individual
    rows. Each is identified by its bucket and a 32-bit key. A hash collision can only lower ``n_own``, so it
    never causes a near-duplicate pair to be missed.
    """
    text_bytes = docs.agg(F.sum(byte_count())).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = n_partitions * max(
        round(text_bytes / (n_partitions * _BUCKET_TEXT_BYTES)), 1
    )
    size_types = {"doc_ids": "long", "sizes": "long"}
    shingle_router, count_router = (
        _BucketRouter(
            n_buckets,
            -(-n_buckets // _MAX_PARCELS),
            (size_types, {"owners": "long", **value_types}),
        )
        for value_types in ({"keys": "int"}, {"n_own": "long"})
    )
    emit_shingles = partial(_emit_shingles, n_words=n_words, route=shingle_router)
    shingles = shingle_router.delivered(
        docs.withColumn("text", whole_text()).mapInArrow(
            emit_shingles, shingle_router.schema()
        )
    )
    counts = count_router.delivered(
        _apply_per_bucket(
            shingles,
            partial(_emit_partial_counts, route=count_router),
            count_router.schema(),
        )
    )
    return _apply_per_bucket(
        counts, _sum_partial_counts, "doc_id long, n_rows long, size long, n_own long"
    )


def _apply_per_bucket(
    parcels: DataFrame,
    func: Callable[[list[pa.RecordBatch]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the packed rows of one bucket at a time. Buckets are distributed evenly across partitions."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [
                    *np.flatnonzero(flag_run_starts(batch["bucket"].to_numpy())),
                    len(batch),
                ]
            )
        )
        return (
            func(list(bucket_runs))
            for _, bucket_runs in groupby(runs, key=lambda run: run["bucket"][0])
        )

    partitioned = parcels.repartitionById(
        get_shuffle_partitions(parcels.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )


def _find_exclusive_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the owner of each, or ``_SHARED`` if the key occurs more than once."""
    order = np.argsort(keys)
    run_starts = np.flatnonzero(flag_run_starts(keys[order]))
    is_exclusive = np.diff(run_starts, append=len(keys)) == 1
    return keys[order[run_starts]], np.where(
        is_exclusive, owners[order[run_starts]], _SHARED
    )


def _pack_bucket_rows(payloads: Sequence[BucketedArrays]) -> pa.RecordBatch:
    """Pack the payloads into one row of array columns per non-empty bucket."""
    bucket_ids = np.sort(
        pd.unique(np.concatenate([buckets for buckets, _ in payloads]))
    )
    packed = {"bucket": bucket_ids.astype(np.int32)}
    for buckets, columns in payloads:
        order = np.argsort(buckets, kind="stable")
        offsets = np.append(
            np.searchsorted(buckets[order], bucket_ids), len(buckets)
        ).astype(np.int32)
        packed |= {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
    return pa.record_batch(packed)


def _concat_payloads(parcels: list[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    return [
        np.concatenate([batch[name].flatten().to_numpy() for batch in parcels])
        for name in names
    ]


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], n_words: int, route: _BucketRouter
) -> Iterator[pa.RecordBatch]:
    """Emit document sizes and shingles. Shingles are deduplicated per batch so frequent ones don't skew a bucket."""
    for docs in (
        batch[bounds]
        for batch in batches
        for bounds in iter_chunk_slices(batch["text"], _BATCH_TEXT_BYTES)
    ):
        shingle_sets = build_shingle_sets(docs["text"], n_words)
        doc_ids = docs["doc_id"].to_numpy()
        keys, owners = _find_exclusive_owners(
            shingle_sets.hashes % (route.n_buckets << 32), doc_ids[shingle_sets.owners]
        )
        size_payload = _hash_doc_ids_to_buckets(doc_ids, route.n_buckets), {
            "doc_ids": doc_ids,
            "sizes": shingle_sets.sizes,
        }
        yield route.send(
            size_payload,
            (keys >> 32, {"owners": owners, "keys": keys.astype(np.int32)}),
        )


def _emit_partial_counts(
    parcels: list[pa.RecordBatch], route: _BucketRouter
) -> pa.RecordBatch:
    """Count each document's exclusive shingles within one bucket, and pass the document sizes through."""
    doc_ids, sizes = _concat_payloads(parcels, "doc_ids", "sizes")
    _, owners = _find_exclusive_owners(*_concat_payloads(parcels, "keys", "owners"))
    owners, n_exclusive = np.unique(owners[owners != _SHARED], return_counts=True)
    count_payload = _hash_doc_ids_to_buckets(owners, route.n_buckets), {
        "owners": owners,
        "n_own": n_exclusive,
    }
    return route.send(
        (
            _hash_doc_ids_to_buckets(doc_ids, route.n_buckets),
            {"doc_ids": doc_ids, "sizes": sizes},
        ),
        count_payload,
    )


def _sum_partial_counts(parcels: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Aggregate one bucket's partial counts into one row per document."""
    doc_ids, sizes, owners, n_exclusive = _concat_payloads(
        parcels, "doc_ids", "sizes", "owners", "n_own"
    )
    distinct_ids, n_rows = np.unique(doc_ids, return_counts=True)
    max_sizes = sizes[np.lexsort((sizes, doc_ids))[np.cumsum(n_rows) - 1]]
    totals = np.bincount(
        np.searchsorted(distinct_ids, owners), n_exclusive, len(distinct_ids)
    ).astype(np.int64)
    return pa.record_batch(
        {"doc_id": distinct_ids, "n_rows": n_rows, "size": max_sizes, "n_own": totals}
    )


def _hash_doc_ids_to_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return (pd.util.hash_array(doc_ids) % n_buckets).astype(np.int64)
