"""Word shingle sets of texts, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termloom.llm.tasks import flatten_non_empty, lengths_to_offsets, flag_run_starts

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio, which is odd and mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Each text's sorted distinct hashes, concatenated, with the row index of each hash and the size of each set."""

    hashes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.sizes).astype(np.int32), self.hashes
        )

    def signatures(self, bits_per_shingle: float) -> pa.ListArray:
        """Return a bitmap for each set, stored in a power-of-two number of longs, with one bit toggled per shingle.

        XORing the two halves of a bitmap gives the same set's bitmap of half that length.
        """
        lengths = 1 << np.ceil(
            np.log2(np.maximum(self.sizes * bits_per_shingle / 64, 1))
        ).astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        bitmaps = np.zeros(offsets[-1], np.int64)
        long_indices = self.hashes >> 12 & lengths[self.owners] - 1
        np.bitwise_xor.at(
            bitmaps, offsets[self.owners] + long_indices, 1 << (self.hashes >> 6 & 63)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), bitmaps)


def build_shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Hash each text's distinct shingles of ``n_words`` words, lower-casing A-Z and splitting on ASCII whitespace.

    A text with fewer words produces a single shingle of all its words, and a text without words produces none.
    """
    words, rows = flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    words = words.dictionary_encode()
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices.to_numpy()
    ]

    words_left = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
    starts = np.flatnonzero((words_left >= n_words) | flag_run_starts(rows))
    rows = rows[starts]
    words_left = words_left[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        hashes += word_hashes.take(starts + offset, mode="clip") * (words_left > offset)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    hashes = hashes.view(np.int64)
    for row_hashes in np.split(hashes, np.flatnonzero(flag_run_starts(rows))):
        row_hashes.sort()
    is_first = flag_run_starts(rows, hashes)
    return ShingleSets(
        hashes[is_first],
        rows[is_first],
        np.bincount(rows[is_first], minlength=len(texts)),
    )
