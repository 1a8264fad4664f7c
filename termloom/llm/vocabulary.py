"""Loading of tokenizer files in the ``tokenizers`` library's JSON format, and fast encoding with that library."""

import json
import os
import string
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from termloom.llm.tasks import (
    lengths_to_offsets,
    slabs,
    spans,
    strings_from_utf8,
    utf8_bytes,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Each cached piece uses about 50 bytes and is looked up through one of two hash table slots.
_MAX_KNOWN_PIECES = 2_000_000
_SLOT_BITS = 23
_PIECES_PER_CALL = 256

# Fibonacci hashing multiplier: an odd constant equal to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

NO_CUT, CUT_BETWEEN, CUT_BEFORE = range(3)


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the 50k byte-level BPE in the folder ``TOKENIZER_DIR``.

    Only the submitting machine needs the file. Its text is broadcast.
    """
    return Path(path or tokenizer_path(DEFAULT_TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )


def is_plain_byte_bpe(spec: dict) -> bool:
    """Whether a parsed tokenizer file is byte-level BPE with the usual split pattern and no further options."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class PieceEncoder(TextEncoder):
    """Gives the same ids for plain byte-level BPE, but shows the library each distinct word only once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        token_lengths = np.zeros(self.n_ids, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            token_lengths[token_id] = len(added_tokens.get(token_id, token))
        self._memory = PieceCache(
            _build_safe_split_table(list(added_tokens.values())),
            token_lengths,
            self._library_ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._memory.encode(texts)

    def _library_ids(self, pieces: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )[0].ids


class PieceCache:
    """Splits texts where the tokenizer would split them in any context, and caches each piece's token ids.

    ``split_table`` holds the split type for each byte pair, ``token_lengths`` holds the byte length of each token
    id, and ``encode_pieces`` returns the concatenated token ids of a list of pieces.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        token_lengths: np.ndarray,
        encode_pieces: Callable[[list[str]], list[int]],
    ):
        self._cuts_by_pair = split_table.ravel()
        self._token_bytes = token_lengths
        self._encode_pieces = encode_pieces
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        split_types = self._cuts_by_pair[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[1:-1] = split_types == CUT_BETWEEN
        is_boundary[:-2] |= split_types == CUT_BEFORE
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = strings_from_utf8(data, boundaries)
        ids, lengths = zip(*map(self._ids_of, list(slabs(pieces)) or [pieces]))
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths))[
                np.searchsorted(boundaries, offsets)
            ],
        )

    def _ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``pieces`` and the token count of each piece."""
        pieces = pieces.dictionary_encode()
        cache_indices = self._numbers_of(pieces.dictionary)
        dict_indices = pieces.indices.to_numpy().astype(np.intp)
        starts = self._ids.offsets[cache_indices]
        lengths = (self._ids.offsets[cache_indices + 1] - starts).take(dict_indices)
        return self._ids.values.take(spans(starts.take(dict_indices), lengths)), lengths

    def _forget(self) -> None:
        """Clear the cache. Every slot then points to entry 0, an empty sentinel that matches no piece."""
        self._known, self._ids, self._slots = (
            _RaggedBuffer(np.uint8),
            _RaggedBuffer(np.uint32),
            np.zeros(1 << _SLOT_BITS, np.int32),
        )

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and inserting those found in neither slot."""
        if len(self._known) > _MAX_KNOWN_PIECES:
            self._forget()
        cached_pieces = strings_from_utf8(
            self._known.values, self._known.offsets[: len(self._known) + 1]
        )
        cache_indices = np.zeros(len(pieces), np.int64)
        misses = np.arange(len(pieces))
        slots = _hash_to_slots(pieces)
        for probe_slots in slots:
            cache_indices[misses] = candidates = self._slots[probe_slots[misses]]
            misses = misses[
                pc.not_equal(
                    cached_pieces.take(candidates), pieces.take(misses)
                ).to_numpy(zero_copy_only=False)
            ]
        primary_slots, secondary_slots = slots[:, misses]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._slots[
            np.where(self._slots[primary_slots], secondary_slots, primary_slots)
        ] = cache_indices[misses]
        self._remember(pieces.take(misses))
        return cache_indices

    def _remember(self, pieces: pa.Array) -> None:
        strings, (data, offsets) = pieces.to_numpy(
            zero_copy_only=False
        ).tolist(), utf8_bytes(pieces)
        batches = (
            strings[i : i + _PIECES_PER_CALL]
            for i in range(0, len(strings), _PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_pieces, batches)), np.uint32
        )
        self._known.extend(data, offsets[1:])
        # Tokens cover each piece exactly, so their cumulative byte lengths show where each piece's ids end.
        self._ids.extend(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), offsets[1:], side="right"
            ),
        )


class _RaggedBuffer:
    """A growable ragged array, stored as flat ``values`` delimited by ``offsets``. The first entry is empty."""

    def __init__(self, dtype: type):
        self.offsets = np.zeros(2, np.int64)
        self.values = np.zeros(0, dtype)
        self._n_runs = 1

    def __len__(self) -> int:
        return self._n_runs

    def extend(self, values: np.ndarray, end_offsets: np.ndarray) -> None:
        n_values = self.offsets[self._n_runs]
        self.values = _write_with_resize(self.values, n_values, values)
        self.offsets = _write_with_resize(
            self.offsets, self._n_runs + 1, n_values + end_offsets
        )
        self._n_runs += len(end_offsets)


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(array):
        array = np.pad(array, (0, end + end // 4 - len(array)))
    array[start:end] = values
    return array


def _hash_to_slots(pieces: pa.Array) -> np.ndarray:
    """Return two rows of slot indices, from a hash of each piece's length and its first and last eight bytes."""
    data, offsets = utf8_bytes(pieces)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = lengths.astype(np.uint64)
    excess_bits = 8 * np.maximum(8 - lengths, 0).astype(np.uint64)
    for positions in (starts, starts + np.maximum(lengths - 8, 0)):
        hashes = (
            hashes + (byte_windows[positions] << excess_bits >> excess_bits)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return np.array(
        [hashes >> 64 - _SLOT_BITS, hashes & (1 << _SLOT_BITS) - 1], np.intp
    )


def _build_safe_split_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a byte-pair lookup table of where text can be split so that both sides encode independently."""
    split_table = np.full((256, 256), NO_CUT, np.uint8)
    letters, punctuation, whitespace = (
        list(chars.encode())
        for chars in (string.ascii_letters, string.punctuation, "\t\n\r")
    )
    split_table[np.ix_(letters, punctuation + whitespace)] = split_table[
        np.ix_(punctuation, whitespace)
    ] = CUT_BETWEEN
    split_table[ord(" ")] = CUT_BEFORE
    split_table[ord(" "), list(_WHITESPACE_LEAD_BYTES)] = NO_CUT
    for token in added_tokens:
        for pair in pairwise(b" " + token):
            split_table[pair] = NO_CUT
    return split_table


def build_encoder(definition: str) -> TextEncoder:
    """Return the fastest encoder that gives exact results for the tokenizer."""
    return (
        PieceEncoder(definition)
        if is_plain_byte_bpe(json.loads(definition))
        else TextEncoder(definition)
    )
