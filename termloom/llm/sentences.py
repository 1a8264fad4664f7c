"""Sentence splitting, and extraction of the words and stems in each sentence."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.tasks import (
    flatten_non_empty,
    lengths_to_offsets,
    flag_run_starts,
    iter_chunk_slices,
    spans,
    strings_from_utf8,
    utf8_bytes,
)

# A stem is a word with a suffix of up to five letters removed, so "idiot*" also matches "idiots" and "idiotic".
STEM_MARKER = "*"
_MAX_SUFFIX_LENGTH = 5
_MIN_STEM_LENGTH = 3

_IS_TERMINATOR_BYTE = np.isin(np.arange(256), list(b".!?"))
_IS_WHITESPACE_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CJK_TERMINATORS = [terminator.encode() for terminator in "。！？"]

# UTF-8 prefix and encoded length of the Latin-1, general and CJK punctuation characters.
_MULTIBYTE_PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class Sentences(NamedTuple):
    """Sentences in input order, each with its trimmed text, source row index and start offset in code points."""

    texts: pa.Array
    rows: np.ndarray
    starts: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split non-null texts into sentences, dropping blank segments.

    A sentence ends at a line break, a CJK terminator, or an ASCII terminator followed by whitespace.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data == ord("\n")) | (data == ord("\r"))
    is_boundary[1:-1] |= _IS_TERMINATOR_BYTE[data[:-1]] & _IS_WHITESPACE_BYTE[data[1:]]
    for terminator in _CJK_TERMINATORS:
        is_boundary[_occurrences(data, terminator) + len(terminator)] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = strings_from_utf8(data, boundaries)
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1

    char_offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
    segments = pc.utf8_ltrim_whitespace(segments)
    lengths = pc.utf8_length(segments).to_numpy()
    starts = (
        char_offsets[1:]
        - lengths
        - char_offsets[np.searchsorted(boundaries, offsets)][rows]
    )
    non_empty = lengths > 0
    return Sentences(
        pc.utf8_rtrim_whitespace(segments.filter(non_empty)),
        rows[non_empty],
        starts[non_empty],
    )


def iter_term_postings(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield sorted, distinct postings of lower-cased words and stems as ``rows, term_ids, terms`` for each chunk.

    The term ids index into ``terms``. If ``vocabulary`` is given, it is used as ``terms`` and other terms are ignored.
    """
    for chunk_slice in iter_chunk_slices(texts):
        words, rows = _words(texts[chunk_slice])
        words = words.dictionary_encode()
        forms, form_word_ids = _append_stems(words.dictionary)
        terms = forms.unique() if vocabulary is None else vocabulary
        term_ids = pc.index_in(forms, value_set=terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_ids >= 0)
        matched = matched[np.argsort(form_word_ids[matched], kind="stable")]

        word_ids = words.indices.to_numpy()
        n_matches = np.bincount(form_word_ids[matched], minlength=len(words.dictionary))
        term_ids = term_ids[matched][
            spans(lengths_to_offsets(n_matches)[word_ids], n_matches[word_ids])
        ]
        postings = np.sort(np.repeat(rows, n_matches[word_ids]) << 32 | term_ids)
        postings = postings[flag_run_starts(postings)]
        yield (postings >> 32) + chunk_slice.start, postings.astype(np.int32), terms


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    cleaned = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8)
    for prefix, length in _MULTIBYTE_PUNCTUATION.items():
        cleaned[_occurrences(data, prefix)[:, None] + np.arange(length)] = ord(" ")
    return flatten_non_empty(
        pc.ascii_split_whitespace(strings_from_utf8(cleaned, offsets).cast(pa.string()))
    )


def _append_stems(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words followed by their stems, and the index of each entry's source word."""
    forms = [words]
    word_ids = [np.arange(len(words))]
    lengths = pc.utf8_length(words).to_numpy()
    for suffix_length in range(_MAX_SUFFIX_LENGTH + 1):
        word_ids.append(np.flatnonzero(lengths - suffix_length >= _MIN_STEM_LENGTH))
        stems = pc.utf8_slice_codeunits(
            words.take(word_ids[-1]), 0, -suffix_length or None
        )
        forms.append(pc.binary_join_element_wise(stems, STEM_MARKER, ""))
    return pa.concat_arrays(forms), np.concatenate(word_ids)


def _occurrences(data: np.ndarray, pattern: bytes) -> np.ndarray:
    """Return the byte offsets of ``pattern``, an encoded character or a prefix of one, in valid UTF-8."""
    positions = np.flatnonzero(data == pattern[0])
    for offset, byte in enumerate(pattern[1:], 1):
        positions = positions[data[positions + offset] == byte]
    return positions
