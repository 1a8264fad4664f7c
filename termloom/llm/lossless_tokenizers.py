"""Tokenizers that round-trip text byte for byte, so byte offsets can be computed from the token ids alone."""

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from termloom.llm.tasks import lengths_to_offsets
from termloom.llm.vocabulary import (
    CUT_BETWEEN,
    NO_CUT,
    PieceEncoder,
    PieceCache,
    is_plain_byte_bpe,
)

# SentencePiece's symbol for a space, and a probe string that its standard normalisation rules would change.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NORMALISATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\t\n "


class LosslessTokenizer(NamedTuple):
    """The bytes of each token id, and a function that encodes texts as a flat id array with per-text offsets.

    Nothing is added to the input, not even a leading space, and special token strings are encoded as plain text.
    """

    spellings: pa.Array
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids into the bytes of each text."""
        return concat_segments(self.spellings.take(ids), offsets)


def load_tokenizer(content: bytes) -> LosslessTokenizer:
    """From a ``tokenizers`` file of byte-level BPE, or a SentencePiece model that falls back on bytes.

    Raises ``ValueError`` for a tokenizer that drops or rewrites text.
    """
    return (
        _load_byte_level_bpe(json.loads(content))
        if content.startswith(b"{")
        else _load_sentencepiece(content)
    )


def concat_segments(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings in each segment delimited by ``offsets``, without copying the string data."""
    _, starts, data = strings.buffers()
    starts = np.frombuffer(starts, np.int32)[strings.offset + offsets]
    return pa.Array.from_buffers(
        strings.type, len(offsets) - 1, [None, pa.py_buffer(starts), data]
    )


def _load_byte_level_bpe(spec: dict) -> LosslessTokenizer:
    spec = {**spec, "added_tokens": []}
    if not is_plain_byte_bpe(spec):
        raise ValueError(
            "Only byte-level BPE without a normalizer or further options spells its text"
        )
    alphabet = set(ByteLevel.alphabet())
    vocabulary = spec["model"]["vocab"]
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(codepoint_to_byte).encode("latin-1")
    return LosslessTokenizer(
        pa.array(token_bytes), PieceEncoder(json.dumps(spec)).encode
    )


def _load_sentencepiece(content: bytes) -> LosslessTokenizer:
    model = SentencePieceProcessor(model_proto=content)
    token_ids = range(model.get_piece_size())
    preserves_text = (
        model.normalize(_NORMALISATION_PROBE)
        .replace(_SPACE_MARKER, " ")
        .endswith(_NORMALISATION_PROBE)
    )
    if not preserves_text or sum(map(model.is_byte, token_ids)) < 256:
        raise ValueError(
            "Only a SentencePiece model with byte fallback and no normalisation spells its text"
        )

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    token_bytes = list(map(decode_token, token_ids))
    token_lengths = np.array(list(map(len, token_bytes)))
    split_table = _build_split_table(token_bytes)
    separator = next(
        chr(byte)
        for byte in range(1, 128)
        if (split_table[byte, :128] & split_table[:128, byte] == CUT_BETWEEN).all()
    )

    def encode_pieces(pieces: list[str]) -> list[int]:
        """Encode all pieces in one call by prefixing each with a non-merging separator, then dropping its tokens."""
        ids = np.array(model.encode(separator + separator.join(pieces), num_threads=1))
        separator_offsets = lengths_to_offsets(
            [len(piece.encode()) + 1 for piece in pieces]
        )
        token_ends = np.cumsum(token_lengths[ids])
        token_ends -= token_ends[-1] - separator_offsets[-1]
        return ids[
            (token_ends > 0) & ~np.isin(token_ends - 1, separator_offsets)
        ].tolist()

    encode = PieceCache(split_table, token_lengths, encode_pieces).encode
    return LosslessTokenizer(
        pa.array(token_bytes),
        lambda texts: encode(pc.replace_substring(texts, _SPACE_MARKER, " ")),
    )


def _build_split_table(token_bytes: list[bytes]) -> np.ndarray:
    """Build a byte-pair table that allows a split between characters whose adjacent bytes occur together in no token."""
    split_table = np.full((256, 256), CUT_BETWEEN, np.uint8)
    split_table[:, 0x80:0xC0] = NO_CUT
    left_bytes, right_bytes = (
        b"".join(token[part] for token in token_bytes)
        for part in (slice(-1), slice(1, None))
    )
    split_table[list(left_bytes), list(right_bytes)] = NO_CUT
    return split_table
