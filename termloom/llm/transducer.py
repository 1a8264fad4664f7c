"""A byte-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

The transducer is the product of three machines in a row. The first holds back bytes that may be an unfinished
character or special token. The second cuts characters into pieces as the tokenizer's split pattern does. The
third holds back the end of the open piece, as far as later bytes could still change its merges. Every
transition is annotated with the number of tokens that it makes certain.

The states are finite but far too many to list, so a transition is compiled when text first takes it.
"""

import codecs
import json
from functools import lru_cache
from itertools import accumulate, pairwise, permutations
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from termloom.llm.vocabulary import is_plain_byte_bpe

# End-of-text sentinel. This byte never occurs in UTF-8, and is a no-op in the start state.
END_BYTE = 0xFF

# Contraction suffixes that the byte-level BPE split pattern treats as separate pieces.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Character classes, each represented by one of its characters. A closed piece can't be extended.
_LETTER = "a"
_NUMBER = "1"
_SYMBOL = "!"
_SPACE = " "
_CLOSED = ""

# A table entry packs the next state's id above this many bits of token count. 0 means not yet compiled.
_COUNT_BITS = 10

# Each state uses about 1 KB of memory.
_MAX_STATES = 250_000


class TransducerState(NamedTuple):
    """The combined state of the three state machines."""

    unread: bytes = b""
    piece_class: str = _CLOSED
    uncut: str = ""
    unmerged: bytes = b""


class PreTokenizer:
    """Finds special tokens and splits the text between them into pieces that merges can't cross."""

    def __init__(self, special_tokens: list[bytes]):
        if any(inner in outer for inner, outer in permutations(special_tokens, 2)):
            raise ValueError("A special token that holds another one can't be compiled")
        self._specials = special_tokens
        self._openings = {
            token[:length] for token in special_tokens for length in range(len(token))
        } | {b""}
        self._pattern = ByteLevel(add_prefix_space=False)
        self._class_of = lru_cache(maxsize=None)(self._classify)

    def read(self, buffer: bytes, byte: int) -> tuple[str, bytes, bool]:
        """Consume ``byte`` and return the decoded text, the remaining buffer, and whether a special token ended."""
        if byte == END_BYTE:
            return buffer.decode(errors="surrogateescape"), b"", False
        buffer += bytes([byte])
        for token in self._specials:
            if buffer.endswith(token):
                return (
                    buffer.removesuffix(token).decode(errors="surrogateescape"),
                    b"",
                    True,
                )
        prefix_start = next(
            i for i in range(len(buffer) + 1) if buffer[i:] in self._openings
        )
        text, n_consumed = codecs.utf_8_decode(
            buffer[:prefix_start], "surrogateescape", prefix_start < len(buffer)
        )
        return text, buffer[n_consumed:], False

    def cut(
        self, piece_class: str, text: str, is_last: bool
    ) -> tuple[list[str], str, str]:
        """Split ``text`` and return the pieces, the last piece's class, and the remainder that needs more input.

        The first piece continues the current piece, whose class is ``piece_class``.
        """
        pieces = [""]
        while text and (step := self._next_move(piece_class, text, is_last)):
            length, piece_class, starts_piece = step
            if starts_piece:
                pieces.append("")
            pieces[-1] += text[:length]
            text = text[length:]
        if (
            is_last
            or piece_class == _CLOSED
            or (text and self._class_of(text[0]) != piece_class)
        ):
            return [*pieces, ""], _CLOSED, text
        return pieces, piece_class, text

    def _next_move(
        self, piece_class: str, text: str, is_last: bool
    ) -> tuple[int, str, bool] | None:
        """Return the number of characters to consume, their piece's class, and whether they start a new piece.

        Returns ``None`` if more lookahead is needed.
        """
        first_class = self._class_of(text[0])
        if first_class == _SPACE:
            if len(text) == 1 and not is_last:
                return None
            if len(text) == 1 or self._class_of(text[1]) == _SPACE:
                return 1, _SPACE, piece_class != _SPACE
            return (
                (2, self._class_of(text[1]), True)
                if text[0] == " "
                else (1, _CLOSED, True)
            )
        if first_class == piece_class:
            return 1, first_class, False
        for contraction in _CONTRACTIONS:
            if text.startswith(contraction):
                return len(contraction), _CLOSED, True
            if contraction.startswith(text) and not is_last:
                return None
        return 1, first_class, True

    def _classify(self, character: str) -> str:
        """Classify a character with the tokenizer's own pattern, whose Unicode version may differ from Python's."""
        if "\ud800" <= character <= "\udfff":
            return _SYMBOL
        classes = (_LETTER, _NUMBER, _SYMBOL)
        return next(
            (
                c
                for c in classes
                if len(self._pattern.pre_tokenize_str(c + character)) == 1
            ),
            _SPACE,
        )


class BpeMerger:
    """Applies BPE merges and determines which tokens of an incomplete piece are already final."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._openings = {
            token[:length] for token in tokens for length in range(len(token))
        } | {b""}
        self.token_ends = lru_cache(maxsize=1 << 16)(self._token_ends)

    def settle(self, piece: bytes) -> tuple[int, bytes]:
        """Return the number of leading tokens of ``piece`` that later bytes can't change, and the remaining bytes.

        The token covering the next byte must start at a suffix of the piece that is a prefix of some token, and
        the bytes before a token boundary are merged independently. The leading tokens common to all such
        boundaries are therefore final.
        """
        starts = (i for i in range(len(piece) + 1) if piece[i:] in self._openings)
        final_ends = commonprefix([self.token_ends(piece[:start]) for start in starts])
        return len(final_ends), piece[max(final_ends, default=0) :]

    def _token_ends(self, piece: bytes) -> tuple[int, ...]:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        no_rank = float("inf")
        while (
            min_rank := min(
                ranks := [self._ranks.get(pair, no_rank) for pair in pairwise(parts)],
                default=no_rank,
            )
        ) < no_rank:
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(accumulate(map(len, parts)))


def _parse_byte_merges(spec: dict) -> list[tuple[bytes, bytes]]:
    """Parse the merges into bytes. The file encodes unprintable bytes as characters starting at U+0100."""
    alphabet = set(ByteLevel.alphabet())
    unprintable = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    return [
        tuple(token.translate(unprintable).encode("latin-1") for token in pair)
        for pair in pairs
    ]


def parse_tokenizer_rules(
    definition: str,
) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """Return a tokenizer file's special tokens and merges. Raises ``ValueError`` unless it is plain byte-level BPE."""
    spec = json.loads(definition)
    if not is_plain_byte_bpe(spec):
        raise ValueError(
            "Only byte-level BPE without a normalizer or further options can be compiled"
        )
    return [
        token["content"].encode() for token in spec["added_tokens"]
    ], _parse_byte_merges(spec)


class CountingTransducer:
    """A transition table, indexed by state id and byte, for the rules from :func:`parse_tokenizer_rules`."""

    def __init__(
        self,
        rules: tuple[list[bytes], list[tuple[bytes, bytes]]],
        max_states: int = _MAX_STATES,
    ):
        special_tokens, merges = rules
        self._splitter = PreTokenizer(special_tokens)
        self._merger = BpeMerger(merges)
        self._max_states = max_states
        self._clear()

    def number(self, state: TransducerState) -> int:
        """Return the id of ``state``, assigning one if needed. Ids are valid until the next :meth:`trim`."""
        if state not in self._numbers:
            self._numbers[state] = len(self.states)
            self.states.append(state)
            if 256 * len(self.states) > len(self._table):
                self._table.resize(
                    256 * (len(self.states) + len(self.states) // 4), refcheck=False
                )
        return self._numbers[state]

    def trim(self) -> None:
        """Clear the table if it exceeds the state limit, to bound memory usage."""
        if len(self.states) > self._max_states:
            self._clear()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each row of ``chunks`` from its own start state, and return the final states and token counts."""
        states, counts = states.astype(np.uint32), np.zeros(len(states), np.uint32)
        for column in np.ascontiguousarray(chunks.T):
            table_indices = states << 8 | column
            entries = self._table.take(table_indices)
            if not entries.all():
                uncompiled = np.flatnonzero(entries == 0)
                for table_index in set(table_indices[uncompiled].tolist()):
                    self._compile(table_index)
                entries[uncompiled] = self._table.take(table_indices[uncompiled])
            states = entries >> _COUNT_BITS
            counts += entries & ((1 << _COUNT_BITS) - 1)
        return states.astype(np.int64), counts.astype(np.int64)

    def _clear(self) -> None:
        self.states: list[TransducerState | None] = [None]
        self._numbers: dict[TransducerState, int] = {}
        self._table = np.zeros(256, np.uint32)

    def _compile(self, table_index: int) -> None:
        state = self.states[table_index >> 8]
        byte = table_index & 0xFF
        text, unread, is_special = self._splitter.read(state.unread, byte)
        is_last = is_special or byte == END_BYTE
        pieces, piece_class, uncut = self._splitter.cut(
            state.piece_class, state.uncut + text, is_last
        )
        pieces = [piece.encode(errors="surrogateescape") for piece in pieces]
        pieces[0] = state.unmerged + pieces[0]
        count, unmerged = self._merger.settle(pieces.pop())
        count += is_special + sum(
            len(self._merger.token_ends(piece)) for piece in pieces
        )
        if count >> _COUNT_BITS:
            raise OverflowError(
                "These merges leave too many tokens undecided to be compiled"
            )
        entry = (
            self.number(TransducerState(unread, piece_class, uncut, unmerged))
            << _COUNT_BITS
            | count
        )
        self._table[table_index] = entry
