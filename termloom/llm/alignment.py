"""Align two tokenizations of the same batch of texts using an as-of join on byte offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from termloom.llm.lossless_tokenizers import concat_segments
from termloom.llm.tasks import owners

# Separator after an id in serialized groups: within a side, between sides, between groups, or at the end.
_SEPARATORS = (",", "|", ";", "")
_SAME_SIDE, _OTHER_SIDE, _NEXT_GROUP, _LAST = range(len(_SEPARATORS))


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch: concatenated token ``ids``, document ``offsets``, and each token's end byte in ``ends``.

    For a slice of a single document, ``skipped`` is the number of tokens before the slice.
    """

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray
    skipped: int = 0

    @cached_property
    def frame(self) -> pd.DataFrame:
        """A DataFrame with each token's document index (``doc``) and start byte offset (``start``)."""
        starts = np.append(0, self.ends)[:-1]
        return pd.DataFrame(
            {"doc": owners(np.diff(self.offsets)), "start": starts}, copy=False
        )

    def stretch(self, start_byte: int, end_byte: int) -> "Tokens":
        """Slice the tokens of a single document between two byte offsets, both on token boundaries."""
        start, stop = np.searchsorted(self.ends, [start_byte, end_byte], side="right")
        return Tokens(
            self.ids[start:stop],
            np.array([0, stop - start]),
            self.ends[start:stop] - start_byte,
            start,
        )


class Alignment:
    """Links between overlapping tokens of ``a`` and ``b``, grouped at the token boundaries common to both.

    A link is a pair of token indices, stored in ``a_places`` and ``b_places``. Links are in text order, and
    ``link_offsets`` holds their document boundaries.
    """

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        a_to_b = _find_covering_tokens(a, b)
        b_to_a = _find_covering_tokens(b, a)
        # Two tokens overlap if one starts within the other. Pairs with the same start match in both directions.
        b_only = np.flatnonzero(a_to_b[b_to_a] != np.arange(len(b_to_a)))
        # Both indices are monotonic in text order, so sorting each side independently preserves the pairs.
        self.a_places = np.sort(
            np.append(np.arange(len(a_to_b)), b_to_a[b_only]), kind="stable"
        )
        self.b_places = np.sort(np.append(a_to_b, b_only), kind="stable")
        self.link_offsets = np.searchsorted(self.a_places, a.offsets)

    @cached_property
    def closing_links(self) -> np.ndarray:
        """The index of the last link in each group."""
        return np.flatnonzero(self.a.ends[self.a_places] == self.b.ends[self.b_places])

    def group_counts(self) -> np.ndarray:
        """Return the number of groups in each document."""
        return np.diff(np.searchsorted(self.closing_links, self.link_offsets))

    def id_pairs(self) -> np.ndarray:
        """Pack each link's two token ids into an int64, with the id from ``a`` in the high 32 bits."""
        return (
            self.a.ids[self.a_places].astype(np.int64) << 32 | self.b.ids[self.b_places]
        )

    def links(self) -> pa.ListArray:
        """Return each document's links as pairs of token positions within that document."""
        link_counts = np.diff(self.link_offsets)
        positions = [
            (
                batch_indices - np.repeat(side.offsets[:-1], link_counts) + side.skipped
            ).astype(np.int32)
            for side, batch_indices in (
                (self.a, self.a_places),
                (self.b, self.b_places),
            )
        ]
        return pa.ListArray.from_arrays(
            self.link_offsets, pa.StructArray.from_arrays(positions, ["a", "b"])
        )

    def groups(self, id_strings: pa.Array) -> pa.Array:
        """Format each document's groups as ``a1,a2|b1;a3|b2,b3``, using the :func:`build_id_strings` lookup table."""
        a_counts = self.a_places[self.closing_links] + 1
        b_counts = self.b_places[self.closing_links] + 1
        side_ends = np.column_stack(
            [a_counts + np.append(0, b_counts)[:-1], a_counts + b_counts]
        ).ravel()
        is_a = np.repeat(
            np.tile([True, False], len(a_counts)), np.diff(side_ends, prepend=0)
        )
        merged_ids = np.empty(len(is_a), np.int32)
        offsets = self.a.offsets + self.b.offsets
        merged_ids[is_a], merged_ids[~is_a] = self.a.ids, self.b.ids
        separator_codes = np.full(len(merged_ids), _SAME_SIDE, np.uint8)
        separator_codes[side_ends[::2] - 1], separator_codes[side_ends[1::2] - 1] = (
            _OTHER_SIDE,
            _NEXT_GROUP,
        )
        separator_codes[offsets[offsets > 0] - 1] = _LAST
        return concat_segments(
            id_strings.take(merged_ids * len(_SEPARATORS) + separator_codes), offsets
        )


def build_id_strings(n_ids: int) -> pa.Array:
    """Build a lookup table of every token id as a decimal string, once with each trailing separator."""
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(n_ids)
            for separator in _SEPARATORS
        ]
    )


def align_in_chunks(a: Tokens, b: Tokens, groups_per_chunk: int) -> Iterator[Alignment]:
    """Yield one alignment for the batch, or chunks of ``groups_per_chunk`` groups if it is a single long document."""
    if len(a.offsets) > 2 or len(a.ids) <= groups_per_chunk:
        yield Alignment(a, b)
        return
    split_points = a.ends[np.isin(a.ends, b.ends, kind="table")][:-1][
        groups_per_chunk::groups_per_chunk
    ].tolist()
    for start_byte, end_byte in pairwise([0, *split_points, a.ends[-1]]):
        yield Alignment(
            a.stretch(start_byte, end_byte), b.stretch(start_byte, end_byte)
        )


def _find_covering_tokens(left: Tokens, right: Tokens) -> np.ndarray:
    """For each ``left`` token, find the last ``right`` token in the same document that starts at or before it."""
    right_df = pd.DataFrame(
        {**right.frame, "place": np.arange(len(right.ids))}, copy=False
    )
    return pd.merge_asof(left.frame, right_df, on="start", by="doc")["place"].to_numpy(
        np.int64
    )
