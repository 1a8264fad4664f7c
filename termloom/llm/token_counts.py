"""Exact token counts without tokenizing, using a compiled transducer that processes all text chunks in parallel.

Each chunk is summarised as a map from entry state to exit state and number of tokens emitted. These maps
compose associatively, so a parallel prefix scan combines the chunks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from termloom.llm.columns import whole_text
from termloom.llm.tasks import WorkerCache, lengths_to_offsets, slabs, utf8_bytes
from termloom.llm.transducer import (
    END_BYTE,
    CountingTransducer,
    TransducerState,
    parse_tokenizer_rules,
)
from termloom.llm.vocabulary import read_tokenizer

CHUNK_BYTES = 128

_CHUNKS_PER_SCAN = 8192
_LOOKBACK_BYTES = 24

# A chunk index and a state id are packed into one integer key.
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the ``tokenizers`` library produces for the full ``text``.

    The tokenizer file must define plain byte-level BPE. No BOS or EOS tokens are added, and a special token's string
    in a text counts as one token. Null and empty texts count as 0. Rows are counted independently and without a
    shuffle, so duplicates are kept and empty input gives empty output. Other columns are preserved, and an existing
    ``n_tokens`` is replaced. A very long text needs up to about eight times its size in memory.
    """
    transducer_cache = WorkerCache(
        docs.sparkSession,
        CountingTransducer,
        parse_tokenizer_rules(read_tokenizer(tokenizer_file)),
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    count_tokens_per_text(transducer_cache.get(), batch, chunk_bytes)
                    for batch in slabs(texts)
                ]
            )
        )

    return docs.withColumn("n_tokens", token_count(whole_text()))


def count_tokens_per_text(
    transducer: CountingTransducer, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Count each text's tokens. Texts are padded to whole chunks with ``END_BYTE`` and scanned as one sequence."""
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    n_chunks = lengths // chunk_bytes + 1
    text_and_pad_lengths = np.column_stack(
        [lengths, n_chunks * chunk_bytes - lengths]
    ).ravel()
    is_text = np.repeat(np.tile([True, False], len(lengths)), text_and_pad_lengths)
    chunks = np.full(len(is_text), END_BYTE, np.uint8)
    chunks[is_text] = data
    chunks = chunks.reshape(-1, chunk_bytes)

    state = TransducerState()
    cumulative_counts = [np.zeros(1, np.int64)]
    for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        transducer.trim()
        targets, counts, final_states = _build_state_maps(
            transducer, chunks[start : start + _CHUNKS_PER_SCAN], state
        )
        compose_prefixes(targets, counts)
        state = transducer.states[final_states[targets[-1, 0]]]
        cumulative_counts.append(cumulative_counts[-1][-1] + counts[:, 0])
    return np.diff(np.concatenate(cumulative_counts)[lengths_to_offsets(n_chunks)])


def compose_prefixes(targets: np.ndarray, counts: np.ndarray) -> None:
    """Replace each chunk's map in place with the composition of all maps up to and including it, in O(log n) passes.

    Chunk ``i`` maps its ``j``-th entry state to entry ``targets[i, j]`` of the next chunk and emits ``counts[i, j]``.
    """
    stride = 1
    while stride < len(targets):
        prefix_targets = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prefix_targets, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], prefix_targets, axis=1)
        stride *= 2


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: TransducerState
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's ``targets`` and ``counts``, and the state ids that the last chunk's targets index into.

    Each map starts from one guessed entry state and is then extended to cover every exit state of the previous
    chunk. This always includes the true entry state, because the first chunk's entry state is known.
    """
    entries = np.arange(len(chunks)) << _STATE_BITS | _guess_entry_states(
        transducer, chunks, initial_state
    )
    states, token_counts = transducer.run(entries & _STATE_MASK, chunks)
    exits = np.arange(1, len(chunks) + 1) << _STATE_BITS | states
    extensions = _extend_state_maps(
        transducer, chunks, entries, exits[:-1][exits[:-1] != entries[1:]].tolist()
    )
    entries, exits, token_counts = np.hstack(
        [[entries, exits, token_counts], extensions]
    )

    keys, key_indices = np.unique(np.append(entries, exits), return_inverse=True)
    chunk_offsets = np.searchsorted(keys >> _STATE_BITS, np.arange(len(chunks) + 1))
    entry_columns, exit_columns = np.split(
        key_indices - chunk_offsets[keys[key_indices] >> _STATE_BITS], 2
    )
    targets, counts = np.zeros((2, len(chunks), entry_columns.max() + 1), np.int64)
    targets[entries >> _STATE_BITS, entry_columns] = exit_columns
    counts[entries >> _STATE_BITS, entry_columns] = token_counts
    return targets, counts, keys[chunk_offsets[-1] :] & _STATE_MASK


def _extend_state_maps(
    transducer: CountingTransducer,
    chunks: np.ndarray,
    guessed: np.ndarray,
    pending: list[int],
) -> np.ndarray:
    """Follow each ``pending`` entry until it reaches a known one, and return the entries, exits and token counts.

    In a long run, such as a line of dashes, a wrong guess never resynchronises. Results are therefore memoised by
    chunk bytes and state, so such a run takes one pass per state it cycles through rather than one per chunk.
    """

    def cache_key(key: int) -> tuple[bytes, int]:
        return chunks[key >> _STATE_BITS].tobytes(), key & _STATE_MASK

    visited = set(guessed.tolist())
    cache = {}
    transitions = []
    while pending:
        keys = np.array(pending)
        states, token_counts = transducer.run(
            keys & _STATE_MASK, chunks[keys >> _STATE_BITS]
        )
        cache.update(
            zip(map(cache_key, pending), zip(states.tolist(), token_counts.tolist()))
        )
        pending = []
        for key in keys.tolist():
            while key >> _STATE_BITS < len(chunks) and key not in visited:
                if (result := cache.get(cache_key(key))) is None:
                    pending.append(key)
                    break
                visited.add(key)
                next_key = ((key >> _STATE_BITS) + 1) << _STATE_BITS | result[0]
                transitions.append((key, next_key, result[1]))
                key = next_key
    return np.array(transitions, np.int64).reshape(-1, 3).T


def _guess_entry_states(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: TransducerState
) -> np.ndarray:
    """Guess each chunk's entry state from the last whole words of the previous chunk.

    The transducer's state rarely depends on more than the last word.
    """
    tails = chunks[:-1, -_LOOKBACK_BYTES:]
    before_first_space = (
        np.arange(tails.shape[1]) < np.argmax(tails == ord(" "), axis=1)[:, None]
    )
    start_states = np.full(len(tails), transducer.number(TransducerState()))
    return np.append(
        transducer.number(initial_state),
        transducer.run(start_states, np.where(before_first_space, END_BYTE, tails))[0],
    )
