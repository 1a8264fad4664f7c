import os
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from termloom.llm import range_coder
from termloom.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from termloom.llm.vocabulary import PieceEncoder, build_encoder, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_tokenizer_edge_cases,
    add_conflicting_columns,
)
from tests.support import rows, table

RNG = np.random.default_rng(0)


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * len(range_coder.encode(ids, 1000)) / len(ids)


@pytest.mark.parametrize(
    "ids, n_ids",
    [
        (np.zeros(0, int), 5),
        (np.array([4]), 5),
        (np.zeros(3000, int), 1),
        (np.full(40_000, 50_256), 50_257),
        (RNG.integers(0, 200_000, 30_001), 200_000),
        (np.minimum(RNG.zipf(1.3, 100_000), 50_256), 50_257),
        (np.append(np.tile([7, 8, 9], 5000), RNG.integers(0, 10, 513)), 10),
    ],
)
def test_range_coder_round_trip(ids, n_ids):
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, n_ids), len(ids), n_ids), ids
    )


def test_range_coder_uses_each_context_order():
    skewed_ids = RNG.choice(4, 200_000, p=[0.5, 0.25, 0.125, 0.125])
    assert bits_per_id(skewed_ids) < 1.75 + 0.25
    first_order_ids = np.tile(RNG.permutation(999), 200)
    assert bits_per_id(first_order_ids) < 0.5
    second_order_ids = np.column_stack(
        [first_order_ids, np.full_like(first_order_ids, 999)]
    ).ravel()
    assert bits_per_id(second_order_ids) < 0.5


def test_detects_corruption_anywhere_in_block():
    block = pack_block(pa.array([5, None]), np.array([2, 1]), np.array([9, 2, 2]), 10)
    assert [part.tolist() for part in unpack_block(block)] == [
        [5, None],
        [2, 1],
        [9, 2, 2],
    ]
    # Simulate corruption by flipping one bit at each byte position.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupted in [*flipped_blocks, block[:-1], b""]:
        with pytest.raises(ValueError, match="damaged"):
            unpack_block(corrupted)


def test_piece_encoder_matches_whole_text_encoding(monkeypatch):
    monkeypatch.setattr("termloom.llm.vocabulary._MAX_KNOWN_PIECES", 4000)
    encoder = build_encoder(read_tokenizer())
    texts = pa.array(generate_tokenizer_edge_cases(4000))
    assert isinstance(encoder, PieceEncoder)
    for batch in (texts[i : i + 1000] for i in range(0, len(texts), 1000)):
        ids, offsets = encoder.encode(batch)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(library_ids, batch.to_pylist())
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, as_if_large, name):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    records = [
        (None, "no id"),
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a tie"),
        (50, "a tie"),
        (50, "z"),
    ]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, text string", records[::-1]), "start", "block"
    )
    write_token_files(docs, f"{tmp_path}/ids", 70_000, tokenizer_file, block_bytes=20)

    records = rows(docs.select("doc_id", "text").orderBy("doc_id", xxhash64("text")))
    ids = [[*library_ids(text, tokenizer_file), 70_000] for _, text in records]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(records, starts, ids)
    ]
    stored = rows(read_token_files(spark, f"{tmp_path}/ids"))
    decoded = [
        (*metadata, np.frombuffer(packed, "<u4").tolist())
        for *metadata, packed in stored
    ]
    assert sorted(decoded, key=lambda row: row[1]) == expected

    blocks = [
        block
        for part in sorted(tmp_path.glob("ids/part-*"))
        for block in pq.read_table(part)["block"]
    ]
    assert len(blocks) > 4
    assert [
        doc_id for block in blocks for doc_id in unpack_block(block.as_py())[0].tolist()
    ] == [doc_id for doc_id, _ in records]


def test_empty_input_writes_no_blocks(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/ids", 2)
    assert rows(read_token_files(spark, f"{tmp_path}/ids")) == []
