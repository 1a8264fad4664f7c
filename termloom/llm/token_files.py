"""Storage of token ids as range-coded, checksummed blocks.

A block contains whole documents and can be decoded independently. All numbers are little-endian:

| Bytes | Content |
| --- | --- |
| 4 | ``TLR1`` |
| 4, 4 | the document count and the vocabulary size |
| 8, 1, 4 per document | all ``doc_id`` values, then their null flags, then each document's token count |
| variable | the token ids, encoded by ``range_coder`` |
| 4 | the CRC-32 of all preceding bytes, continued over the decoded ids |
| 4 | the CRC-32 of all preceding bytes |

Blocks are stored as rows of uncompressed Parquet files, in document order. This lets Spark's commit protocol
handle executor loss on any file system, and lets a reader index the blocks without reading their contents.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from termloom.llm import range_coder
from termloom.llm.columns import whole_text
from termloom.llm.prefix_sums import prefix_sums
from termloom.llm.tasks import WorkerCache, lengths_to_offsets, iter_chunk_slices, slabs
from termloom.llm.vocabulary import TextEncoder, build_encoder, read_tokenizer
from termloom.operators.joins import broadcast_if_small
from termloom.sources.files import literal

BLOCK_TEXT_BYTES = 10 * 1024 * 1024

_MAGIC = b"TLR1"
_HEADER_FORMAT = "<4sII"
_BLOCK_SCHEMA = (
    "block_no int, first_doc_id long, last_doc_id long, n_tokens long, block binary"
)

# Keep row groups to one or two blocks, so a file can be split across read tasks.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def pack_block(
    doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray, n_ids: int
) -> bytes:
    """Serialise documents into one block. ``lengths`` gives the number of ``ids`` in each document."""
    body = b"".join(
        [
            struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids), n_ids),
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            pc.is_null(doc_ids).to_numpy(zero_copy_only=False).tobytes(),
            lengths.astype("<u4").tobytes(),
            range_coder.encode(ids, n_ids),
        ]
    )
    body += struct.pack(
        "<I", zlib.crc32(ids.astype("<u4", copy=False), zlib.crc32(body))
    )
    return body + struct.pack("<I", zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialise a block into ``doc_ids``, ``lengths`` and ``ids``. Raises ``ValueError`` if it is corrupt."""
    if (
        not block.startswith(_MAGIC)
        or struct.pack("<I", zlib.crc32(block[:-4])) != block[-4:]
    ):
        raise ValueError(
            "A token block is damaged: its bytes don't match their checksum"
        )
    body = block[:-8]
    _, n_docs, n_ids = struct.unpack_from(_HEADER_FORMAT, body)
    offset = struct.calcsize(_HEADER_FORMAT)
    columns = []
    for dtype in ("<i8", "?", "<u4"):
        columns.append(np.frombuffer(body, dtype, n_docs, offset).copy())
        offset += columns[-1].nbytes
    doc_ids, is_null, lengths = columns
    ids = range_coder.decode(body[offset:], int(lengths.sum()), n_ids).astype(
        "<u4", copy=False
    )
    if struct.pack("<I", zlib.crc32(ids, zlib.crc32(body))) != block[-8:-4]:
        raise ValueError("A token block is damaged: its ids don't match their checksum")
    return pa.array(doc_ids, mask=is_null), lengths.astype(np.int64), ids


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each document's full ``text``, append ``end_id``, and write the blocks to the new directory ``path``.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text. A block holds
    up to ``block_bytes`` of text, or a single longer document. A null or empty text produces only the end id,
    duplicate rows are kept, empty input produces a directory with no blocks, and other columns are ignored.
    """
    if end_id < 0:
        raise ValueError("end_id can't be negative")
    encoder_cache = WorkerCache(
        docs.sparkSession, build_encoder, read_tokenizer(tokenizer_file)
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"], block_bytes)
        )
        for block_no, chunk in enumerate(chunks):
            encoder = encoder_cache.get()
            doc_ids = chunk["doc_id"]
            ids, lengths = _encode_with_eos(encoder, chunk["text"], end_id)
            block = pack_block(doc_ids, lengths, ids, max(encoder.n_ids, end_id + 1))
            yield pa.record_batch(
                {
                    "block_no": pa.array([block_no], pa.int32()),
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "n_tokens": [len(ids)],
                    "block": [block],
                }
            )

    # The serial column is a tiebreaker that lets duplicate rows span partitions.
    sort_keys = ["doc_id", xxhash64("text"), "serial"]
    sorted_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        monotonically_increasing_id().alias("serial"),
    )
    sorted_df = sorted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df = sorted_df.select("doc_id", whole_text().alias("text"))
    blocks_df = sorted_df.mapInArrow(encode_blocks, _BLOCK_SCHEMA).withColumn(
        "part_no", spark_partition_id()
    )
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def _encode_with_eos(
    encoder: TextEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids with ``end_id`` after each text, and each text's token count including it."""
    encoded = [encoder.encode(chunk) for chunk in slabs(texts)]
    ids = np.concatenate(
        [np.insert(chunk_ids, offsets[1:], end_id) for chunk_ids, offsets in encoded]
    )
    return ids, np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each document that :func:`write_token_files` wrote to ``path``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers,
    ready for ``numpy.frombuffer``. A corrupt block fails the read.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"], batch["block"]):
                doc_ids, lengths, ids = unpack_block(block.as_py())
                offsets = lengths_to_offsets(lengths)
                buffers = [
                    None,
                    pa.py_buffer(offsets * ids.itemsize),
                    pa.py_buffer(ids),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                ).cast(pa.binary())
                starts = start.as_py() + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": lengths,
                        "ids": packed_ids,
                    }
                )

    block_keys = ["part_no", "block_no"]
    blocks_df = spark.read.schema(f"{_BLOCK_SCHEMA}, part_no int").parquet(
        literal(path)
    )
    starts_df = prefix_sums(
        blocks_df.select(*block_keys, "n_tokens"), block_keys, {"start": "n_tokens"}
    ).rows.drop("n_tokens")
    joined_df = blocks_df.join(broadcast_if_small(starts_df), block_keys).select(
        "start", "block"
    )
    return joined_df.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
