"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termloom import read_word_list
from termloom.settings import BATCH_BYTES
from termloom.sources.streams import replay_table
from termloom.sources.tables import Tables
from tests.support import configured, rows


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


def write_stream_input_files(table_path: str, input_dir: Path, n_files: int) -> str:
    records = pq.read_table(table_path)
    shuffled_indices = random.Random(0).sample(
        range(records.num_rows), records.num_rows
    )
    input_dir.mkdir()
    for i in range(n_files):
        pq.write_table(
            records.take(shuffled_indices[i::n_files]), input_dir / f"{i}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize(
    "n_files, batch_bytes, n_batches", [(1, 2**30, 3), (6, 2**30, 3), (6, 1000, 6)]
)
def test_table_is_replayed_in_bounded_micro_batches(
    spark, tables, tmp_path, n_files, batch_bytes, n_batches
):
    write_stream_input_files(
        tables.path("corpus_lines"), tmp_path / "corpus_lines.parquet", n_files
    )
    with configured(spark, {BATCH_BYTES.key: batch_bytes}):
        source = replay_table(
            Tables(spark, str(tmp_path)),
            "corpus_lines",
            f"{tmp_path}/staging",
            n_batches=3,
        )
    batch_sizes = []
    writer = source.writeStream.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    ).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).start().awaitTermination()
    assert len(batch_sizes) == n_batches
    assert sum(batch_sizes) == tables.read("corpus_lines").count()
    assert (tmp_path / "staging").exists() == (n_files == 1)
