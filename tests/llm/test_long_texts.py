"""Test that operators process a 20 MB text in full. It repeats a synthetic passage, so expected results are known."""

import random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, repeat

from termloom.llm.boosting import fit_trees
from termloom.llm.cross_tokenizer import TokenizerPair
from termloom.llm.decontamination import find_contamination
from termloom.llm.own_shingles import count_exclusive_shingles
from termloom.llm.quality import score_quality
from termloom.llm.token_counts import count_tokens
from termloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import align_tokens_by_bytes, prose
from tests.support import rows, table

PASSAGE = prose(random.Random(0), 170)
ENDING = "the very end"
N_REPEATS = 21_000


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    text = concat(repeat(lit(f"{PASSAGE} "), col("id").cast("int")), lit(ENDING))
    assert len(PASSAGE) * N_REPEATS > 20_000_000
    return spark.range(N_REPEATS, N_REPEATS + 1).select(
        col("id").alias("doc_id"), text.alias("text")
    )


@pytest.fixture(scope="module")
def aligned_sizes() -> tuple[int, ...]:
    passage, ending = align_tokens_by_bytes([PASSAGE, ENDING])
    return tuple(
        N_REPEATS * passage_count + ending_count
        for passage_count, ending_count in zip(passage[:4], ending)
    )


def test_filters_process_long_text_without_truncation(spark, docs):
    n_words = N_REPEATS * len(PASSAGE.split()) + 3
    result = find_contamination(
        docs, table(spark, "item_id long, text string", [(1, ENDING)])
    )
    assert rows(result.select("n_words", "n_hit")) == [(n_words, 3)]
    words = f"{PASSAGE} {PASSAGE} {ENDING}".lower().split()
    assert rows(count_exclusive_shingles(docs, 3).select("size")) == [
        (len(set(zip(words, words[1:], words[2:]))),)
    ]
    assert rows(
        score_quality(docs, fit_trees(np.zeros((0, 0)), np.zeros(0))).select("score")
    ) == [(0.5,)]


def test_long_text_tokens_are_counted_stored_and_aligned(
    spark, docs, aligned_sizes, tmp_path
):
    pair = TokenizerPair(spark)
    space_prefixed_docs = docs.withColumn("text", concat(lit(" "), "text"))
    assert rows(pair.align(pair.encode(docs), details=()).drop("doc_id")) == [
        aligned_sizes
    ]
    assert rows(count_tokens(space_prefixed_docs).select("n_tokens")) == [
        aligned_sizes[:1]
    ]
    write_token_files(space_prefixed_docs, f"{tmp_path}/tokens", end_id=2)
    assert rows(
        read_token_files(spark, f"{tmp_path}/tokens").select(col("n_tokens") - 1)
    ) == [aligned_sizes[:1]]
