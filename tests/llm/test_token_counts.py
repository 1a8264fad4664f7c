import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from termloom.llm.token_counts import (
    compose_prefixes,
    count_tokens_per_text,
    count_tokens,
)
from termloom.llm.transducer import CountingTransducer, parse_tokenizer_rules
from termloom.llm.vocabulary import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    library_ids,
    generate_tokenizer_edge_cases,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, sorted_rows


@pytest.fixture(scope="module")
def transducer() -> CountingTransducer:
    return CountingTransducer(parse_tokenizer_rules(read_tokenizer()))


def assert_counts_match_library(
    transducer: CountingTransducer, texts: list[str], chunk_bytes: int
) -> None:
    assert count_tokens_per_text(transducer, pa.array(texts), chunk_bytes).tolist() == [
        len(library_ids(text)) for text in texts
    ]


@pytest.mark.parametrize("chunk_bytes", [3, 16, 128])
def test_counts_are_independent_of_chunk_boundaries(transducer, chunk_bytes):
    assert_counts_match_library(
        transducer, generate_tokenizer_edge_cases(1500), chunk_bytes
    )


def test_character_classes_match_library(transducer):
    rng = random.Random(0)
    code_points = [
        *range(0x250),
        *rng.sample(range(0xD800), 1500),
        *rng.sample(range(0xE000, 0x20000), 1500),
    ]
    assert_counts_match_library(
        transducer,
        [f"a{chr(code_point)}'s  {chr(code_point)}1" for code_point in code_points],
        128,
    )


def test_counts_repeated_runs_where_state_depends_on_entire_prefix(transducer):
    units = ["a", " ", "\n", "=", "-", "0", "ab", "中", "<|endoftext|>", "'l"]
    assert_counts_match_library(
        transducer,
        [
            "x" * prefix_length + unit * 2003
            for unit in units
            for prefix_length in (0, 1)
        ],
        50,
    )


@pytest.mark.parametrize("unit", ["-", "=", "ab", "中"])
def test_long_repeated_run_takes_few_passes(transducer, monkeypatch, unit):
    original_run, passes = transducer.run, []
    monkeypatch.setattr(
        transducer,
        "run",
        lambda states, chunks: passes.append(len(states))
        or original_run(states, chunks),
    )
    assert_counts_match_library(transducer, ["See:\n" + unit * 200_001], 128)
    assert len(passes) <= 12


def test_counts_stay_correct_when_state_table_resets_mid_text():
    small_transducer = CountingTransducer(
        parse_tokenizer_rules(read_tokenizer()), max_states=10
    )
    assert_counts_match_library(
        small_transducer, ["".join(generate_tokenizer_edge_cases(1200))], 3
    )


def test_prefix_scan_matches_sequential_composition():
    targets, counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    state, total, expected = 2, 0, []
    for target, count in zip(targets, counts):
        state, total = target[state], total + count[state]
        expected.append((state, total))
    compose_prefixes(targets, counts)
    assert list(zip(targets[:, 2], counts[:, 2])) == expected


def test_counts_edge_case_rows_without_shuffle(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    counted = count_tokens(add_conflicting_columns(docs.union(docs), "n_tokens"))
    expected = [
        (doc_id, len(library_ids(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted_rows(counted.select("doc_id", "n_tokens")) == sorted(expected * 2)
    assert "Exchange" not in get_physical_plan(counted)
    assert_conflicting_columns_preserved(counted)
    assert rows(count_tokens(docs.limit(0))) == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The invalid bytes are synthetic test data.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert rows(count_tokens(invalid_df).select("n_tokens")) == [
        (len(library_ids("a�b")),)
    ]


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
