import pytest
from pyspark.sql.functions import col, when

from termloom.operators.compact_dictionary import (
    decode_dictionary,
    build_front_coded_blocks,
    lookup_ids_by_word,
    lookup_words_by_id,
)
from termloom.workspace import materialize
from tests.support import sorted_rows, table, make_words_df

WORDS = [
    "1:2",
    "car",
    "card",
    "care",
    "cat",
    "dog",
    "z" * 500,
    "z" * 501,
    "é\U0001f33fa",
    "é\U0001f33fb",
]


@pytest.fixture(scope="module")
def blocks(spark):
    return materialize(
        build_front_coded_blocks(
            table(spark, "word_id long, word string", enumerate(WORDS, 1)), size=4
        )
    )


def ids(spark, *word_ids):
    return table(spark, "word_id long", zip(word_ids))


def test_blocks_store_shared_prefix_length_and_suffix(blocks):
    assert sorted_rows(blocks) == [
        (0, 1, "1:2", 4, "0:1:2\t0:car\t3:d\t3:e"),
        (1, 5, "cat", 4, f"0:cat\t0:dog\t0:{'z' * 500}\t500:z"),
        (2, 9, WORDS[8], 2, f"0:{WORDS[8]}\t2:b"),
    ]
    assert sorted_rows(decode_dictionary(blocks)) == list(enumerate(WORDS, 1))


def test_lookup_by_word_and_by_id(spark, blocks, either_plan):
    missing_words = ["", "cas", "\U0001f33f"]
    result_df = lookup_ids_by_word(
        blocks, make_words_df(spark, *WORDS, *missing_words, "cat", None)
    )
    assert dict(sorted_rows(result_df)) == {
        word: word_id for word_id, word in enumerate(WORDS, 1)
    } | dict.fromkeys(missing_words)
    assert sorted_rows(lookup_words_by_id(blocks, ids(spark, *range(12)))) == list(
        enumerate([None, *WORDS, None])
    )


def test_lookup_decodes_only_matching_block(spark, blocks):
    # Deliberately corrupt all other blocks so that decoding any of them would fail.
    entries = when(col("block_no") == 1, col("entries")).otherwise("x:")
    corrupted_blocks = materialize(blocks.withColumn("entries", entries))
    assert sorted_rows(
        lookup_ids_by_word(corrupted_blocks, make_words_df(spark, "dog"))
    ) == [("dog", 6)]
    assert sorted_rows(lookup_words_by_id(corrupted_blocks, ids(spark, 5))) == [
        (5, "cat")
    ]
