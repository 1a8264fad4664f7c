"""Front-coded dictionary blocks: each word is stored as a suffix and the prefix length shared with the previous word.

The columns ``block_no, first_id, first_word`` form a sparse index, which a columnar scan reads without the entries.
A lookup by word or by id uses this index to locate a single block, and decodes only that block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lag,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    try_element_at,
    zip_with,
)

from termloom.functions.numbers import integer_divide
from termloom.operators.joins import attach, broadcast_if_small
from termloom.operators.ordering import SortedRows
from termloom.workspace import materialize

WORDS_PER_BLOCK = 32

# An entry is the shared prefix length, a colon and the suffix. Words never contain tabs.
_LENGTH_END, _ENTRY_END = ":", "\t"


def build_front_coded_blocks(
    dictionary: DataFrame, size: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Build ``block_no, first_id, first_word, n_words, entries`` from words with ``word_id`` 1..N in sort order."""
    block_words = dictionary.select(
        "word_id", "word", integer_divide(col("word_id") - 1, size).alias("block_no")
    )
    block_words = block_words.withColumn(
        "previous", lag("word").over(Window.partitionBy("block_no").orderBy("word_id"))
    )
    char_matches = zip_with(
        split("word", ""),
        split("previous", ""),
        lambda char, prev_char: char.eqNullSafe(prev_char),
    )
    block_words = block_words.withColumn(
        "shared", coalesce(array_position(char_matches, False) - 1, lit(0)).cast("int")
    )
    entry = concat_ws(_LENGTH_END, "shared", substr("word", col("shared") + 1)).alias(
        "entry"
    )
    return block_words.groupBy("block_no").agg(
        F.min("word_id").alias("first_id"),
        F.min("word").alias("first_word"),
        count("*").alias("n_words"),
        array_join(
            sort_array(collect_list(struct("word_id", entry)))["entry"], _ENTRY_END
        ).alias("entries"),
    )


def decode_dictionary(blocks: DataFrame) -> DataFrame:
    """Decode front-coded blocks into ``word_id, word`` rows."""

    def append_decoded_word(acc: Column, entry: Column) -> Column:
        prefix_digits = substring_index(entry, _LENGTH_END, 1)
        prefix = left(try_element_at(acc, lit(-1)), prefix_digits.cast("int"))
        return array_append(
            acc, concat_ws("", prefix, substr(entry, length(prefix_digits) + 2))
        )

    words = aggregate(
        split("entries", _ENTRY_END), array().cast("array<string>"), append_decoded_word
    )
    decoded = blocks.select("first_id", posexplode(words).alias("index", "word"))
    return decoded.select((col("first_id") + col("index")).alias("word_id"), "word")


def lookup_ids_by_word(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``word, word_id`` for each distinct ``word``; the id is null if the word is not in the dictionary."""
    return _lookup_entries(blocks, words, "word", "first_word")


def lookup_words_by_id(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``word_id, word`` for each distinct ``word_id``; the word is null if the id does not exist."""
    return _lookup_entries(blocks, ids, "word_id", "first_id")


def locate_blocks(
    blocks: DataFrame, lookup_keys: DataFrame, key_col: str, first_key_col: str
) -> DataFrame:
    """Map each distinct non-null key to the ``block_no`` that would contain it, or -1 if it precedes the first block.

    The keys are sorted together with the blocks' first keys, and a running count of the latter gives the block number.
    """
    block_starts = blocks.select(
        col(first_key_col).alias(key_col), lit(1).alias("opens")
    )
    merged = block_starts.union(
        lookup_keys.select(key_col).dropna().distinct().withColumn("opens", lit(0))
    )
    running_counts = SortedRows(merged, [key_col, desc("opens")]).with_totals(
        {"n_blocks": col("opens")}
    )
    return running_counts.filter(col("opens") == 0).select(
        key_col, (col("n_blocks") - 1).alias("block_no")
    )


def _lookup_entries(
    blocks: DataFrame, lookup_keys: DataFrame, key_col: str, first_key_col: str
) -> DataFrame:
    key_locations = materialize(
        locate_blocks(blocks, lookup_keys, key_col, first_key_col)
    )
    selected_blocks = blocks.join(
        broadcast_if_small(key_locations.select("block_no").distinct()),
        "block_no",
        "left_semi",
    )
    return attach(
        key_locations.select(key_col),
        materialize(decode_dictionary(selected_blocks)),
        key_col,
        "left",
    )
