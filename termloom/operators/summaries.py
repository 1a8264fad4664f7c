"""Count-min sketches and Bloom filters: compact, persistable approximations with one-sided error."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from termloom.functions.numbers import bit_mask
from termloom.operators.joins import attach
from termloom.workspace import materialize

# Count-min sketch (Cormode and Muthukrishnan, 2005). The probability of overestimating by more than
# tokens * e / width is below e ** -depth.
SKETCH_DEPTH = 4
SKETCH_WIDTH = 2**15

# Split-block Bloom filter (Putze, Sanders and Singler, 2007). A word sets one bit in each 64-bit
# lane of one block. At 16 bits or more per word, the false positive rate is about 0.1%.
FILTER_LANES = tuple(f"lane_{lane}" for lane in range(8))
_WORDS_PER_BLOCK = 32
_BITS_PER_LANE_HASH = 6


def build_count_min_sketches(counts: DataFrame, group_col: str) -> DataFrame:
    """Build a count-min sketch per group from full or partial counts, with one row per non-zero ``cell``.

    Each sketch has at most ``SKETCH_DEPTH * SKETCH_WIDTH`` rows. Sketches are merged by summing their cells.
    """
    return (
        counts.select(group_col, _explode_sketch_cells(), "freq")
        .groupBy(group_col, "cell")
        .agg(F.sum("freq").alias("freq"))
    )


def estimate_counts(sketches: DataFrame, words: DataFrame) -> DataFrame:
    """Estimate each word's ``freq`` across all sketches. Never underestimates; large overestimates are rare."""
    merged = sketches.groupBy("cell").agg(F.sum("freq").alias("freq"))
    cell_counts = (
        words.select("word", _explode_sketch_cells())
        .join(broadcast(merged), "cell", "left")
        .fillna({"freq": 0})
    )
    return cell_counts.groupBy("word").agg(F.min("freq").alias("freq"))


def build_document_bloom_filters(postings: DataFrame) -> DataFrame:
    """Build a Bloom filter of each document's words, with one row per 512-bit block.

    The block count is a power of two sized to the document's vocabulary, so all documents have the same
    false positive rate and a large document is stored as many small rows.
    """
    word_hashes = materialize(postings.select("doc", xxhash64("word").alias("key")))
    exponent = greatest(ceil(log2(count("*") / _WORDS_PER_BLOCK)), lit(0))
    filter_sizes = materialize(
        word_hashes.groupBy("doc").agg(
            F.pow(lit(2), exponent).cast("long").alias("n_blocks")
        )
    )
    positions = _add_bloom_filter_positions(attach(word_hashes, filter_sizes, "doc"))
    return positions.groupBy("doc", "n_blocks", "block").agg(
        *(bit_or(lane).alias(lane) for lane in FILTER_LANES)
    )


def shortlist_documents(filters: DataFrame, required_words: DataFrame) -> DataFrame:
    """Return ``search_id, doc`` for each document whose Bloom filter matches all required words of a search."""
    max_blocks = filters.agg(F.max("n_blocks")).first()[0] or 1
    filter_sizes = lit(
        [2**exponent for exponent in range(max_blocks.bit_length())]
    ).cast("array<long>")
    hashed_words = required_words.withColumn("key", xxhash64("word"))
    probes = _add_bloom_filter_positions(
        hashed_words.select("key")
        .distinct()
        .withColumn("n_blocks", explode(filter_sizes))
    )
    probes = materialize(
        probes.withColumnsRenamed({lane: f"probe_{lane}" for lane in FILTER_LANES})
    )

    might_contain = reduce(
        operator.and_,
        (col(lane).bitwiseAND(col(f"probe_{lane}")) != 0 for lane in FILTER_LANES),
    )
    matches = (
        attach(filters, probes, ["n_blocks", "block"])
        .filter(might_contain)
        .select("doc", "key")
    )
    match_counts = (
        attach(matches, hashed_words, "key")
        .groupBy("search_id", "doc", "n_required")
        .count()
    )
    return match_counts.filter(col("count") == col("n_required")).select(
        "search_id", "doc"
    )


def _explode_sketch_cells() -> Column:
    cells = (
        row * SKETCH_WIDTH + pmod(xxhash64(lit(row), "word"), SKETCH_WIDTH)
        for row in range(SKETCH_DEPTH)
    )
    return explode(array(*cells)).alias("cell")


def _add_bloom_filter_positions(word_hashes: DataFrame) -> DataFrame:
    """Add each hashed word's ``block`` index and its bit mask for each lane."""
    lane_hash = xxhash64("key")
    lane_masks = {
        lane: bit_mask(shiftrightunsigned(lane_hash, index * _BITS_PER_LANE_HASH))
        for index, lane in enumerate(FILTER_LANES)
    }
    return word_hashes.withColumns({"block": pmod("key", "n_blocks"), **lane_masks})
