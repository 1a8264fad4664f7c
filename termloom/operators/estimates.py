"""Approximate statistics that read less text or shuffle fewer rows than their exact equivalents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    count,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    log1p,
    octet_length,
    percentile_approx,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from termloom.functions.numbers import BITS_PER_LONG, bit_mask, integer_divide, total
from termloom.functions.text import extract_lowercase_words
from termloom.operators.counts import STOP_WORD_THRESHOLD, frequent_words, word_count
from termloom.operators.joins import attach
from termloom.operators.tokens import tokenize, posexplode_words
from termloom.operators.word_lists import keep_words
from termloom.workspace import materialize

# Sentinel for the whole corpus; no folder can have this name.
WHOLE_CORPUS = "/"
PERMILLES = (500, 750, 900, 990, 999, 1000)

# A HyperLogLog sketch of 2**15 registers has a standard error of 0.6%.
_CORPUS_SKETCH_BITS = 15

# Multiresolution bitmaps (Estan, Varghese and Fisk, 2003) of this size have a standard error of 1.6%.
_BITMAP_BITS = 12
_BITMAP_SIZE_BITS = 2**_BITMAP_BITS
_MAX_FILL_RATIO = 0.8

# Minimum sampling rate. The probability increases with row length and reaches 1 at _ALWAYS_SAMPLE_BYTES.
_SAMPLING_RATE = 0.4
_ALWAYS_SAMPLE_BYTES = 200
# An estimate is accepted if the allowed error is at least this many standard errors.
_SAFETY_FACTOR = 5

_QUANTILE_ACCURACY = 10_000


def estimate_index_size(lines: DataFrame) -> DataFrame:
    """Return the exact ``n_tokens`` and estimated ``n_words`` and ``n_postings``, per folder and overall.

    The text is read once and only sketches are shuffled; the overall row merges the folders' sketches.
    """
    tokens = lines.select(
        "folder", "doc", explode_outer(extract_lowercase_words("text")).alias("word")
    )
    distinct_keys = {"n_words": ["word"], "n_postings": ["word", "doc"]}

    def build_sketch(keys: list[str]) -> Column:
        return hll_sketch_agg(
            when(col("word").isNotNull(), xxhash64(*keys)), _CORPUS_SKETCH_BITS
        )

    sketches = [build_sketch(keys).alias(name) for name, keys in distinct_keys.items()]
    per_folder = materialize(
        tokens.groupBy("folder").agg(count("word").alias("n_tokens"), *sketches)
    )
    overall = per_folder.agg(
        lit(WHOLE_CORPUS), total("n_tokens"), *map(hll_union_agg, distinct_keys)
    )
    return per_folder.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in distinct_keys}
    )


def estimate_document_frequencies(tokens: DataFrame) -> DataFrame:
    """Return each word's exact ``freq`` and estimated document frequency, ``n_docs``.

    Each document sets one bit in one of the word's bitmaps, where each ``level`` receives half as many
    documents as the previous one. The estimate comes from the unsaturated levels. Unlike sketch
    objects, these bitmaps stay in Spark's code-generated hash aggregation regardless of vocabulary size.
    """
    posting_hash = col("mark")
    level_bits = shiftrightunsigned(posting_hash, _BITMAP_BITS)
    level = bit_count(level_bits.bitwiseAND(-level_bits) - 1).alias("level")
    cell = integer_divide(
        posting_hash.bitwiseAND(_BITMAP_SIZE_BITS - 1), BITS_PER_LONG
    ).alias("cell")
    hashed = tokens.select("word", xxhash64("word", "doc").alias("mark"))
    cells = hashed.groupBy("word", level, cell).agg(
        count("*").alias("freq"), bit_or(bit_mask(posting_hash)).alias("bits")
    )

    by_level = cells.repartition("word").groupBy("word", "level")
    bitmaps = by_level.agg(
        F.sum("freq").alias("freq"),
        (F.sum(bit_count("bits")) / _BITMAP_SIZE_BITS).alias("fill"),
    )
    base_level = F.max(
        when(col("fill") > _MAX_FILL_RATIO, col("level") + 1).otherwise(0)
    )
    with_base = bitmaps.withColumn("base", base_level.over(Window.partitionBy("word")))
    level_estimate = when(
        col("level") >= col("base"),
        -_BITMAP_SIZE_BITS * log1p(-col("fill")) * 2 ** col("base"),
    )
    estimates = with_base.groupBy("word").agg(
        F.sum("freq").alias("freq"),
        F.round(F.sum(level_estimate)).cast("long").alias("n_docs"),
    )
    return estimates.withColumn("n_docs", least("n_docs", "freq"))


def estimate_stop_words(
    corpus: DataFrame,
    row_key: Sequence[Column | str],
    threshold: int = STOP_WORD_THRESHOLD,
    max_error: float = 0.15,
) -> DataFrame:
    """Return the words whose estimated ``freq`` is above ``threshold``, tokenizing only a sample of the rows.

    Rows are sampled by hashing ``row_key``, so the sample doesn't depend on the storage layout. Rows with equal
    keys are duplicates: they are sampled together, with a probability that increases with their count. The sample
    also gives a margin of error for each estimate. Bursty words, whose relative error might exceed
    ``max_error``, are counted exactly in a second pass; usually there are none.
    """
    hashed = corpus.select(xxhash64(*row_key).alias("draw"), "text")
    duplicate_counts = materialize(
        hashed.groupBy("draw").agg(count("*").alias("copies")).filter(col("copies") > 1)
    )
    hashed = attach(hashed, duplicate_counts, "draw", "left").fillna({"copies": 1})
    total_bytes = octet_length("text") * col("copies")
    probability = least(
        greatest(total_bytes / _ALWAYS_SAMPLE_BYTES, lit(_SAMPLING_RATE)), lit(1.0)
    )
    sample = hashed.filter(col("draw") / 2.0**64 + 0.5 <= probability)
    estimates = _estimate_weighted_counts(
        sample.select("text", "copies", (1 / probability).alias("weight"))
    )
    candidates = materialize(
        estimates.filter(col("freq") + 2 * col("doubt") > threshold)
    )
    within_tolerance = col("doubt") <= max_error * greatest("freq", lit(threshold))
    counts = candidates.filter(within_tolerance).drop("doubt")
    if not candidates.filter(~within_tolerance).isEmpty():
        counts = counts.unionByName(
            keep_words(
                word_count(tokenize(corpus)), candidates.filter(~within_tolerance)
            )
        )
    return frequent_words(counts, threshold)


def estimate_length_quantiles(
    stats: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of the posting list length, ``n_docs``, at the given permilles. The maximum is exact."""
    fractions = [permille / 1000 for permille in permilles]
    quantiles = stats.agg(
        percentile_approx("n_docs", fractions, _QUANTILE_ACCURACY).alias("n_docs")
    )
    labelled = quantiles.withColumn(
        "permille", lit(list(permilles)).cast("array<long>")
    )
    return labelled.select(inline(arrays_zip("permille", "n_docs")))


def _estimate_weighted_counts(sample: DataFrame) -> DataFrame:
    """Estimate each word's ``freq`` and margin of error (``doubt``) from rows that each represent ``weight`` rows.

    A row and its duplicates (``copies``) add to the variance in proportion to their squared count of the word. The
    square is summed as 1 + 3 + 5 + ... over the occurrences, which avoids grouping by row. Weights are summed in
    integer thousandths, so that estimates don't depend on summation order.
    """
    tokens = posexplode_words(
        sample.select(
            "weight",
            "copies",
            sort_array(extract_lowercase_words("text")).alias("words"),
        )
    )
    weight = col("weight")
    occurrence_index = col("index") + 1 - array_position("words", col("word"))
    variance = total(
        when(
            weight > 1,
            weight * (weight - 1) * (2 * occurrence_index + 1) * col("copies"),
        )
    )
    freq = integer_divide(F.sum((weight * 1000).cast("long")), 1000)
    return tokens.groupBy("word").agg(
        freq.alias("freq"), (_SAFETY_FACTOR * sqrt(variance)).alias("doubt")
    )
