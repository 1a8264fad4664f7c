"""Fuzzy word matching that uses blocking keys to avoid comparing all pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftright,
    substr,
    substring,
    when,
)

from termloom.functions.numbers import integer_divide
from termloom.operators.counts import rank_order
from termloom.operators.graphs import find_roots
from termloom.operators.joins import attach
from termloom.operators.ordering import SortedRows, top_per_group
from termloom.operators.word_lists import drop_words, keep_words
from termloom.workspace import materialize

_DIGEST_LENGTH = 64


def suggest_spellings(
    counts: DataFrame, words: DataFrame, max_distance: int = 2, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest words in ``counts`` by edit distance for each out-of-vocabulary word in ``words``.

    If a word is split into ``max_distance + 1`` substrings, ``max_distance`` edits leave at least one
    intact, shifted by at most ``max_distance``. Joining on substrings therefore finds every candidate.
    """
    counts = materialize(counts)
    unknown_words = drop_words(
        words.select("word"), materialize(keep_words(counts, words))
    ).toDF("typed")
    n_pieces = max_distance + 1
    piece_no = explode(sequence(lit(0), lit(max_distance)))
    offset = explode(sequence(lit(-max_distance), lit(max_distance)))
    start, end = (
        integer_divide((col("piece_no") + step) * col("length"), n_pieces).cast("int")
        for step in (0, 1)
    )

    pieces = counts.withColumn("length", length("word")).withColumn(
        "piece_no", piece_no
    )
    pieces = pieces.withColumn("piece", substring("word", start + 1, end - start))
    shifted_start = start + col("shift")
    probes = (
        unknown_words.withColumn("growth", offset)
        .withColumn("length", length("typed") + col("growth"))
        .withColumn("piece_no", piece_no)
        .withColumn("shift", offset)
        .filter((shifted_start >= 0) & (end + col("shift") <= length("typed")))
        .select(
            "typed",
            "length",
            "piece_no",
            substring("typed", shifted_start + 1, end - start).alias("piece"),
        )
    )
    candidates = attach(
        pieces, materialize(probes.distinct()), ["length", "piece_no", "piece"]
    )
    distances = candidates.select(
        "typed",
        "word",
        levenshtein("typed", "word", max_distance).alias("edits"),
        "freq",
    )
    matches = distances.filter(col("edits") > 0).distinct()
    suggestions = top_per_group(matches, ["typed"], ["edits", *rank_order()], k)
    distance = col("edits").cast("long").alias("distance")
    return suggestions.select(
        "typed", "place", col("word").alias("suggestion"), distance, "freq"
    )


def link_spelling_variants(counts: DataFrame, min_length: int = 5) -> DataFrame:
    """Link each word to its ``parent`` and to the root ``head_word``, which is ``depth`` links away.

    The parent is the most frequent word at edit distance 1, provided it is more frequent than the word itself.
    Two words are one edit apart if and only if they share a single-wildcard pattern, so each pattern's top-ranked
    word is a parent candidate for the rest. A pattern matches at most one word per letter, plus one with no letter.
    """
    ranked = materialize(
        SortedRows(counts.filter(length("word") >= min_length), rank_order()).numbered(
            "node"
        )
    )
    positions = ranked.select(
        "node", "word", explode(sequence(lit(0), 2 * length("word"))).alias("cut")
    )
    patterns = positions.select(
        "node", _wildcard_pattern(col("word"), col("cut")).alias("pattern")
    )
    candidates = patterns.select(
        "node", F.min("node").over(Window.partitionBy("pattern")).alias("best")
    )
    best_candidates = (
        candidates.filter(col("best") < col("node"))
        .groupBy("node")
        .agg(F.min("best").alias("best"))
    )

    words = ranked.select("node", "word", "freq")
    candidate_edges = attach(
        words.join(best_candidates, "node"),
        words.toDF("best", "parent_word", "parent_freq"),
        "best",
    )
    valid_edges = candidate_edges.filter(col("parent_freq") > col("freq"))
    parent_links = valid_edges.select(
        "node", col("best").alias("parent"), "parent_word"
    )
    forest = materialize(words.join(parent_links, "node", "left"))
    roots = attach(
        find_roots(forest),
        words.select("node", "word").toDF("root", "head_word"),
        "root",
    )
    return forest.join(roots, "node").select(
        "word", "freq", col("parent_word").alias("parent"), "head_word", "depth"
    )


def _wildcard_pattern(word: Column, position: Column) -> Column:
    """Return the word with ``?`` inserted (even positions) or substituted for a letter (odd positions).

    Long patterns are hashed, so an unusually long word adds rows to the shuffle but keeps them small.
    """
    prefix = left(word, shiftright(position, 1))
    suffix = substr(word, shiftright(position + 1, 1) + 1)
    pattern = concat(prefix, lit("?"), suffix)
    is_long = octet_length(word) + 1 - position % 2 > _DIGEST_LENGTH
    return when(is_long, sha2(pattern, 256)).otherwise(pattern)
