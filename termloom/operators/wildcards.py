"""Wildcard and prefix search, with patterns expanded against the dictionary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    greatest,
    left,
    length,
    lit,
    position,
    row_number,
    sequence,
    split,
    stack,
    struct,
    substr,
    transform,
    when,
)

from termloom.functions.numbers import BITS_PER_LONG, bit_mask, integer_divide, total
from termloom.functions.text import extract_wildcard_terms
from termloom.operators.joins import attach
from termloom.operators.word_lists import drop_words, fetch_words
from termloom.workspace import materialize

_NGRAM_LENGTH = 3


def match_wildcards(
    postings: DataFrame,
    dictionary: DataFrame,
    searches: DataFrame,
    stopwords: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that match every pattern in ``terms`` and no pattern in ``excluded_terms``.

    ``*`` matches zero or more letters. A pattern without a wildcard is ignored if it is a stop word, and is treated
    as a prefix if it isn't in the ``dictionary``. ``n_words`` counts a document's distinct words that match a
    required pattern, and ``n_hits`` counts their occurrences. A pattern may expand to any number of words.
    """
    patterns = _parse_search_patterns(searches, dictionary, stopwords)
    expansions = expand_patterns(patterns.select("pattern").distinct(), dictionary)

    # Encode the required patterns that a word matches as a bitmask, so each posting is joined only once per search.
    slot = col("slot")
    mask_names = [
        f"mask{i}"
        for i in range((patterns.agg(F.max(slot)).first()[0] or 0) // BITS_PER_LONG + 1)
    ]
    bits = [
        when(integer_divide(slot, BITS_PER_LONG) == i, bit_mask(slot)).otherwise(0)
        for i in range(len(mask_names))
    ]
    terms = (
        attach(expansions, patterns, "pattern")
        .groupBy("search_id", "word")
        .agg(
            F.max("n_required").alias("n_required"),
            bool_or(slot.isNull()).alias("is_banned"),
            *(bit_or(bit).alias(name) for bit, name in zip(bits, mask_names)),
        )
    )
    terms = materialize(terms)
    doc_stats = (
        attach(fetch_words(postings, terms), terms, "word")
        .groupBy("search_id", "doc")
        .agg(
            count("*").alias("n_words"),
            total("tf").alias("n_hits"),
            (
                sum(bit_count(bit_or(name)) for name in mask_names)
                == F.max("n_required")
            ).alias("is_complete"),
            bool_or("is_banned").alias("is_banned"),
        )
    )
    return doc_stats.filter(col("is_complete") & ~col("is_banned")).select(
        "search_id", "doc", "n_words", "n_hits"
    )


def expand_patterns(patterns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return a ``pattern, word`` row for every dictionary word that matches a pattern.

    Candidates are found by joining on an n-gram: up to three characters of the pattern's longest literal segment,
    counting the start and end boundary markers as characters.
    """
    segments = split(_add_boundary_markers("pattern"), r"\*")
    longest = array_max(
        transform(
            segments, lambda segment: struct(length(segment), segment.alias("part"))
        )
    )["part"]
    pattern_ngrams = materialize(
        patterns.select("pattern", left(longest, lit(_NGRAM_LENGTH)).alias("gram"))
    )
    ngram_sizes = pattern_ngrams.agg(collect_set(length("gram"))).first()[0] or [
        _NGRAM_LENGTH
    ]

    def extract_ngrams(size: int) -> Column:
        starts = sequence(lit(1), length("marked") - size + 1)
        return transform(starts, lambda start: substr("marked", start, lit(size)))

    words = dictionary.select("word", _add_boundary_markers("word").alias("marked"))
    words = words.select(
        "word",
        explode(array_distinct(concat(*map(extract_ngrams, ngram_sizes)))).alias(
            "gram"
        ),
    )
    return (
        attach(words, pattern_ngrams, "gram")
        .filter(_fits(col("word"), col("pattern")))
        .select("pattern", "word")
    )


def _parse_search_patterns(
    searches: DataFrame, dictionary: DataFrame, stopwords: DataFrame | None
) -> DataFrame:
    """Return ``search_id, pattern, slot, n_required``. Slots start at 0; excluded patterns have nulls in the last two."""
    clauses = stack(lit(2), lit(True), "terms", lit(False), "excluded_terms").alias(
        "is_required", "typed"
    )
    terms = searches.select("search_id", clauses).withColumn(
        "word", explode(array_distinct(extract_wildcard_terms("typed")))
    )
    has_wildcard = col("word").contains("*")
    terms = materialize(
        terms.filter(has_wildcard).unionByName(
            drop_words(terms.filter(~has_wildcard), stopwords)
        )
    )

    indexed_words = fetch_words(dictionary, terms).select(
        "word", lit(True).alias("is_indexed")
    )
    pattern = when(has_wildcard | col("is_indexed"), col("word")).otherwise(
        concat("word", lit("*"))
    )
    clause_window = Window.partitionBy("search_id", "is_required")
    return materialize(
        terms.join(indexed_words, "word", "left").select(
            "search_id",
            pattern.alias("pattern"),
            when(
                col("is_required"), row_number().over(clause_window.orderBy("word")) - 1
            ).alias("slot"),
            when(col("is_required"), count("*").over(clause_window)).alias(
                "n_required"
            ),
        )
    )


def _add_boundary_markers(column: str) -> Column:
    return concat(lit("^"), column, lit("$"))


def _fits(word: Column, pattern: Column) -> Column:
    """Test a word against a wildcard pattern. Matching each literal segment at its leftmost position avoids backtracking."""
    segments = split(pattern, r"\*+")
    prefix = element_at(segments, 1)
    suffix = element_at(segments, -1)
    inner_segments = F.slice(segments, 2, greatest(F.size(segments) - 2, lit(0)))

    def advance_past_segment(start: Column, segment: Column) -> Column:
        return when(
            (match_pos := position(segment, word, start)) > 0,
            match_pos + length(segment),
        )

    next_pos = aggregate(inner_segments, length(prefix) + 1, advance_past_segment)
    is_match = (
        word.startswith(prefix)
        & word.endswith(suffix)
        & (next_pos <= length(word) - length(suffix) + 1)
    )
    return when(F.size(segments) == 1, word == pattern).otherwise(is_match)
