"""Exact integer arithmetic and term-weighting formulas for text retrieval."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    lit,
    log,
    pmod,
    when,
)

# Standard BM25 parameters: term-frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

BITS_PER_LONG = 64


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def array_sum(counts: Column | str) -> Column:
    """Sum an array of integers."""
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(position, BITS_PER_LONG).cast("int")
    )


def idf(doc_freq: Column, corpus_docs: int) -> Column:
    """Compute the inverse document frequency of a term found in ``doc_freq`` of ``corpus_docs`` documents."""
    return log(lit(corpus_docs) / doc_freq)


def bm25(
    tf: Column,
    doc_freq: Column,
    doc_length: Column,
    corpus_docs: int,
    avg_doc_length: float,
) -> Column:
    """Compute one term's contribution to the BM25 score of a document with ``doc_length`` words."""
    idf_weight = log(1 + (corpus_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * doc_length / avg_doc_length)
    return idf_weight * (BM25_K1 + 1) * tf / (tf + length_norm)


def keyness(
    freq: Column, other_freq: Column, size: Column, other_size: Column
) -> Column:
    """Compute Dunning's log-likelihood ratio for a word's counts in two corpora of the given sizes."""
    pooled_rate = (freq + other_freq) / (size + other_size)

    def log_likelihood_term(count: Column, corpus_size: Column) -> Column:
        return when(
            count > 0, count * log(count / (corpus_size * pooled_rate))
        ).otherwise(0.0)

    return 2 * (
        log_likelihood_term(freq, size) + log_likelihood_term(other_freq, other_size)
    )
