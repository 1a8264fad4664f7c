"""Document, file and corpus statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
)

from termloom.functions import text
from termloom.functions.numbers import total
from termloom.functions.paths import is_hidden
from termloom.operators.counts import word_count
from termloom.operators.tokens import fold_case, split_lines, tokenize
from termloom.operators.word_lists import remove_stopwords
from termloom.workspace import materialize

# A file may extend past the text of its last line by this many bytes (the length of CRLF).
_TERMINATOR_BYTES = 2


def doc_sizes(corpus: DataFrame) -> DataFrame:
    """Count each document's substrings between word boundaries, including empty ones, as ``n_fragments``."""
    n_fragments = F.sum(text.fragment_count(col("text")))
    return split_lines(corpus).groupBy("doc").agg(n_fragments.alias("n_fragments"))


def corpus_stats(corpus: DataFrame, stopwords: DataFrame | None = None) -> DataFrame:
    """Return one row with ``n_docs``, ``n_lines``, and the ``n_tokens`` and ``n_words`` that would be indexed."""
    line_totals = split_lines(corpus).agg(
        count_distinct("doc").alias("n_docs"), count("*").alias("n_lines")
    )
    counts = remove_stopwords(word_count(tokenize(corpus)), stopwords)
    word_totals = counts.agg(
        F.sum("freq").alias("n_tokens"), count("*").alias("n_words")
    )
    combined = line_totals.unionByName(word_totals, allowMissingColumns=True)
    return combined.agg(*(total(name).alias(name) for name in combined.columns))


def compute_doc_vocabulary_stats(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Count each document's tokens, distinct words, words used once and words found in no other document.

    Documents in ``docs`` are included even if they have no postings.
    """
    postings = materialize(postings)
    doc_stats = postings.groupBy("doc").agg(
        F.sum("tf").alias("n_tokens"),
        count("*").alias("n_words"),
        count_if(col("tf") == 1).alias("n_once"),
    )
    doc_freqs = postings.groupBy("word").agg(
        count("*").alias("n_docs"), F.min("doc").alias("doc")
    )
    exclusive = doc_freqs.filter(col("n_docs") == 1).select(
        "doc", lit(1).alias("n_exclusive")
    )
    combined = doc_stats.unionByName(exclusive, allowMissingColumns=True)
    combined = combined.unionByName(docs.select("doc"), allowMissingColumns=True)
    return combined.groupBy("doc").agg(
        *(total(name).alias(name) for name in combined.drop("doc").columns)
    )


def reconcile_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile the received lines against the folder listing and assign each file a ``status``.

    The status is the first match among ``hidden``, ``unlisted``, ``empty``, ``missing`` (non-zero listed
    size, but no lines received), ``short`` (the lines end before the listed size) and ``ok``.
    """
    distinct_lines = lines.groupBy("folder", "doc", "byte_offset").agg(
        count("*").alias("copies"), F.max(octet_length("text")).alias("size")
    )
    line_end = col("byte_offset") + coalesce("size", lit(0))
    received = distinct_lines.groupBy("folder", "doc").agg(
        count("*").alias("n_lines"),
        F.sum(col("copies") - 1).alias("n_repeats"),
        count_if(col("size").isNull()).alias("n_unreadable"),
        max_by(line_end, "byte_offset").alias("end"),
    )
    count_cols = ["n_lines", "n_repeats", "n_unreadable"]
    joined = received.join(listing, ["folder", "doc"], "full").fillna(0, count_cols)
    status = (
        when(is_hidden(col("doc")), "hidden")
        .when(col("size_bytes").isNull(), "unlisted")
        .when((col("n_lines") == 0) & (col("size_bytes") == 0), "empty")
        .when(col("n_lines") == 0, "missing")
        .when(col("size_bytes") > col("end") + _TERMINATOR_BYTES, "short")
        .otherwise("ok")
    )
    return joined.select("folder", "doc", *count_cols, status.alias("status"))


def count_token_kinds(lines: DataFrame) -> DataFrame:
    """Count tokens (runs of word characters) by folder and ``kind``.

    Valid words are ``kept``. Rejected tokens are ``number``, ``digit`` (contains digits), ``underscore`` or ``non_ascii``.
    """
    token = col("token")
    tokens = fold_case(lines).select(
        "folder", explode(text.runs(col("text"))).alias("token")
    )
    counts = tokens.groupBy("folder", "token").agg(count("*").alias("freq"))
    kind = (
        when(text.is_word(token), "kept")
        .when(token.rlike(r"\A\p{Nd}++\z"), "number")
        .when(token.rlike(r"\p{Nd}"), "digit")
        .when(token.contains("_"), "underscore")
        .otherwise("non_ascii")
    )
    return counts.groupBy("folder", kind.alias("kind")).agg(
        F.sum("freq").alias("n_tokens"),
        count("*").alias("n_distinct"),
        min_by(token, struct(-col("freq"), token)).alias("commonest"),
    )
