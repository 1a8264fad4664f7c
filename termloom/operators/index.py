"""Inverted indexes, with and without term frequencies.

Computations use flat postings. An index packs them into one sorted posting list per word. The few
lists that would be too long for a single row are split into consecutive segments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, lower, struct

from termloom.operators.counts import STOP_WORD_THRESHOLD, frequent_words, sort_by_word
from termloom.operators.joins import attach
from termloom.operators.ordering import SortedRows
from termloom.operators.segments import pack_segments, merge_and_pack_segments
from termloom.operators.tokens import tokenize
from termloom.operators.word_lists import remove_stopwords, skip_words
from termloom.workspace import materialize


def term_frequency(tokens: DataFrame) -> DataFrame:
    """Return postings with each word's count in each document as ``tf``."""
    return tokens.groupBy("word", "doc").agg(count("*").alias("tf"))


def merge_postings(postings: DataFrame) -> DataFrame:
    """Sum partial counts into one posting per word and document."""
    return postings.groupBy("word", "doc").agg(F.sum("tf").alias("tf"))


def word_stats(postings: DataFrame) -> DataFrame:
    """Return each word's total count, ``freq``, and document frequency, ``n_docs``."""
    return postings.groupBy("word").agg(
        F.sum("tf").alias("freq"), count("*").alias("n_docs")
    )


def count_documents(df: DataFrame) -> int:
    """Return the number of distinct documents."""
    return df.select("doc").distinct().count()


def inverted_index(
    tokens: DataFrame, stored: bool = False, numbered: bool = False
) -> DataFrame:
    """Collect each word's sorted, distinct ``docs`` from tokens or postings, ordered by word.

    Set ``stored`` if the input is postings that are cheap to re-read. ``numbered`` adds ``word_id``.
    """
    pairs = tokens if stored else materialize(tokens.select("word", "doc").distinct())
    return pack_segments(
        pairs, "word", "doc", col("doc"), "docs", "word_id" if numbered else None
    )


def frequency_index(
    postings: DataFrame, stored: bool = False, numbered: bool = False
) -> DataFrame:
    """Collect each word's ``postings`` as (``doc``, ``tf``) pairs in document order. See :func:`inverted_index`."""
    postings = postings if stored else materialize(postings)
    return pack_segments(
        postings,
        "word",
        "doc",
        struct("doc", "tf"),
        "postings",
        "word_id" if numbered else None,
    )


def drop_counts(index: DataFrame) -> DataFrame:
    """Convert a frequency index to a document index by dropping the term frequencies."""
    return index.withColumn("postings", col("postings.doc")).withColumnRenamed(
        "postings", "docs"
    )


def flatten_postings(index: DataFrame) -> DataFrame:
    """Return ``word, doc, tf`` from a frequency index, whether it is packed or already flat."""
    flat = (
        index.select("word", inline("postings"))
        if "postings" in index.columns
        else index
    )
    return flat.select("word", "doc", "tf")


def number_words(df: DataFrame) -> DataFrame:
    """Return the distinct words of tokens, postings or an index, with a 1-based ``word_id`` in byte order."""
    return SortedRows(df.select("word").distinct(), ["word"]).numbered("word_id")


def assign_word_ids(index: DataFrame) -> DataFrame:
    """Sort an existing index and number its words 1..N in byte order. A word's segments share its id.

    Only the vocabulary is materialized. For a new index, it is cheaper to assign ids by building it with
    ``numbered=True``.
    """
    return sort_by_word(
        attach(index, number_words(index), "word").select("word_id", *index.columns)
    )


def merge_index_entries(
    index: DataFrame, lowercase: bool = True, numbered: bool = False
) -> DataFrame:
    """Merge entries with the same word, optionally lowercasing words and document names first. Old ids are dropped.

    The entries may come from several indexes of the same type, and their posting lists need not be sorted.
    """
    word, doc = (
        (lower(name) if lowercase else col(name)).alias(name)
        for name in ("word", "doc")
    )
    id_col = "word_id" if numbered else None
    if "postings" in index.columns:
        posting = struct("doc", F.sum("tf").alias("tf"))
        return merge_and_pack_segments(
            flatten_postings(index).select(word, doc, "tf"),
            "word",
            "doc",
            posting,
            "postings",
            id_col,
        )
    pairs = index.select("word", explode("docs").alias("doc")).select(word, doc)
    return merge_and_pack_segments(pairs, "word", "doc", col("doc"), "docs", id_col)


def build_postings(
    corpus: DataFrame,
    stopwords: DataFrame | None = None,
    skip: DataFrame | None = None,
    case_sensitive: bool = False,
    mode: str = "ascii",
) -> DataFrame:
    """Build the postings of a corpus, excluding stop words and skipped words."""
    postings = term_frequency(tokenize(corpus, case_sensitive, mode))
    return remove_stopwords(skip_words(postings, skip), stopwords)


def split_stop_words(
    postings: DataFrame, threshold: int = STOP_WORD_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the counts of corpus-derived stop words and the postings of all other words.

    The postings are materialized first, so the corpus is tokenized only once.
    """
    postings = materialize(postings)
    stop_words = materialize(frequent_words(word_stats(postings), threshold))
    return stop_words, remove_stopwords(postings, stop_words)


def build_inverted_index(
    corpus: DataFrame,
    stopwords: DataFrame | None = None,
    skip: DataFrame | None = None,
    case_sensitive: bool = False,
    mode: str = "ascii",
) -> DataFrame:
    """Build the document index of a corpus, with word ids and ordered by word."""
    postings = materialize(
        build_postings(corpus, stopwords, skip, case_sensitive, mode).drop("tf")
    )
    return inverted_index(postings, stored=True, numbered=True)


def build_frequency_index(
    corpus: DataFrame,
    stopwords: DataFrame | None = None,
    skip: DataFrame | None = None,
    case_sensitive: bool = False,
    mode: str = "ascii",
) -> DataFrame:
    """Build the frequency index of a corpus, with word ids and ordered by word."""
    return frequency_index(
        build_postings(corpus, stopwords, skip, case_sensitive, mode), numbered=True
    )
