"""Low-cost approximate queries, for sizing an index or querying without one."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import estimates, summaries
from termloom.operators.counts import word_count
from termloom.operators.index import word_stats
from termloom.operators.searches import get_required_words, get_search_vocabulary
from termloom.operators.tokens import tokenize
from termloom.operators.word_lists import remove_stopwords
from termloom.queries.common import get_indexed_postings
from termloom.sources.results import write_table
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def approx_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size and the number of postings, per folder and overall."""
    return estimates.estimate_index_size(Tables(spark, data_dir).lines())


def approx_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stop words from a deterministic sample of the lines."""
    lines = Tables(spark, data_dir).lines()
    return estimates.estimate_stop_words(
        lines, row_key=["folder", "doc", "byte_offset"]
    )


def approx_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the document frequency of each indexed word without building the postings."""
    tables = Tables(spark, data_dir)
    return remove_stopwords(
        estimates.estimate_document_frequencies(tokenize(tables.lines())),
        tables.stop_list(),
    )


def approx_posting_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of posting list length, to size blocks and anticipate skew."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_length_quantiles(word_stats(get_indexed_postings(tables)))


def approx_word_count_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size count-min sketch per folder and use the sketches to estimate each search word's frequency."""
    tables = Tables(spark, data_dir)
    counts = word_count(tokenize(tables.lines()), "folder")
    sketches = write_table(
        summaries.build_count_min_sketches(counts, "folder"),
        output or new_scratch_path(spark),
    )
    return summaries.estimate_counts(sketches, get_search_vocabulary(tables.searches()))


def approx_document_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter per document and find candidate documents for each search using only the filters."""
    tables = Tables(spark, data_dir)
    bloom_filters = write_table(
        summaries.build_document_bloom_filters(get_indexed_postings(tables)),
        output or new_scratch_path(spark),
    )
    return summaries.shortlist_documents(
        bloom_filters, get_required_words(tables.searches(), tables.stop_list())
    )
