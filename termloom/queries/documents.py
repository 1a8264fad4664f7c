"""Document-level queries: vocabulary statistics, keywords and similarity."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import keywords
from termloom.operators.counts import frequent_words
from termloom.operators.index import build_postings, word_stats
from termloom.operators.stats import compute_doc_vocabulary_stats
from termloom.operators.word_lists import remove_stopwords
from termloom.queries.common import get_indexed_postings
from termloom.sources.tables import Tables
from termloom.workspace import materialize


def document_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's distinct words and the words unique to that document."""
    tables = Tables(spark, data_dir)
    return compute_doc_vocabulary_stats(
        get_indexed_postings(tables), tables.read("corpus_lines")
    )


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top ten keywords by TF-IDF weight."""
    tables = Tables(spark, data_dir)
    return keywords.top_keywords(get_indexed_postings(tables))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar documents for each document, ignoring corpus-derived stop words."""
    postings = materialize(build_postings(Tables(spark, data_dir).lines()))
    stop_words = materialize(frequent_words(word_stats(postings)))
    return keywords.nearest_documents(
        keywords.top_keywords(remove_stopwords(postings, stop_words))
    )


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents, such as the volumes of a series, into connected components linked by shared rare words."""
    tables = Tables(spark, data_dir)
    return keywords.group_document_families(
        get_indexed_postings(tables), tables.read("corpus_lines")
    )
