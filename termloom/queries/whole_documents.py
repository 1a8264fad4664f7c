"""Word counts and indexes over the ``documents`` table, using each document's ID as its name."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import counts, index, layouts, stats
from termloom.operators.tokens import tokenize
from termloom.queries.common import uncommon_postings
from termloom.sources import results
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def whole_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return counts.word_count(tokenize(Tables(spark, data_dir).documents()))


def whole_document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most frequent stop words."""
    return counts.top_words(
        counts.frequent_words(whole_document_counts(spark, data_dir))
    )


def combined_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the word counts of the documents and the corpus lines."""
    line_counts = counts.word_count(tokenize(Tables(spark, data_dir).lines()))
    return counts.merge_counts(line_counts, whole_document_counts(spark, data_dir))


def whole_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fragments in each document, summed over its lines."""
    return stats.doc_sizes(Tables(spark, data_dir).documents())


def whole_document_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency of each word in each document."""
    return index.term_frequency(tokenize(Tables(spark, data_dir).documents()))


def export_ranked_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word counts as text in rank order, then read them back."""
    output = output or new_scratch_path(spark)
    results.write_counts(whole_document_counts(spark, data_dir), output, ranked=True)
    return results.read_counts(spark, output)


def export_document_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the document index as text, with word IDs and without stop words, then read it back."""
    postings = uncommon_postings(Tables(spark, data_dir).documents())
    output = output or new_scratch_path(spark)
    results.write_index(
        index.inverted_index(postings, stored=True, numbered=True),
        output,
        "text",
        presorted=True,
    )
    return layouts.build_index_report(
        results.read_index(spark, output, with_tf=False, with_ids=True)
    )


def export_frequency_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the frequency index as text, without stop words or word IDs, then read it back."""
    postings = uncommon_postings(Tables(spark, data_dir).documents())
    output = output or new_scratch_path(spark)
    results.write_frequency_index(
        index.frequency_index(postings, stored=True), output, "text", presorted=True
    )
    return layouts.format_frequency_index(
        results.read_index(spark, output, with_tf=True, with_ids=False)
    )
