"""Queries that expose each intermediate stage of the indexing pipeline, for inspecting a corpus."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import counts, index, layouts, stopwords, tokens, word_lists
from termloom.queries.common import get_indexed_postings, uncommon_postings
from termloom.sources import results
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def combined_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the corpus lines and the whole documents into one corpus."""
    tables = Tables(spark, data_dir)
    return tokens.union_corpora(
        tables.lines().select("doc", "text"), tables.documents()
    )


def folded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased lines that are passed to the tokenizer."""
    return tokens.fold_case(Tables(spark, data_dir).lines().select("doc", "text"))


def line_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lowercased lines into fragments at word boundaries."""
    return tokens.split_fragments(folded_lines(spark, data_dir))


def legacy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fragments that the legacy tokenizer accepts as words."""
    return tokens.keep_words(line_fragments(spark, data_dir), "legacy")


def all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus lines into one row per word occurrence."""
    return tokens.tokenize(Tables(spark, data_dir).lines().select("doc", "text"))


def unskipped_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are not filtered out by the user's skip list."""
    return word_lists.skip_words(
        all_tokens(spark, data_dir), Tables(spark, data_dir).skip_list()
    )


def indexed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are not filtered out by the manually maintained stop list."""
    return word_lists.remove_stopwords(
        all_tokens(spark, data_dir), Tables(spark, data_dir).stop_list()
    )


def frequent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts above the stop-word threshold."""
    return counts.frequent_words(counts.word_count(all_tokens(spark, data_dir)))


def ranked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word counts with their frequency rank, in rank order."""
    return counts.rank_by_frequency(counts.word_count(all_tokens(spark, data_dir)))


def sorted_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-sensitive word counts in byte order, so uppercase sorts first."""
    case_sensitive_tokens = tokens.tokenize(
        Tables(spark, data_dir).lines(), case_sensitive=True
    )
    return counts.sort_by_word(counts.word_count(case_sensitive_tokens))


def own_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus-derived stop words in rank order."""
    return stopwords.discover_stopwords(Tables(spark, data_dir).lines())


def saved_stop_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus-derived stop words as a word list, then read it back as an indexing job would."""
    output = output or new_scratch_path(spark)
    results.write_word_list(frequent_counts(spark, data_dir), output)
    return results.read_word_list(spark, output)


def document_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the document index as text, without word IDs. Long lines are split into consecutive segments."""
    return layouts.format_index(index.inverted_index(indexed_tokens(spark, data_dir)))


def frequency_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the frequency index as text segments, without word IDs."""
    return layouts.format_frequency_index(
        index.frequency_index(get_indexed_postings(Tables(spark, data_dir)))
    )


def folded_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case-sensitive frequency index, then merge words and document names that differ only in case."""
    cased_index = index.frequency_index(
        index.build_postings(Tables(spark, data_dir).lines(), case_sensitive=True)
    )
    return layouts.format_frequency_index(index.merge_index_entries(cased_index))


def word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID that the index assigns to each word."""
    return index.number_words(indexed_tokens(spark, data_dir)).select("word_id", "word")


def numbered_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the document index as text segments, with word IDs."""
    tables = Tables(spark, data_dir)
    return layouts.format_index(
        index.build_inverted_index(tables.lines(), tables.stop_list())
    )


def numbered_frequency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the frequency index as text segments, with word IDs."""
    tables = Tables(spark, data_dir)
    return layouts.format_frequency_index(
        index.build_frequency_index(tables.lines(), tables.stop_list())
    )


def numbered_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document index with word IDs, excluding corpus-derived stop words."""
    postings = uncommon_postings(Tables(spark, data_dir).lines())
    return layouts.build_index_report(
        index.inverted_index(postings, stored=True, numbered=True)
    )


def numbered_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency index with word IDs, excluding corpus-derived stop words."""
    postings = uncommon_postings(Tables(spark, data_dir).lines())
    return layouts.build_frequency_index_report(
        index.frequency_index(postings, stored=True, numbered=True)
    )
