"""Vocabulary queries: dictionaries, word associations, and word usage by folder and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from termloom.operators import associations, vocabulary
from termloom.operators.compact_dictionary import (
    build_front_coded_blocks,
    lookup_ids_by_word,
    lookup_words_by_id,
)
from termloom.operators.counts import word_count
from termloom.operators.index import number_words, word_stats
from termloom.operators.searches import get_search_vocabulary
from termloom.operators.spelling import link_spelling_variants
from termloom.operators.tokens import tokenize
from termloom.queries.common import get_indexed_postings
from termloom.sources.results import write_table
from termloom.sources.tables import Tables
from termloom.sources.text_files import write_lines
from termloom.workspace import materialize, new_scratch_path


def word_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each indexed word's ID, counts and inverse document frequency, sorted by word."""
    tables = Tables(spark, data_dir)
    return write_table(
        vocabulary.build_dictionary(get_indexed_postings(tables)),
        output or new_scratch_path(spark),
    )


def compact_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the indexed words as front-coded blocks, which omit per-word IDs and shared prefixes."""
    blocks = build_front_coded_blocks(
        number_words(get_indexed_postings(Tables(spark, data_dir)))
    )
    return write_table(blocks.orderBy("block_no"), output or new_scratch_path(spark))


def browse_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up each search term in the compact dictionary and return it with the two words on either side."""
    blocks = compact_dictionary(spark, data_dir, output)
    matched_terms = lookup_ids_by_word(
        blocks, get_search_vocabulary(Tables(spark, data_dir).searches())
    )
    neighbour_id_col = explode(sequence(col("word_id") - 2, col("word_id") + 2)).alias(
        "word_id"
    )
    neighbours = materialize(
        matched_terms.select(col("word").alias("sought"), neighbour_id_col)
    )
    return neighbours.join(
        lookup_words_by_id(blocks, neighbours).dropna(), "word_id"
    ).select("sought", "word_id", "word")


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words with multiple case variants, which case folding merges."""
    return vocabulary.find_case_variants(
        word_count(tokenize(Tables(spark, data_dir).lines(), case_sensitive=True))
    )


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank words by frequency, compute cumulative token coverage, and write the counts in rank order."""
    ranked_words = vocabulary.coverage(
        word_count(tokenize(Tables(spark, data_dir).lines()))
    )
    write_lines(ranked_words.select("word", "freq"), output or new_scratch_path(spark))
    return ranked_words


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily growth in tokens, vocabulary and postings, for index capacity planning."""
    tables = Tables(spark, data_dir)
    return vocabulary.compute_daily_growth(tables.lines(), tables.stop_list())


def prefix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table of the top five words by document frequency for each short prefix."""
    tables = Tables(spark, data_dir)
    return vocabulary.build_prefix_completions(word_stats(get_indexed_postings(tables)))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare spelling variants to a more frequent canonical word so their index entries can be merged."""
    return link_spelling_variants(word_count(tokenize(Tables(spark, data_dir).lines())))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that may be worth indexing as a single term."""
    tables = Tables(spark, data_dir)
    return associations.find_collocations(tables.lines(), tables.stop_list())


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words that most often co-occur with each indexed word, for query expansion."""
    tables = Tables(spark, data_dir)
    return associations.top_neighbours(tables.lines(), tables.stop_list())


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus's key terms by their centrality in the word co-occurrence graph."""
    tables = Tables(spark, data_dir)
    return associations.rank_words_by_centrality(tables.lines(), tables.stop_list())


def distinctive_words_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that are overrepresented in each input folder relative to the rest of the corpus."""
    return associations.find_distinctive_words(
        word_count(tokenize(Tables(spark, data_dir).lines()), "folder"), "folder"
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words with the largest week-over-week increase in relative frequency."""
    tables = Tables(spark, data_dir)
    return associations.find_trending_words(tables.lines(), tables.stop_list())
