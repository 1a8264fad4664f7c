"""Word count and stop word queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, inline, lit

from termloom.operators import stopwords
from termloom.operators.counts import (
    flag_stop_words,
    frequent_words,
    top_words,
    word_count,
)
from termloom.operators.index import (
    build_postings,
    frequency_index,
    split_stop_words,
    word_stats,
)
from termloom.operators.passages import CopiedTextDetector, inflation
from termloom.operators.tokens import tokenize, union_corpora
from termloom.operators.word_lists import skip_words
from termloom.sources.publishing import publishing
from termloom.sources.results import (
    read_counts,
    read_table,
    write_counts,
    write_frequency_index,
    write_word_list,
)
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count every word and write the counts as text, sorted by word."""
    output = output or new_scratch_path(spark)
    write_counts(word_count(tokenize(Tables(spark, data_dir).lines())), output)
    return read_counts(spark, output)


def legacy_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with the legacy tokenizer, so the counts are comparable with earlier runs."""
    return word_count(tokenize(Tables(spark, data_dir).lines(), mode="legacy"))


def union_corpora_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over the union of the lines and documents tables, with per-source and total frequencies."""
    tables = Tables(spark, data_dir)
    corpus = union_corpora(
        tables.lines().select("text", lit(True).alias("is_line")),
        tables.documents().select("text", lit(False).alias("is_line")),
    )
    counts = (
        tokenize(corpus)
        .groupBy("word")
        .agg(
            count_if("is_line").alias("lines_freq"),
            count_if(~col("is_line")).alias("documents_freq"),
            count("*").alias("freq"),
        )
    )
    return flag_stop_words(counts)


def top_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent stop words that are not in the user's skip list."""
    tables = Tables(spark, data_dir)
    return top_words(
        frequent_words(
            skip_words(word_count(tokenize(tables.lines())), tables.skip_list())
        )
    )


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained stop list against corpus frequencies and report missing stop words."""
    tables = Tables(spark, data_dir)
    return stopwords.audit_stop_list(
        word_count(tokenize(tables.lines())), tables.stop_list()
    )


def stop_word_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the index size at a range of stop word thresholds, to help tune the threshold for the corpus."""
    return stopwords.sweep_thresholds(
        word_stats(build_postings(Tables(spark, data_dir).lines()))
    )


def folder_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that occur in more than half of a folder's files."""
    return stopwords.find_widespread_words(Tables(spark, data_dir).lines())


def relative_stop_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find stop words by relative frequency, which works for any corpus size, and write the list."""
    stop_words = stopwords.prune_dominant_words(
        word_count(tokenize(Tables(spark, data_dir).lines()))
    )
    write_word_list(stop_words, output or new_scratch_path(spark))
    return stop_words


def stop_word_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences copied from earlier files, and flag the false stop words they cause."""
    return inflation(
        CopiedTextDetector(Tables(spark, data_dir).read("corpus_lines")).counts()
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of twenty or more words that duplicate text in earlier files, such as boilerplate notices."""
    return CopiedTextDetector(Tables(spark, data_dir).read("corpus_lines")).passages()


def index_without_copied_passages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ``stop_list`` and ``index`` (with word IDs), excluding copied passages, and return the postings."""
    output = output or new_scratch_path(spark)
    stop_words, postings = split_stop_words(
        CopiedTextDetector(Tables(spark, data_dir).read("corpus_lines")).own_postings()
    )
    with publishing(spark, output) as staging_dir:
        write_frequency_index(
            frequency_index(postings, stored=True, numbered=True),
            staging_dir / "index",
            presorted=True,
        )
        write_word_list(stop_words, staging_dir / "stop_list")
    return read_table(spark, f"{output}/index").select(
        "word_id", "word", inline("postings")
    )
