"""Postings helpers shared by most queries."""

from pyspark.sql import DataFrame

from termloom.operators.index import build_postings, split_stop_words
from termloom.sources.tables import Tables


def get_indexed_postings(tables: Tables) -> DataFrame:
    """Return the postings of the lines corpus, excluding words in the manually maintained stop list."""
    return build_postings(tables.lines(), tables.stop_list())


def uncommon_postings(corpus: DataFrame) -> DataFrame:
    """Return the materialized postings of a corpus, excluding the stop words computed from it."""
    return split_stop_words(build_postings(corpus))[1]
