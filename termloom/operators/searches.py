"""Parse raw search queries (``search_id, terms, excluded_terms``) into query terms.

Searches use the same tokenization as the corpus, so case and punctuation are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_distinct, count, explode

from termloom.functions.text import extract_lowercase_words
from termloom.operators.word_lists import remove_stopwords
from termloom.workspace import materialize


def search_words(
    searches: DataFrame, stopwords: DataFrame | None = None, column: str = "terms"
) -> DataFrame:
    """Return ``search_id, word`` for the distinct words of each search, excluding stop words."""
    word = explode(array_distinct(extract_lowercase_words(column))).alias("word")
    return remove_stopwords(searches.select("search_id", word), stopwords)


def get_required_words(
    searches: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return :func:`search_words` with the number of words per search added as ``n_required``."""
    n_required = count("*").over(Window.partitionBy("search_id"))
    return materialize(
        search_words(searches, stopwords).withColumn("n_required", n_required)
    )


def get_boolean_terms(
    searches: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return the rows of :func:`get_required_words` plus the excluded words, whose ``n_required`` is null."""
    n_required = count("*").over(Window.partitionBy("search_id"))
    required = search_words(searches, stopwords).withColumn("n_required", n_required)
    excluded = search_words(searches, stopwords, "excluded_terms")
    return materialize(required.unionByName(excluded, allowMissingColumns=True))


def get_search_vocabulary(searches: DataFrame) -> DataFrame:
    """Return the distinct words in the ``terms`` of all searches, including stop words."""
    return materialize(search_words(searches).select("word").distinct())
