"""Queries that run the saved searches.

Most read from a persisted ``SearchIndex``. When rerun with the same ``output``, they reuse it without scanning the
corpus, unless the corpus or stop list files have changed.
"""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.dates import next_utc_midnight
from termloom.operators import positions, retrieval
from termloom.operators.block_ranking import BlockRanker
from termloom.operators.block_search import match_in_blocks
from termloom.operators.counts import word_count
from termloom.operators.history_search import match_as_of
from termloom.operators.index import build_frequency_index
from termloom.operators.revisions import posting_intervals
from termloom.operators.searches import get_search_vocabulary
from termloom.operators.spelling import suggest_spellings
from termloom.operators.tokens import tokenize
from termloom.operators.wildcards import match_wildcards
from termloom.plans.search_index import SearchIndex, write_blocks
from termloom.queries.common import get_indexed_postings
from termloom.sources.results import get_or_build_table, write_table
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def lookup_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the frequency index and look up every search word, reporting it as found, absent or a stop word."""
    tables = Tables(spark, data_dir)
    index = write_table(
        build_frequency_index(tables.lines(), tables.stop_list()),
        output or new_scratch_path(spark),
    )
    return retrieval.look_up(
        index, get_search_vocabulary(tables.searches()), tables.stop_list()
    )


def boolean_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the documents that contain all of a search's required words and none of its excluded words."""
    tables, index = _open_search_index(spark, data_dir, output)
    return retrieval.match_all(
        index.postings(lambda: get_indexed_postings(tables)),
        tables.searches(),
        tables.stop_list(),
    )


def wildcard_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the documents that match all of a search's wildcard or prefix patterns and none of its excluded patterns."""
    tables, index = _open_search_index(spark, data_dir, output)
    postings = index.postings(lambda: get_indexed_postings(tables))
    return match_wildcards(
        postings,
        index.dictionary(postings),
        tables.read("wildcard_searches"),
        tables.stop_list(),
    )


def ranked_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten documents for each search by BM25 score."""
    tables, index = _open_search_index(spark, data_dir, output)
    return retrieval.rank_documents(
        index.weights(lambda: get_indexed_postings(tables)), tables.searches()
    )


def approx_ranked_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an approximate top ten per search, with at least 90% recall, while scoring far fewer documents."""
    tables, index = _open_search_index(spark, data_dir, output)
    weights = index.weights(lambda: get_indexed_postings(tables))
    return retrieval.rank_documents_pruned(
        weights, index.champions(weights), tables.searches()
    ).drop("place")


def phrase_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find exact phrase matches for each search, including matches that span line breaks."""
    tables, index = _open_search_index(spark, data_dir, output)
    return positions.find_phrases(
        index.positions(tables.read("corpus_lines")), tables.searches()
    )


def proximity_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the documents in which a search's words occur within a twenty-word window, in any order."""
    tables, index = _open_search_index(spark, data_dir, output)
    return positions.find_nearby(
        index.positions(tables.read("corpus_lines")),
        tables.searches(),
        tables.stop_list(),
    )


def search_posting_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write delta-encoded posting blocks and run the Boolean searches, skipping blocks that cannot contain a match."""
    tables = Tables(spark, data_dir)
    blocks, doc_numbers = write_blocks(
        get_indexed_postings(tables), output or new_scratch_path(spark)
    )
    return match_in_blocks(blocks, doc_numbers, tables.searches(), tables.stop_list())


def ranked_search_posting_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each search's top ten documents by BM25 from stored delta-encoded blocks, pruning low-scoring blocks."""
    tables, index = _open_search_index(spark, data_dir, output)
    return BlockRanker(
        *index.blocks(lambda: get_indexed_postings(tables)), tables.searches()
    ).best()


def search_as_of(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the posting ``history`` and run the Boolean searches as of the end of each UTC day with a revision."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    revisions = tables.read("doc_revisions")
    stop_list = tables.stop_list()
    input_fingerprint = tables.fingerprint("doc_revisions", "stop_list")
    history = get_or_build_table(
        spark,
        f"{output}/history",
        lambda: posting_intervals(revisions, stop_list).orderBy("word", "doc"),
        input_fingerprint,
    )
    as_of_timestamps = revisions.select(next_utc_midnight("changed_at").alias("as_of"))
    return match_as_of(history, as_of_timestamps, tables.searches(), stop_list)


def keyword_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each single-word search with its left and right context."""
    tables = Tables(spark, data_dir)
    return positions.concordance(tables.lines(), tables.searches())


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections from the corpus vocabulary for out-of-vocabulary search words."""
    tables = Tables(spark, data_dir)
    return suggest_spellings(
        word_count(tokenize(tables.lines())), get_search_vocabulary(tables.searches())
    )


def _open_search_index(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Tables, SearchIndex]:
    tables = Tables(spark, data_dir)
    input_fingerprint = (
        tables.fingerprint("corpus_lines", "stop_list") if output else ""
    )
    return tables, SearchIndex(
        spark, output or new_scratch_path(spark), input_fingerprint
    )
