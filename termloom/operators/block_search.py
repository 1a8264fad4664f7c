"""Boolean search over gap-encoded posting blocks, decoding only those that can contain a match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from termloom.operators.index_forms import SLICE_DOCS, block_postings
from termloom.operators.joins import attach, broadcast_if_small
from termloom.operators.ordering import PositionedRows
from termloom.operators.retrieval import match_terms
from termloom.operators.searches import get_boolean_terms
from termloom.operators.word_lists import fetch_words
from termloom.workspace import materialize

BLOCK_KEY = ("word", "block_no")


def match_in_blocks(
    blocks: DataFrame,
    doc_numbers: DataFrame,
    searches: DataFrame,
    stopwords: DataFrame | None = None,
) -> DataFrame:
    """Return ``search_id, doc_no, doc, n_hits`` for documents with all required words and no excluded words."""
    terms = get_boolean_terms(searches, stopwords)
    term_blocks = fetch_words(blocks, terms)
    matches = match_terms(
        decode_selected_blocks(
            term_blocks, materialize(find_candidate_blocks(term_blocks, terms))
        ),
        terms,
        "doc_no",
    )
    return attach(matches, doc_numbers, "doc_no").select(
        "search_id", "doc_no", "doc", "n_hits"
    )


def decode_selected_blocks(blocks: DataFrame, selected_blocks: DataFrame) -> DataFrame:
    """Decode the postings of the blocks listed in the materialized table ``selected_blocks``."""
    return block_postings(
        blocks.join(
            broadcast_if_small(selected_blocks.select(*BLOCK_KEY)),
            list(BLOCK_KEY),
            "left_semi",
        )
    )


def find_candidate_blocks(blocks: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``word, block_no`` for blocks overlapping a document range covered by all of a search's required words."""
    block_ranges = attach(
        blocks.select(*BLOCK_KEY, "first_doc_no", "last_doc_no"), terms, "word"
    )
    block_ranges = block_ranges.withColumn(
        "worth", col("n_required").isNotNull().cast("long")
    )
    thresholds = terms.groupBy("search_id").agg(F.max("n_required").alias("bar"))
    return (
        find_blocks_reaching_threshold(block_ranges, thresholds)
        .select(*BLOCK_KEY)
        .distinct()
    )


def find_blocks_reaching_threshold(
    block_ranges: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return ``search_id, word, block_no`` for blocks covering a document where the summed ``worth`` reaches ``bar``.

    This is a sweep-line algorithm that reads only the blocks' ranges. For each search, one running total over the
    document numbers sums the weights (``worth``) of the open blocks, and a second counts the intervals that reach the
    threshold (``bar``). A block is kept if that count increases within its range, so no pairwise comparison is needed.
    """
    endpoints = stack(
        lit(2), "first_doc_no", lit(1), col("last_doc_no") + 1, lit(-1)
    ).alias("doc_no", "step")
    endpoints = materialize(
        block_ranges.select("search_id", *BLOCK_KEY, "worth", endpoints)
    )

    deltas = endpoints.groupBy("search_id", "doc_no").agg(
        F.sum(col("worth") * col("step")).alias("opened")
    )
    intervals = _order_by_doc_no(
        materialize(attach(deltas, thresholds, "search_id"))
    ).with_totals({"open": col("opened")})
    is_viable = when(col("open") >= col("bar"), 1).otherwise(0).alias("is_viable")
    intervals = materialize(intervals.select("search_id", "doc_no", is_viable))
    running_counts = _order_by_doc_no(intervals).with_totals(
        {"n_viable": col("is_viable")}
    )

    n_viable_in_block = F.sum(
        -col("step") * (col("n_viable") - col("is_viable"))
    ).alias("rise")
    by_block = (
        endpoints.join(running_counts, ["search_id", "doc_no"])
        .groupBy("search_id", *BLOCK_KEY)
        .agg(n_viable_in_block)
    )
    return by_block.filter(col("rise") > 0).drop("rise")


def _order_by_doc_no(df: DataFrame) -> PositionedRows:
    return PositionedRows(df, ["search_id"], col("doc_no"), SLICE_DOCS)
