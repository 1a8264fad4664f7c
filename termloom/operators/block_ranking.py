"""BM25 search over gap-encoded posting blocks, decoding only those that can contain a top-k document.

This applies block-max pruning (Ding and Suel, 2011) to a whole batch of searches:

1. A block's maximum term frequency and minimum document length give an upper bound on its score contribution.
2. Each word's highest-bound blocks are decoded, giving every search a score threshold that ``k`` documents reach.
3. Document ranges whose block bounds sum to less than the threshold can't contain a top-k document and are pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    sqrt,
)

from termloom.functions.numbers import bm25
from termloom.operators.block_search import (
    BLOCK_KEY,
    find_blocks_reaching_threshold,
    decode_selected_blocks,
)
from termloom.operators.joins import attach, fits_broadcast
from termloom.operators.ordering import top_per_group
from termloom.operators.searches import search_words
from termloom.operators.top_matches import top_k_by_score
from termloom.operators.word_lists import fetch_words
from termloom.workspace import materialize

# Upper bounds are rounded up, and thresholds down, to whole millionths, so sums are exact and ties are never pruned.
_SCORE_SCALE = 1_000_000

# The initial pass decodes the square root of each word's block count, capped at this many blocks.
_MAX_INITIAL_BLOCKS = 1000


class BlockRanker:
    """Find the top ``k`` documents for each search, given stored ``blocks`` and their ``doc_numbers``.

    ``needed`` holds ``search_id, word, block_no`` for the blocks that remain after pruning.
    """

    def __init__(
        self,
        blocks: DataFrame,
        doc_numbers: DataFrame,
        searches: DataFrame,
        k: int = 10,
    ):
        words = materialize(search_words(searches))
        self._blocks = fetch_words(blocks, words)
        self._doc_numbers = doc_numbers
        self._k = k
        self._corpus_docs, self._mean_length = doc_numbers.agg(
            count("*"), avg("length")
        ).first()
        self._documents_fit = fits_broadcast(doc_numbers)
        self._words_fit = fits_broadcast(words)
        self._spreads = materialize(
            self._blocks.groupBy("word").agg(
                F.sum("n_docs").alias("n_holders"), count("*").alias("n_blocks")
            )
        )
        block_bounds = self._by_word(self._blocks.drop("entries"), self._spreads)
        block_bounds = block_bounds.withColumn(
            "worth", ceil(self._weight("max_tf", "min_length") * _SCORE_SCALE)
        )
        block_ranges = self._by_word(block_bounds, words)
        self.needed = materialize(
            find_blocks_reaching_threshold(
                block_ranges, self._bars(block_bounds, words)
            )
        )

    def best(self) -> DataFrame:
        """Return ``search_id, place, doc_no, doc, score``, ranked by score to nine decimals, then by ``doc_no``.

        A document with some of its blocks pruned gets too low a score, but it was below the threshold anyway.
        """
        top_docs = attach(
            self._leaders(self.needed),
            self._doc_numbers,
            "doc_no",
            fits=self._documents_fit,
        )
        return top_docs.select("search_id", "place", "doc_no", "doc", "score")

    def _bars(self, block_bounds: DataFrame, words: DataFrame) -> DataFrame:
        """Return each search's threshold (``bar``) that ``k`` documents exceed, or 0 if the initial pass finds fewer."""
        initial_blocks = top_per_group(
            block_bounds, ["word"], [desc("worth"), "block_no"], _MAX_INITIAL_BLOCKS
        )
        initial_blocks = initial_blocks.filter(
            col("place") - 1 < sqrt("n_blocks")
        ).select(*BLOCK_KEY)
        kth_docs = self._leaders(
            materialize(self._by_word(initial_blocks, words))
        ).filter(col("place") == self._k)
        threshold = coalesce(floor(col("score") * _SCORE_SCALE) - 1, lit(0)).alias(
            "bar"
        )
        search_ids = words.select("search_id").distinct()
        return materialize(
            search_ids.join(kth_docs, "search_id", "left").select(
                "search_id", threshold
            )
        )

    def _leaders(self, selected_blocks: DataFrame) -> DataFrame:
        """Return each search's top ``k`` documents, scored using only the blocks selected for that search."""
        doc_lengths = self._doc_numbers.select("doc_no", "length")
        postings = attach(
            decode_selected_blocks(self._blocks, selected_blocks),
            doc_lengths,
            "doc_no",
            fits=self._documents_fit,
        )
        terms = attach(
            self._by_word(postings, self._spreads), selected_blocks, BLOCK_KEY
        )
        scores = terms.groupBy("search_id", "doc_no").agg(
            F.sum(self._weight("tf", "length")).alias("score")
        )
        return top_k_by_score(scores, "search_id", self._k, "doc_no")

    def _by_word(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        return attach(df, lookup, "word", fits=self._words_fit)

    def _weight(self, tf_col: str, length_col: str) -> Column:
        return bm25(
            col(tf_col),
            col("n_holders"),
            col(length_col),
            self._corpus_docs,
            self._mean_length or 1.0,
        )
