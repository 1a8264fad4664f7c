"""Top-k document retrieval for batches of weighted queries, without scoring every document.

Implements MaxScore pruning (Turtle and Flood, 1995) as a series of joins:

1. Each word's highest-weighted postings (its champion list) give a lower bound on each query's top-k scores.
2. That bound is divided into per-word score budgets. The lowest-impact words get their maximum contribution while
   the bound allows, and the rest split the remainder. A document that is under every budget cannot reach the bound.
3. Only postings that exceed their budget produce candidate documents, and only candidates are fully scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from termloom.operators.joins import attach, broadcast_if_small, fits_broadcast
from termloom.operators.ordering import top_per_group
from termloom.workspace import materialize

SCORE_DECIMALS = 9

# Documents within this margin below the score threshold are still scored, so that ties are broken by name.
_TIE_MARGIN = 10.0 ** (1 - SCORE_DECIMALS)
_CHAMPIONS_PER_RESULT = 3
_BANDS = 32


def top_k_by_score(
    scores: DataFrame, query_col: str, k: int, doc_col: str = "doc"
) -> DataFrame:
    """Return each query's top ``k`` rows by ``score`` rounded to nine decimals, breaking ties by ``doc_col``."""
    return top_per_group(
        scores, [query_col], [F.round("score", SCORE_DECIMALS).desc(), doc_col], k
    )


def build_champion_lists(postings: DataFrame, length: int) -> DataFrame:
    """Return the ``length`` highest-weighted postings of each word, with their rank as ``place``."""
    return top_per_group(postings, ["word"], [desc("weight"), "doc"], length)


def top_matches(queries: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Return ``query, doc, score, place`` for the top ``k`` documents of each query.

    ``queries`` has ``query, word, query_weight`` and ``postings`` has ``word, doc, weight``. Weights must be positive,
    and the score is their dot product. Both inputs are scanned several times. Scores and ranking are exact.

    Intended for short term vectors on both sides, such as keywords. Each row carries its full vector, so a pair is
    scored in the task that joins it, and is shuffled only if it reaches the query's score threshold.
    """
    query_vectors = queries.dropna(subset="query").groupBy(col("query").alias("name"))
    query_vectors = query_vectors.agg(
        sort_array(collect_list(struct("word", "query_weight"))).alias("asked")
    )
    query_vectors = materialize(
        query_vectors.withColumn("query", monotonically_increasing_id())
    )
    queries = query_vectors.select("query", inline("asked"))
    postings = postings.dropna(subset=["word", "doc", "weight"])

    champions = materialize(build_champion_lists(postings, _CHAMPIONS_PER_RESULT * k))
    score_thresholds = _bars(_top_k_from_champions(queries, champions, k), k)
    weight_thresholds = _compute_weight_thresholds(
        attach(queries, _max_word_weights(champions), "word").join(
            score_thresholds, "query", "left"
        )
    )
    probes = materialize(
        weight_thresholds.join(query_vectors, "query").select(
            "query", "word", "floor", "bar", "asked"
        )
    )

    doc_vector = collect_list(struct("word", "weight")).over(Window.partitionBy("doc"))
    doc_postings = postings.select("word", "doc", "weight", doc_vector.alias("held"))
    doc_postings = doc_postings.withColumns(
        {"words": col("held.word"), "weights": col("held.weight")}
    ).drop("held")

    def add_product(acc: Column, term: Column) -> Column:
        weight = get("weights", array_position("words", term["word"]).cast("int") - 1)
        return acc + coalesce(term["query_weight"] * weight, lit(0.0))

    candidates = attach(doc_postings, probes, "word").filter(
        col("weight") >= col("floor")
    )
    scored = candidates.withColumn("score", aggregate("asked", lit(0.0), add_product))
    above_threshold = (
        scored.filter(col("score") >= coalesce("bar", lit(0.0)))
        .select("query", "doc", "score")
        .distinct()
    )
    top_k = top_k_by_score(above_threshold, "query", k).join(
        query_vectors.select("query", "name"), "query"
    )
    return top_k.select(col("name").alias("query"), "doc", "score", "place")


def generate_candidates(
    queries: DataFrame,
    postings: DataFrame,
    k: int,
    n_exact: int,
    champions: DataFrame | None = None,
) -> DataFrame:
    """Return candidate ``query, doc`` pairs: an approximate top ``k``, plus all that may rank in the top ``n_exact``.

    ``champions`` is stored :func:`build_champion_lists` output of length ``k`` or more. It is computed if omitted.
    """
    if champions is None:
        champions = materialize(
            build_champion_lists(postings, _CHAMPIONS_PER_RESULT * k)
        )
    max_weights, can_broadcast = _max_word_weights(champions), fits_broadcast(champions)
    approx_top_k = materialize(
        _top_k_from_champions(queries, champions, k, can_broadcast)
    )
    score_thresholds = _bars(approx_top_k, n_exact)

    # The max weights are a subset of the champions, so check their size only if the champions can't be broadcast.
    can_broadcast = can_broadcast or fits_broadcast(max_weights)
    terms, bounded_postings = (
        attach(df, max_weights, "word", fits=can_broadcast)
        for df in (queries, postings)
    )
    # Include the weight band in the join key, so postings far below a weight threshold are never compared with it.
    probes = _compute_weight_thresholds(
        terms.join(score_thresholds, "query", "left")
    ).select(
        "query",
        "word",
        "floor",
        explode(sequence(_weight_band("floor"), lit(_BANDS))).alias("band"),
    )
    banded_postings = bounded_postings.select(
        "word", "doc", "weight", _weight_band("weight").alias("band")
    )
    candidates = attach(banded_postings, materialize(probes), ["word", "band"]).filter(
        col("weight") >= col("floor")
    )
    return (
        candidates.select("query", "doc")
        .unionByName(approx_top_k.select("query", "doc"))
        .distinct()
    )


def _top_k_from_champions(
    queries: DataFrame, champions: DataFrame, k: int, can_broadcast: bool | None = None
) -> DataFrame:
    """Return each query's top ``k`` documents using only champion lists. Aggregation and ranking share one shuffle."""
    products = attach(queries, champions, "word", fits=can_broadcast)
    products = products.select(
        "query", "doc", (col("query_weight") * col("weight")).alias("score")
    )
    scores = (
        products.repartition("query")
        .groupBy("query", "doc")
        .agg(F.sum("score").alias("score"))
    )
    return top_k_by_score(scores, "query", k)


def _bars(approx_top_k: DataFrame, rank: int) -> DataFrame:
    return approx_top_k.filter(col("place") == rank).select(
        "query", (col("score") - _TIE_MARGIN).alias("bar")
    )


def _max_word_weights(champions: DataFrame) -> DataFrame:
    return champions.filter(col("place") == 1).select(
        "word", col("weight").alias("ceiling")
    )


def _compute_weight_thresholds(terms: DataFrame) -> DataFrame:
    """Add ``floor``, the weight at which a posting exceeds its word's score budget. Drop words that cannot reach it."""
    max_contribution = col("query_weight") * col("ceiling")
    score_threshold = greatest("bar", lit(0.0))
    query_window = Window.partitionBy("query")
    ranked = terms.withColumn(
        "weaker",
        F.sum(max_contribution).over(query_window.orderBy(max_contribution, "word"))
        - max_contribution,
    )
    essential_terms = ranked.filter(col("weaker") + max_contribution > score_threshold)
    score_budget = greatest(
        score_threshold - F.min("weaker").over(query_window), lit(0.0)
    ) / count("*").over(query_window)
    weight_thresholds = essential_terms.withColumn(
        "floor", score_budget / col("query_weight")
    )
    return weight_thresholds.filter(col("floor") <= col("ceiling"))


def _weight_band(weight_col: str) -> Column:
    return floor(col(weight_col) / col("ceiling") * _BANDS).cast("int")
