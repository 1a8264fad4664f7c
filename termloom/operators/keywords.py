"""TF-IDF keyword extraction, document similarity and document clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    percentile_approx,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    unhex,
)

from termloom.functions.numbers import idf
from termloom.operators.graphs import connected_components
from termloom.operators.index import count_documents, word_stats
from termloom.operators.joins import attach
from termloom.operators.ordering import top_per_group
from termloom.operators.top_matches import SCORE_DECIMALS, top_k_by_score, top_matches
from termloom.operators.word_lists import keep_words
from termloom.workspace import materialize

_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)

# Target number of postings above the weight cutoff for each keyword requested.
_HEAVY_PER_KEYWORD = 4
_QUANTILES = 100


def compute_idf(postings: DataFrame) -> DataFrame:
    """Return ``word, idf``, excluding words that occur in every document. Reads the postings twice."""
    n_corpus_docs = count_documents(postings)
    informative_words = word_stats(postings).filter(col("n_docs") < n_corpus_docs)
    return materialize(
        informative_words.select("word", idf(col("n_docs"), n_corpus_docs).alias("idf"))
    )


def compute_tf_idf(postings: DataFrame) -> DataFrame:
    """Add ``weight`` as ``tf`` times the word's ``idf``, keeping only postings with a positive weight."""
    postings = materialize(postings)
    return attach(postings, compute_idf(postings), "word").withColumn(
        "weight", col("tf") * col("idf")
    )


def top_keywords(postings: DataFrame, k: int = 10) -> DataFrame:
    """Return each document's top ``k`` words by TF-IDF weight, breaking ties by word."""
    candidates = _select_top_k_candidates(
        compute_tf_idf(postings).select("doc", "word", "tf", "weight"), k
    )
    top_k = top_per_group(
        candidates, ["doc"], [F.round("weight", SCORE_DECIMALS).desc(), "word"], k
    )
    return top_k.select("doc", "place", "word", "tf", "weight")


def _select_top_k_candidates(weighted: DataFrame, k: int) -> DataFrame:
    """Prune postings below a weight cutoff, except in documents with fewer than ``k`` postings that reach it.

    In a large corpus, a document's postings span so many tasks that a map-side top-k cannot drop any of them.
    The cutoff is approximate, which affects how many postings are pruned but never the final top ``k``.
    """
    quantiles = percentile_approx(
        "weight", [step / _QUANTILES for step in range(_QUANTILES + 1)], _QUANTILES
    )
    n_postings, n_docs, cutoffs = weighted.agg(
        count("*"), approx_count_distinct("doc"), quantiles
    ).first()
    n_candidates = _HEAVY_PER_KEYWORD * k * n_docs
    if not 0 < n_candidates < n_postings / 2:
        return weighted
    cutoff = cutoffs[(n_postings - n_candidates) * _QUANTILES // n_postings]
    prunable_docs = (
        weighted.filter(col("weight") >= cutoff)
        .groupBy("doc")
        .count()
        .filter(col("count") >= k)
    )
    # After rounding, a weight just below the cutoff may tie with one above it.
    meets_cutoff = col("weight") >= cutoff - 10.0 ** (1 - SCORE_DECIMALS)
    fallback = attach(
        weighted.filter(~meets_cutoff),
        materialize(prunable_docs.select("doc")),
        "doc",
        "left_anti",
    )
    return weighted.filter(meets_cutoff).unionByName(fallback)


def nearest_documents(keywords: DataFrame, k: int = 5) -> DataFrame:
    """Return each document's ``k`` nearest neighbours by cosine similarity of keyword weights, excluding itself.

    The result is exact, although most pairs that share a keyword are never generated.
    """
    doc_groups, queries, postings = build_keyword_groups(keywords, k + 1)
    matches = materialize(top_matches(queries, postings, k + 1).drop("place"))
    candidates = attach(
        doc_groups.select("query", col("doc").alias("source")), matches, "query"
    )
    top_k = top_k_by_score(candidates.filter(col("source") != col("doc")), "source", k)
    return top_k.select("source", "place", "doc", "score").toDF(
        "doc", "place", "related_doc", "similarity"
    )


def build_keyword_groups(
    keywords: DataFrame, n_eligible: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a mapping from ``doc`` to its group key, ``query``, plus the queries and postings for ``top_matches``.

    A keyword unique to one document contributes to its norm but matches nothing. Documents with equal weights on
    the remaining keywords, such as those generated from one template, score identically against all others. Each
    such group is therefore queried once, and only its first ``n_eligible`` documents by name can appear in results.
    """
    norm = sqrt(
        F.sum(col("weight") ** 2).over(
            Window.partitionBy("doc").orderBy("weight").rowsBetween(*_WHOLE)
        )
    )
    normalized = materialize(
        keywords.select("doc", "word", (col("weight") / norm).alias("weight"))
    )
    shared = keep_words(
        normalized,
        materialize(normalized.groupBy("word").count().filter(col("count") > 1)),
    )
    vectors = shared.groupBy("doc").agg(
        sort_array(collect_list(struct("word", "weight"))).alias("vector")
    )
    vectors = materialize(
        vectors.withColumn("query", unhex(sha2(to_json("vector"), 256)))
    )
    eligible = top_per_group(vectors, ["query"], ["doc"], n_eligible)
    eligible = materialize(eligible.select("query", "doc", "place", inline("vector")))
    queries = eligible.filter(col("place") == 1).select(
        "query", "word", col("weight").alias("query_weight")
    )
    return vectors.drop("vector"), queries, eligible.select("word", "doc", "weight")


def group_document_families(
    postings: DataFrame, docs: DataFrame, max_docs: int = 5, min_tf: int = 3
) -> DataFrame:
    """Cluster ``docs`` into families, each labelled with its first member by name, and add ``family_size``.

    Two documents are linked if both have at least ``min_tf`` occurrences of a word found in at most ``max_docs``
    documents. Linking each to the word's first such document gives the same connected components as linking all pairs.
    """
    postings = materialize(postings)
    rare_words = materialize(
        word_stats(postings).filter(col("n_docs").between(2, max_docs))
    )
    rare_postings = keep_words(postings.filter(col("tf") >= min_tf), rare_words)
    edges = rare_postings.select(
        col("doc").alias("node"),
        F.min("doc").over(Window.partitionBy("word")).alias("other"),
    )
    components = connected_components(edges).toDF("doc", "family")

    members = docs.select("doc").distinct().join(components, "doc", "left")
    members = materialize(members.withColumn("family", coalesce("family", "doc")))
    sizes = materialize(members.groupBy("family").agg(count("*").alias("family_size")))
    return attach(members, sizes, "family").select("doc", "family", "family_size")
