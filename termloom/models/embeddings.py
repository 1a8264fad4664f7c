"""Word embeddings from co-occurrence counts, and nearest-neighbor search over them."""

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    pandas_udf,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from termloom.models.algebra import SparseMatrix, scaled, weighted_sum
from termloom.models.cosine_search import Shard, find_candidate_balls
from termloom.models.regions import SAMPLE_PER_REGION, Regions, region_count
from termloom.models.svd import truncated_svd
from termloom.operators.joins import attach
from termloom.operators.ordering import top_per_group
from termloom.operators.word_lists import drop_words
from termloom.workspace import materialize

# This multiple of the mean total is added to every word's total, so that rare words can't dominate a dimension.
SMOOTHING = 2

WIDTH = 16


def fit_word_vectors(
    cooccurrences: DataFrame, width: int = WIDTH, tolerance: float = 0.25
) -> DataFrame:
    """Fit unit-length embeddings (``word, vector``) from the co-occurrence counts of ``word`` and ``neighbour``.

    Factorizes the log-scaled counts, normalized by the word and neighbor totals, as in spectral word
    embeddings (Stratos, Collins and Hsu, 2015). Every word with at least one co-occurrence gets a vector,
    regardless of its frequency.
    """
    with SparseMatrix(
        cooccurrences.withColumn("value", log1p("freq")),
        "word",
        "neighbour",
        tiled=True,
    ) as log_counts:
        svd = truncated_svd(_build_affinity_matrix(log_counts), width, tolerance)
    return _normalise_vectors(
        svd.vectors.withColumn("vector", scaled("vector", np.sqrt(svd.values)))
    )


def embed_vocabulary(
    postings: DataFrame, cooccurrences: DataFrame, width: int = WIDTH
) -> DataFrame:
    """Return ``word, vector`` for every word in ``postings``. ``cooccurrences`` may include extra context words.

    A word with no co-occurrences falls back to the mean direction of the other words in its documents. If none
    of those has an embedding, its vector is null.
    """
    postings = materialize(postings)
    embeddings = materialize(fit_word_vectors(cooccurrences, width))
    width = embeddings.agg(F.max(size("vector"))).first()[0] or 1
    oov_postings = materialize(drop_words(postings, embeddings))
    context_postings = attach(
        postings, oov_postings.select("doc").distinct(), "doc", "left_semi"
    )
    doc_vectors = (
        attach(context_postings, embeddings, "word")
        .groupBy("doc")
        .agg(weighted_sum("vector", "tf", width))
    )
    doc_vectors = materialize(_normalise_vectors(doc_vectors))
    imputed = (
        attach(oov_postings, doc_vectors, "doc")
        .groupBy("word")
        .agg(weighted_sum("vector", "tf", width))
    )
    return (
        postings.select("word")
        .distinct()
        .join(embeddings.unionByName(_normalise_vectors(imputed)), "word", "left")
    )


def find_nearest_words(
    vectors: DataFrame, k: int = 5, block_size: int = 1024, shard_size: int = 2**17
) -> DataFrame:
    """Return each word's exact ``k`` nearest neighbors by cosine, as ``word, place, neighbour, similarity``.

    The unit vectors are partitioned into spatial regions and then into shards of up to about ``shard_size`` words,
    which stay balanced even on skewed data. Each shard is split into blocks of similar words. A word's own block
    gives a lower bound on its ``k``-th highest similarity, and regions and blocks that can't meet that bound are
    pruned. Neither size affects the result. Ties at nine decimal places are broken alphabetically by neighbor.
    """
    spark = vectors.sparkSession
    n_words, width = vectors.agg(count("*"), F.max(size("vector"))).first()
    if not n_words:
        return spark.createDataFrame(
            [], "word string, place long, neighbour string, similarity double"
        )
    target_shards = max(
        ceil(n_words / shard_size),
        min(spark.sparkContext.defaultParallelism, n_words // block_size),
    )
    regions = _fit_regions(vectors, n_words, region_count(target_shards, width))
    per_region = ceil(target_shards / len(regions.centres))
    n_shards = per_region * len(regions.centres)

    def add_lower_bounds(pdf: pd.DataFrame) -> pd.DataFrame:
        return Shard(pdf, block_size).with_floors(k)

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Index the shard's own rows, which are sorted first, then stream the query rows against that index."""
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if batch["is_visitor"].any():
                break
        if buffered and len(index_rows := pd.concat(buffered).query("not is_visitor")):
            shard = Shard(index_rows, block_size)
            for queries in filter(
                len, chain([buffered[-1].query("is_visitor")], batches)
            ):
                yield shard.offers_to(Shard(queries, block_size), k)

    assigned = _assign_regions(vectors, regions, per_region)
    by_shard = assigned.repartitionById(n_shards, "shard").groupBy("shard")
    indexed = materialize(by_shard.applyInPandas(add_lower_bounds, assigned.schema))
    search_input = _visits(indexed, regions, per_region).withColumn(
        "is_visitor", lit(True)
    )
    search_input = search_input.unionByName(
        indexed.drop("region", "radius").withColumn("is_visitor", lit(False))
    )
    search_input = search_input.repartitionById(n_shards, "shard").sortWithinPartitions(
        "is_visitor"
    )
    candidates = search_input.mapInPandas(
        search_partition, "word string, neighbour string, similarity double, grade long"
    )
    top_k = top_per_group(candidates, ["word"], [desc("grade"), "neighbour"], k)
    return top_k.select("word", "place", "neighbour", "similarity")


def _fit_regions(vectors: DataFrame, n_words: int, n_regions: int) -> Regions:
    sample_size = n_regions * SAMPLE_PER_REGION
    sample_hash = xxhash64(lit("sample"), "word")
    sampled = vectors.where(sample_hash / 2.0**64 + 0.5 <= 2 * sample_size / n_words)
    points, tiebreakers = (
        sampled.orderBy(sample_hash)
        .limit(sample_size)
        .select("vector", xxhash64("word"))
        .toArrow()
    )
    return Regions.fit(np.stack(points.to_numpy()), tiebreakers.to_numpy(), n_regions)


def _assign_regions(vectors: DataFrame, regions: Regions, per_region: int) -> DataFrame:
    """Add each word's ``region``, its distance from the region's center (``radius``) and its ``shard``."""
    broadcast_regions = vectors.sparkSession.sparkContext.broadcast(vars(regions))

    @pandas_udf("region int, radius double")
    def locate_udf(points: pd.Series, tiebreakers: pd.Series) -> pd.DataFrame:
        region, radius = Regions(**broadcast_regions.value).locate(
            np.stack(points), tiebreakers.to_numpy()
        )
        return pd.DataFrame({"region": region, "radius": radius})

    assigned = vectors.withColumn("at", locate_udf("vector", xxhash64("word"))).select(
        "word", "vector", "at.*"
    )
    shard = col("region") * per_region + pmod(xxhash64("word"), per_region)
    return assigned.withColumn("shard", shard.cast("int")).withColumn(
        "floor", lit(None).cast("double")
    )


def _visits(residents: DataFrame, regions: Regions, per_region: int) -> DataFrame:
    """Replicate each word as a query to every ``shard`` of the regions that could meet its lower bound."""
    region_ids, radii = (
        column.to_numpy()
        for column in residents.groupBy("region").agg(F.max("radius")).toArrow()
    )
    broadcast_balls = residents.sparkSession.sparkContext.broadcast(
        (regions.centres[region_ids], radii)
    )

    @pandas_udf("array<int>")
    def candidate_regions_udf(points: pd.Series, lower_bounds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                region_ids[mask]
                for mask in find_candidate_balls(
                    np.stack(points), lower_bounds.to_numpy(), *broadcast_balls.value
                )
            ]
        )

    routed = residents.withColumn(
        "region", explode(candidate_regions_udf("vector", "floor"))
    )
    shards = sequence(col("region") * per_region, (col("region") + 1) * per_region - 1)
    return routed.select("word", "vector", "floor", explode(shards).alias("shard"))


def _normalise_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize the ``vector`` column, dropping rows with a zero vector."""
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    nonzero = df.withColumn("length", norm).where(col("length") > 0)
    return nonzero.withColumn(
        "vector", transform("vector", lambda x: x / col("length"))
    ).drop("length")


def _build_affinity_matrix(log_counts: SparseMatrix) -> SparseMatrix:
    totals = materialize(
        log_counts.entries.groupBy("word").agg(F.sum("value").alias("total"))
    )
    pseudocount = SMOOTHING * (totals.agg(avg("total")).first()[0] or 0.0)
    factors = totals.select("word", 1 / sqrt(col("total") + pseudocount))
    return log_counts.scaled("word", factors).scaled("neighbour", factors)
