"""k-means clustering of L2-normalized tf-idf document vectors over the full vocabulary."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    count_if,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from termloom.functions.numbers import total
from termloom.models.algebra import SparseMatrix, elements
from termloom.models.convergence import NotConvergedError
from termloom.models.weighting import build_count_matrix, build_normalized_tf_idf
from termloom.operators.ordering import top_rows
from termloom.workspace import IterationTables, materialize

# Hartigan updates can oscillate when applied simultaneously, so later iterations fall back to
# Lloyd updates, which always converge.
_HARTIGAN_ITERATIONS = 12


@dataclass(frozen=True)
class Clustering:
    """A k-means result: ``members`` (``doc, cluster_no, distance``) and ``centres`` (``word, cluster_no, weight``)."""

    members: DataFrame
    centres: DataFrame


def fit_clusters(
    postings: DataFrame, k: int = 6, tolerance: float = 0.02, max_iterations: int = 100
) -> Clustering:
    """Assign documents to ``k`` clusters and compute each document's exact distance to its centroid.

    Stops once the relative gain in explained variance and the fraction of documents closer to another
    centroid are both within ``tolerance``. Raises ``NotConvergedError`` if that takes more than
    ``max_iterations``. Documents with a zero vector are excluded.
    """
    with build_count_matrix(postings) as counts:
        return fit_clusters_from_counts(counts, k, tolerance, max_iterations)


def fit_clusters_from_counts(
    counts: SparseMatrix, k: int, tolerance: float, max_iterations: int = 100
) -> Clustering:
    """Like :func:`fit_clusters`, but takes the output of ``build_count_matrix`` instead of postings."""
    matrix = build_normalized_tf_idf(counts)
    assignments = _assign_initial_clusters(matrix, k)
    explained = -math.inf
    tables = IterationTables()
    for iteration in range(max_iterations):
        sizes = list(
            assignments.agg(
                *(
                    count_if(F.col("cluster_no") == cluster_no)
                    for cluster_no in range(k)
                )
            ).first()
        )
        centroids = tables.materialize(
            matrix.transposed_times(_build_membership_matrix(assignments, sizes), k)
        )
        prev_explained = explained
        docs, explained = _compute_distances(
            assignments.join(matrix.times(centroids, k), "doc"), centroids, sizes
        )
        docs = tables.materialize(docs)
        tables.advance()
        if explained - prev_explained <= tolerance * abs(explained) and _has_converged(
            docs, sizes, tolerance
        ):
            break
        assignments = _reassign_clusters(
            docs, sizes, hartigan=iteration < _HARTIGAN_ITERATIONS
        )
    else:
        raise NotConvergedError("clustering", max_iterations)
    members = docs.select(
        "doc",
        F.col("cluster_no").cast("long"),
        sqrt(_assigned_squared_distance()).alias("distance"),
    )
    centroid_weights = centroids.select(
        "word", posexplode("vector").alias("cluster_no", "weight")
    )
    return Clustering(members, centroid_weights.filter(F.col("weight") > 0))


def _assign_initial_clusters(matrix: SparseMatrix, k: int) -> DataFrame:
    """Select ``k`` seed documents by hash and assign each document to its most similar seed."""
    seeds = _seed_clusters(matrix.keys("doc"), xxhash64("doc"), list(range(k)))
    seed_vectors = materialize(
        matrix.transposed_times(_build_membership_matrix(seeds, [1] * k), k)
    )
    similarities = matrix.keys("doc").join(matrix.times(seed_vectors, k), "doc", "left")
    nearest_seed = array_position("vector", array_max("vector")) - 1
    cluster_no = coalesce(nearest_seed, pmod(xxhash64("doc"), k)).cast("int")
    return materialize(similarities.select("doc", cluster_no.alias("cluster_no")))


def _compute_distances(
    dot_products: DataFrame, centroids: DataFrame, sizes: list[int]
) -> tuple[DataFrame, float]:
    """Return each document's squared distances to the centroids (``squares``) and the explained variance."""
    vector_cols = elements("vector", len(sizes))
    corpus_sum = sum(size * col for size, col in zip(sizes, vector_cols))
    *sq_norms, corpus_sq_norm = centroids.agg(
        *(total(col * col) for col in [*vector_cols, corpus_sum])
    ).first()
    explained = sum(
        size * sq_norm for size, sq_norm in zip(sizes, sq_norms)
    ) - corpus_sq_norm / max(sum(sizes), 1)
    sq_distances = array(
        *(
            greatest(1 - 2 * dot + sq_norm, lit(0.0))
            for dot, sq_norm in zip(vector_cols, sq_norms)
        )
    )
    return (
        dot_products.select("doc", "cluster_no", sq_distances.alias("squares")),
        explained,
    )


def _has_converged(docs: DataFrame, sizes: list[int], tolerance: float) -> bool:
    n_nonempty = sum(size > 0 for size in sizes)
    misassigned = docs.filter(
        _lowest_cost_cluster(F.col("squares")) != F.col("cluster_no")
    )
    return n_nonempty == min(
        len(sizes), sum(sizes)
    ) and misassigned.count() <= tolerance * sum(sizes)


def _reassign_clusters(docs: DataFrame, sizes: list[int], hartigan: bool) -> DataFrame:
    """Reassign documents to their lowest-cost cluster and reseed empty clusters with the worst-fitting documents.

    A sparse vector is always close to a centroid it contributes to, so standard k-means stalls early.
    Hartigan's rule instead compares the actual cost a move adds to one cluster and removes from the other.
    """

    def assignment_cost(cluster_no: int, size: int) -> Column:
        if size == 0:
            return lit(math.inf)
        correction = when(
            F.col("cluster_no") == cluster_no, size / max(size - 1, 1)
        ).otherwise(size / (size + 1))
        return F.col("squares")[cluster_no] * (correction if hartigan else 1.0)

    with_costs = docs.withColumn(
        "costs", array(*(assignment_cost(i, size) for i, size in enumerate(sizes)))
    )
    reassigned = with_costs.select(
        "doc", _lowest_cost_cluster(F.col("costs")).alias("cluster_no")
    )
    empty_clusters = [i for i, size in enumerate(sizes) if size == 0]
    if not empty_clusters:
        return reassigned
    seeds = _seed_clusters(
        docs.filter(lit(sizes)[F.col("cluster_no")] > 1),
        _assigned_squared_distance().desc(),
        empty_clusters,
    )
    return materialize(
        reassigned.join(broadcast(seeds), "doc", "left_anti").unionByName(seeds)
    )


def _seed_clusters(
    docs: DataFrame, order_by: Column, cluster_nos: list[int]
) -> DataFrame:
    """Assign one seed document to each of ``cluster_nos``, taking the first documents by ``order_by``."""
    seeds = top_rows(docs, [order_by, "doc"], len(cluster_nos))
    return seeds.select("doc", lit(cluster_nos)[F.col("place") - 1].alias("cluster_no"))


def _build_membership_matrix(assignments: DataFrame, sizes: list[int]) -> DataFrame:
    """Build the document-by-cluster weight matrix that averages each cluster's documents."""
    weights = (
        (F.col("cluster_no") == i).cast("double") / max(size, 1)
        for i, size in enumerate(sizes)
    )
    return assignments.select("doc", array(*weights).alias("vector"))


def _lowest_cost_cluster(costs: Column) -> Column:
    """Return the lowest-cost cluster, keeping the current one if the difference is within rounding error."""
    min_cost = array_min(costs)
    best_cluster = (array_position(costs, min_cost) - 1).cast("int")
    return when(min_cost < costs[F.col("cluster_no")] - 1e-12, best_cluster).otherwise(
        F.col("cluster_no")
    )


def _assigned_squared_distance() -> Column:
    return F.col("squares")[F.col("cluster_no")]
