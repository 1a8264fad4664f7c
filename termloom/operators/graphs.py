"""Iterative graph algorithms. Each iteration is materialized to truncate lineage and avoid recomputation."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit

from termloom.operators.joins import SkewJoiner, attach
from termloom.workspace import IterationTables, materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` for a forest given as ``node, parent``, where a root's parent is null.

    Pointer jumping doubles the distance covered in each iteration, so even deep chains need few iterations.
    """
    is_root = col("parent").isNull()
    pointers = materialize(
        nodes.select(
            "node",
            coalesce("parent", "node").alias("root"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("arrived"),
        )
    )
    tables = IterationTables()
    while not (unresolved := pointers.filter(~col("arrived"))).isEmpty():
        next_pointers = pointers.toDF("root", "next_root", "next_depth", "next_arrived")
        updated = attach(unresolved, next_pointers, "root").select(
            "node", "next_root", col("depth") + col("next_depth"), "next_arrived"
        )
        pointers = tables.materialize(pointers.filter("arrived").union(updated))
        tables.advance()
    return pointers.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected edges ``node, other``, labelling each component by its smallest node.

    The smallest node itself gets no row. Each node points to its smallest neighbour, the resulting trees are
    contracted to their roots, and the much smaller contracted graph is processed recursively.
    """
    canonical_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(canonical_edges.filter(col("node") != col("other")).distinct())
    if edges.isEmpty():
        return edges.toDF("node", "component")

    parent_candidates = edges.unionByName(
        edges.select(col("other").alias("node")), allowMissingColumns=True
    )
    roots = find_roots(
        parent_candidates.groupBy("node").agg(F.min("other").alias("parent"))
    ).drop("depth")
    contracted = attach(
        attach(edges, roots, "node"), roots.toDF("other", "other_root"), "other"
    )
    root_components = connected_components(
        contracted.select("root", "other_root").toDF("node", "other")
    )
    labels = attach(roots, root_components.toDF("root", "component"), "root", "left")
    labels = labels.select("node", coalesce("component", "root").alias("component"))
    return materialize(labels.filter(col("node") != col("component")))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank as ``node, n_links, score`` for edges ``node, other, weight`` listed in both directions.

    The scores have mean 1, and each has a relative error of provably at most ``tolerance``.
    As the graph is undirected, Chebyshev acceleration applies: with the default damping the error
    shrinks by a factor of 0.56 per iteration, compared with a worst case of 0.85 for power iteration.
    """
    edges = materialize(edges)
    nodes = edges.groupBy("node").agg(
        F.count("*").alias("n_links"), F.sum("weight").alias("strength")
    )
    nodes = materialize(nodes)
    mean_strength = nodes.agg(avg("strength")).first()[0]
    initial_score = 1 - damping + damping * col("strength") / lit(mean_strength)
    state = nodes.withColumns({"score": initial_score, "earlier": initial_score})

    edge_joiner = SkewJoiner(edges, "node", reuse=True)
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    target_error = tolerance / (1 + tolerance)
    chebyshev_weight = 1.0
    expected_error = 0.0
    tables = IterationTables()
    try:
        for iteration in count():
            contributions = state.select(
                "node", (col("score") / col("strength")).alias("share")
            )
            inflow = edge_joiner.attach(contributions).groupBy(
                col("other").alias("node")
            )
            inflow = inflow.agg(
                (1 - damping + damping * F.sum(col("share") * col("weight"))).alias(
                    "image"
                )
            )
            state = tables.materialize(state.join(inflow, "node"))
            tables.advance()
            # Recompute the error bound only once it is expected to meet the target.
            expected_error *= convergence_rate
            if (
                expected_error <= target_error
                and (expected_error := _error_bound(state, damping)) <= target_error
            ):
                return state.select("node", "n_links", col("image").alias("score"))
            next_score = col("earlier") + chebyshev_weight * (
                col("image") - col("earlier")
            )
            state = state.withColumns(
                {"score": next_score, "earlier": col("score")}
            ).drop("image")
            chebyshev_weight = 1 / (
                1 - damping**2 * (chebyshev_weight / 4 if iteration else 1 / 2)
            )
    finally:
        edge_joiner.release()


def _error_bound(state: DataFrame, damping: float) -> float:
    """Bound the relative error of all scores using their residuals.

    A uniform residual of ``e * (1 - damping)`` causes a relative error of ``e``. The same residual
    per unit of strength (weighted degree) causes an error of ``e * strength``. The error budget is split
    evenly between the two, so high-strength nodes don't need far more precision than the rest.
    """
    min_share = max(
        state.agg(F.min(col("score") / col("strength"))).first()[0] or 0.0, 0.0
    )
    residual_scale = (1 - damping) * (1 + min_share * col("strength")) / 2
    return (
        state.agg(F.max(F.abs(col("image") - col("score")) / residual_scale)).first()[0]
        or 0.0
    )
