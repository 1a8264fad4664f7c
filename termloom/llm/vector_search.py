"""Exact top-k inner product search, with one ball tree per shard and pruning thresholds shared across shards.

Candidates are partitioned into spatial regions, and each region into shards of bounded size, whose trees are built
once and materialized. A query probes its most promising shards first, in rounds of increasing size: one shard,
then seven more, and so on. After each round, its kth best score becomes the threshold used to skip regions whose
bounding ball can't reach that score and to prune the trees in the remaining regions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    desc,
    explode,
    format_string,
    greatest,
    inline,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from termloom.llm.ball_tree import (
    NO_SCORE,
    OUT_OF_RANGE,
    BallTree,
    TopKMatches,
    upper_bounds,
)
from termloom.llm.sampling import hash_sample
from termloom.llm.tasks import lengths_to_offsets
from termloom.llm.vectors import is_finite, vectors_to_matrix
from termloom.models.regions import SAMPLE_PER_REGION, Regions, region_count
from termloom.operators.ordering import top_per_group
from termloom.workspace import materialize

# Approximate maximum number of vector components per shard.
SHARD_VALUES = 2 * 1024 * 1024

_ROUND_GROWTH_FACTOR = 8
_TREE_SCHEMA = "shard int, region int, radius double, tree binary"
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` largest inner products, or all if fewer exist.

    Both inputs need ``vec_id`` and an integer-valued ``vector``, stored as integers or as doubles from ``quantise``.
    Ranks start at 1, and ties are broken by the smaller ``vec_id``. With ``exclude_self``, a query doesn't match
    the candidate with the same id. Neither input is broadcast or collected.

    Scores are exact for vectors of any length; evaluating the result fails only if a returned score overflows
    64 bits. Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate ids are deduplicated by keeping the greatest vector. The result is empty if either input
    is empty, and other columns are ignored.
    """
    return VectorIndex(candidates, shard_values).search(queries, k, exclude_self)


class VectorIndex:
    """A materialized ball tree index over candidate vectors, reusable across searches. See :func:`top_k_search`."""

    def __init__(self, candidates: DataFrame, shard_values: int = SHARD_VALUES):
        self._spark = candidates.sparkSession
        candidates = materialize(_clean_vectors(candidates))
        n_candidates, self._width = candidates.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        self.n_shards = 0
        if n_candidates:
            min_shards = max(
                self._spark.sparkContext.defaultParallelism,
                -(-n_candidates * self._width // shard_values),
            )
            regions = self._fit_regions(
                candidates, region_count(min_shards, self._width)
            )
            self._per_region = -(-min_shards // len(regions.centres))
            self.n_shards = self._per_region * len(regions.centres)
            self._trees = materialize(self._build_trees(candidates, regions))
            region_ids, radii = (
                col.to_numpy()
                for col in self._trees.groupBy("region").agg(F.max("radius")).toArrow()
            )
            self._balls = self._spark.sparkContext.broadcast(
                (region_ids, regions.centres[region_ids], radii)
            )

    def search(
        self, queries: DataFrame, k: int, exclude_self: bool = False
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches."""
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = materialize(_clean_vectors(queries))
        search_shard = partial(
            _search_shard, width=self._width, k=k, exclude_self=exclude_self
        )
        top_k = self._spark.createDataFrame([], f"{_MATCH_SCHEMA}, place long").limit(0)
        n_probed = 0
        while n_probed < self.n_shards:
            round_end = min(max(_ROUND_GROWTH_FACTOR * n_probed, 1), self.n_shards)
            thresholds = (
                top_k.filter(F.col("place") == k)
                .drop("place")
                .toDF("vec_id", "floor_id", "floor_score")
            )
            probes = self.visits(
                queries.join(thresholds, "vec_id", "left"), n_probed, round_end
            )
            shard_input = self._trees.select("shard", "tree").unionByName(
                probes, allowMissingColumns=True
            )
            shard_input = shard_input.repartitionById(
                self.n_shards, "shard"
            ).sortWithinPartitions(F.col("tree").isNull())
            matches = top_k.drop("place").union(
                shard_input.mapInArrow(search_shard, _MATCH_SCHEMA)
            )
            top_k = materialize(
                top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
            )
            n_probed = round_end
        error_message = format_string(
            "The score of %d and %d doesn't fit 64 bits", "query_id", "vec_id"
        )
        score = when(F.abs("score") < OUT_OF_RANGE, F.col("score")).otherwise(
            raise_error(error_message)
        )
        return top_k.select(
            "query_id",
            F.col("place").cast("int").alias("rank"),
            "vec_id",
            score.alias("score"),
        )

    def visits(self, queries: DataFrame, start: int, end: int) -> DataFrame:
        """Route each query to every ``shard`` at positions ``[start, end)`` of its probe order.

        Shards in regions that can't reach the query's current kth score are skipped.
        """
        region_balls = self._balls
        width = self._width
        shards_per_region = self._per_region

        @arrow_udf("array<struct<turn: long, region: int>>")
        def select_regions(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            (region_ids, centres, radii), points = (
                region_balls.value,
                vectors_to_matrix(vectors, width).astype(np.float64),
            )
            ranks = np.arange(len(region_ids))[
                start // shards_per_region : (end - 1) // shards_per_region + 1
            ]
            # Use integer values so that the probe order is deterministic across rounds and machines.
            centre_scores = np.einsum(
                "qw,rw->qr", points, np.rint(centres * SAMPLE_PER_REGION)
            )
            selected = np.argsort(-centre_scores, axis=1, kind="stable")[:, ranks]
            bounds = np.take_along_axis(
                upper_bounds(points, centres, radii), selected, axis=1
            )
            can_improve = bounds >= thresholds.fill_null(NO_SCORE).to_numpy()[:, None]
            fields = ranks[can_improve.nonzero()[1]], region_ids[selected[can_improve]]
            probes = pa.StructArray.from_arrays(fields, ["turn", "region"])
            return pa.ListArray.from_arrays(
                lengths_to_offsets(can_improve.sum(axis=1)), probes
            )

        region_start = F.col("turn") * shards_per_region
        steps = sequence(
            greatest(region_start, lit(start)),
            least(region_start + shards_per_region, lit(end)) - 1,
        )
        shard = (
            F.col("region") * shards_per_region
            + (F.col("step") + pmod(xxhash64("vec_id"), shards_per_region))
            % shards_per_region
        )
        routed = queries.select("*", inline(select_regions("vector", "floor_score")))
        return routed.withColumn("step", explode(steps)).select(
            *queries.columns, shard.cast("int").alias("shard")
        )

    def _fit_regions(self, candidates: DataFrame, n_regions: int) -> Regions:
        sample = hash_sample(
            candidates, xxhash64(lit("sample"), "vec_id"), n_regions * SAMPLE_PER_REGION
        )
        vectors, id_hashes = sample.select("vector", xxhash64("vec_id")).toArrow()
        points = vectors_to_matrix(vectors.combine_chunks(), self._width).astype(
            np.float64
        )
        return Regions.fit(points, id_hashes.to_numpy(), n_regions)

    def _build_trees(self, candidates: DataFrame, regions: Regions) -> DataFrame:
        """Build one row per shard: ``shard, region, tree``, and its bounding ``radius`` around the region's centre."""
        regions_bc = self._spark.sparkContext.broadcast(vars(regions))
        width = self._width
        shards_per_region = self._per_region

        @arrow_udf("region int, radius double")
        def assign_region(vectors: pa.Array, id_hashes: pa.Array) -> pa.Array:
            fields = Regions(**regions_bc.value).locate(
                vectors_to_matrix(vectors, width).astype(np.float64),
                id_hashes.to_numpy(),
            )
            return pa.StructArray.from_arrays(fields, ["region", "radius"])

        assigned = candidates.withColumn(
            "at", assign_region("vector", xxhash64("vec_id"))
        ).select("vec_id", "vector", "at.*")
        shard = F.col("region") * shards_per_region + pmod(
            xxhash64("vec_id"), shards_per_region
        )
        sharded = assigned.withColumn("shard", shard.cast("int")).repartitionById(
            self.n_shards, "shard"
        )
        return sharded.mapInArrow(partial(_build_shard, width=width), _TREE_SCHEMA)


def _clean_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "long"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    ).dropna()
    return (
        df.filter(is_finite("vector"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _build_shard(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        rows = pa.concat_batches(batches)
        tree = BallTree.build(
            rows["vec_id"].to_numpy(), vectors_to_matrix(rows["vector"], width)
        )
        metadata = {
            "shard": rows["shard"][:1],
            "region": rows["region"][:1],
            "radius": [np.max(rows["radius"])],
        }
        yield pa.record_batch({**metadata, "tree": [tree.to_bytes()]})


def _search_shard(
    batches: Iterator[pa.RecordBatch], width: int, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    """Load the shard's tree from the partition's first row, then search it with each batch of queries."""
    if (first_batch := next(batches, None)) is None or not first_batch["tree"][
        0
    ].is_valid:
        return
    tree = BallTree.from_bytes(first_batch["tree"][0].as_py())
    for batch in filter(len, chain([first_batch[1:]], batches)):
        query_ids = batch["vec_id"].to_numpy()
        top_k = TopKMatches(
            *(
                batch[name].fill_null(NO_SCORE).to_numpy()
                for name in ("floor_score", "floor_id")
            ),
            k,
        )
        tree.search(
            vectors_to_matrix(batch["vector"], width),
            top_k,
            query_ids if exclude_self else None,
        )
        query_indices, scores, vec_ids = top_k.found()
        yield pa.record_batch(
            {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
        )
