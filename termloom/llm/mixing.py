"""Mix sources to target weights by selecting whole documents to meet each source's token budget."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    try_divide,
    xxhash64,
)

from termloom.llm.columns import pack_rows, unpack_rows, word_count
from termloom.llm.prefix_sums import numbered, prefix_sums
from termloom.llm.subset_sum import fit_budget
from termloom.operators.joins import attach, broadcast_if_small
from termloom.workspace import materialize


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    sources = numbered(sources, [col("source").asc_nulls_last()], "place")
    weights = lit([float(weight) for weight in cycle])
    return sources.select("source", weights[col("place") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    The budget is ``budget_share`` of all tokens, allocated to sources by ``weights`` (``source, weight``). Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. A source
    is repeated for as many full epochs as fit. To fill the remainder, its documents are counted by exact ``size``
    (word count by default), a subset-sum fit decides how many of each length to take, and a hash of ``seed`` and
    ``doc_id`` selects them. The selection doesn't depend on partitioning or row order.

    Null is treated as a regular source. A source with no positive weight has target 0, and multiple weights for
    one source are summed. A null or negative size is treated as 0; such documents appear only in full epochs.
    Duplicate rows and rows with a null id count as separate documents. Empty input gives empty output. Other
    columns are preserved, except that those named like an output column are overwritten.
    """
    packed = pack_rows(
        docs,
        source=_source_join_key(),
        size=greatest(word_count() if size is None else size, lit(0)).cast("long"),
        draw=xxhash64(lit(seed), "doc_id"),
        row_id=monotonically_increasing_id(),
    )
    packed = materialize(packed)
    # A global row number ranks the documents within each length, and scales even when many share one length.
    ranked = numbered(packed.drop("row"), ["source", "size", "draw", "row_id"], "place")
    length_counts = ranked.groupBy("source", "size").agg(
        count("*").alias("n_docs"), F.min("place").alias("first_place")
    )
    length_counts = materialize(length_counts)

    targets = _compute_source_targets(length_counts, weights, budget_share, max_epochs)
    quotas = materialize(
        _compute_length_quotas(length_counts.join(targets, "source"), seed)
    )
    copies = col("epochs") + (col("place") < col("end_place")).cast("int")
    plan = attach(ranked, quotas, ["source", "size"]).select(
        "row_id", "source_size", "target", copies.alias("copies")
    )
    return unpack_rows(
        packed.join(broadcast_if_small(plan), "row_id"),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row as planned by :func:`plan_mix`, adding the plan's columns and a zero-based ``epoch``."""
    selected = plan_mix(docs, weights, **options).where(col("copies") > 0)
    return selected.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))


def _source_join_key() -> Column:
    """Return a non-null join key for ``source``, so that null sources match in equi-joins."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return ``source, source_size, target`` by water-filling to a common level of tokens per unit of weight.

    Sources reach their caps in ascending order of cap divided by weight. For any source, assuming that all
    earlier ones are capped gives a lower bound on the true level, and the bound is exact for the first uncapped one.
    """
    weights = weights.where(col("weight") > 0).groupBy(
        _source_join_key().alias("source")
    )
    weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = length_counts.groupBy("source").agg(
        F.sum(col("size") * col("n_docs")).alias("source_size")
    )
    sources = materialize(
        sources.join(weights, "source", "left").fillna({"weight": 0.0})
    )

    reverse_cap_order = try_divide("source_size", "weight").desc_nulls_first()
    sources, totals = prefix_sums(
        sources,
        [reverse_cap_order, "source"],
        {"later_size": "source_size", "later_weight": "weight"},
    )
    capped_size = totals["later_size"] - col("later_size") - col("source_size")
    remaining_budget = budget_share * totals["later_size"] - max_epochs * capped_size
    tokens_per_weight = sources.agg(
        F.max(try_divide(remaining_budget, col("later_weight") + col("weight")))
    ).first()[0]
    target = least(
        col("weight") * (tokens_per_weight or 0.0),
        col("source_size") * float(max_epochs),
    )
    return sources.select("source", "source_size", target.alias("target"))


def _compute_length_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute full ``epochs`` and ``end_place`` per source and length. Ranks below ``end_place`` get an extra copy.

    Each pandas group has one row per distinct length in a source, which is at most ``sqrt(2 n) + 1`` for ``n`` tokens.
    """

    def fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("size")
        source = histogram.iloc[0]
        epochs, budget = divmod(
            round(source["target"]), max(int(source["source_size"]), 1)
        )
        rng = np.random.default_rng(zlib.crc32(f"{seed}{source['source']}".encode()))
        selected_counts = fit_budget(
            histogram["size"].to_numpy(), histogram["n_docs"].to_numpy(), budget, rng
        )
        quotas = histogram.assign(
            epochs=epochs, end_place=histogram["first_place"] + selected_counts
        )
        return quotas.drop(columns=["n_docs", "first_place"])

    schema = "source string, size long, source_size long, target double, epochs int, end_place long"
    return length_counts.groupBy("source").applyInPandas(fit_source, schema)
