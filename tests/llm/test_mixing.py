import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from termloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from termloom.llm.subset_sum import fit_budget, find_nearest_subset
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import rows, sorted_rows, table


def weights(spark, *pairs):
    return table(spark, "source string, weight double", pairs)


@pytest.fixture
def sized(spark):
    """Return skewed data: one source has most of the rows, and half of those have the same length."""
    rng = random.Random(0)
    sizes = {
        "hot": [7] * 300 + rng.choices(range(1, 90), k=300),
        "tiny": [4, 6],
        None: range(80),
        "unwanted": [50],
    }
    records = [
        (source, size)
        for source, source_sizes in sizes.items()
        for size in source_sizes
    ]
    return table(
        spark,
        "doc_id long, source string, n long",
        [(doc_id, *record) for doc_id, record in enumerate(records)],
    )


def test_knapsack_finds_nearest_sum():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths, counts = np.sort(rng.choice(40, 4, replace=False)), rng.integers(
            0, 4, 4
        )
        budget = int(rng.integers(0, lengths @ counts + 1))
        subset_sums = {
            int(lengths @ candidate)
            for candidate in product(*(range(count + 1) for count in counts))
        }
        selected_counts = find_nearest_subset(lengths, counts, budget, rng)
        assert (selected_counts <= counts).all()
        assert lengths @ selected_counts == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_with_equal_fraction_per_length():
    lengths = np.arange(1, 3000)
    counts = np.full(2999, 10**7)
    selected_counts = fit_budget(
        lengths,
        counts,
        budget := int(lengths @ counts) // 3 + 1,
        np.random.default_rng(0),
    )
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_excess_is_redistributed_again_when_another_source_hits_its_cap(spark):
    sources = table(
        spark,
        "doc_id long, source string, n long",
        [(1, "a", 10), (2, "b", 100), (3, "c", 890)],
    )
    plan = plan_mix(sources, weights(spark, ("a", 5), ("b", 2), ("c", 1)), col("n"))
    assert sorted_rows(plan.select("source", "target")) == [
        ("a", 30),
        ("b", 300),
        ("c", pytest.approx(670)),
    ]


def test_sources_meet_targets_and_excess_is_redistributed(spark, sized, either_plan):
    source_weights = weights(
        spark,
        ("hot", 3),
        ("tiny", 5),
        (None, 0.5),
        (None, 0.5),
        ("absent", 9),
        ("unwanted", None),
    )
    plan = plan_mix(sized, source_weights, col("n")).collect()
    remaining_budget = sum(row.size for row in plan) - 3 * 10
    targets = {
        "tiny": 3 * 10,
        "hot": 0.75 * remaining_budget,
        None: 0.25 * remaining_budget,
        "unwanted": 0,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }


def test_sampling_depends_on_seed_but_not_partitioning(spark, sized):
    def collect_copy_counts(docs, seed):
        plan = plan_mix(
            docs, weights(spark, ("hot", 1)), col("n"), budget_share=0.3, seed=seed
        )
        return sorted_rows(plan.select("doc_id", "copies"))

    assert (
        collect_copy_counts(sized.repartition(7), 1)
        == collect_copy_counts(sized, 1)
        != collect_copy_counts(sized, 2)
    )


def test_edge_case_rows_are_upsampled_to_epoch_limit(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"source": lit("web"), "doc_id": nullif("doc_id", lit(3))}
    )
    mixed = mix_sources(
        add_conflicting_columns(docs.union(docs), "size", "copies"),
        weights(spark, ("web", 1)),
        budget_share=9,
    )
    assert Counter(rows(mixed.select("doc_id", "text"))) == Counter(
        rows(docs.select("doc_id", "text")) * 6
    )
    assert sorted_rows(mixed.select("epoch").distinct()) == [(0,), (1,), (2,)]
    assert_conflicting_columns_preserved(mixed)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = table(
        spark, "source string", zip([None, "b", "B", "\U0001f33f", "～", "b"])
    )
    assert dict(rows(assign_cyclic_weights(sources, (5, 2, 1)))) == {
        "B": 5,
        "b": 2,
        "～": 1,
        "\U0001f33f": 5,
        None: 2,
    }
