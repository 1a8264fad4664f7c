import random

import numpy as np
import pytest

from termloom.operators.graphs import connected_components, find_roots, page_rank
from termloom.queries.common_sql import unlisted, tokenize_sql
from termloom.queries.words import word_centrality
from tests.support import fetch_rows, sorted_rows, table

NEIGHBOUR_LINKS_SQL = f"""
WITH lines AS (SELECT row_number() OVER () AS line, {tokenize_sql("lower(text)")} AS words FROM corpus_lines),
places AS (SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lines),
pairs AS (
  SELECT word, lead(word) OVER (PARTITION BY line ORDER BY place) AS other FROM places WHERE {unlisted("stop_list")})
SELECT word, other, count(*) FROM (FROM pairs UNION ALL SELECT other, word FROM pairs)
WHERE word <> other GROUP BY ALL"""


def assert_matches_reference_page_rank(actual: list[tuple], edges: list[tuple]) -> None:
    """Assert that ``actual`` matches a reference PageRank computed by power iteration to convergence."""
    sources, targets, weights = map(np.array, zip(*edges))
    nodes, sources = np.unique(sources, return_inverse=True)
    targets = np.searchsorted(nodes, targets)
    transition_probs = weights / np.bincount(sources, weights)[sources]
    scores = np.ones(len(nodes))
    for _ in range(200):
        scores = 0.15 + 0.85 * np.bincount(targets, scores[sources] * transition_probs)
    assert [row[:2] for row in actual] == list(
        zip(nodes.tolist(), np.bincount(sources).tolist())
    )
    assert [row[2] for row in actual] == pytest.approx(scores.tolist(), rel=0.01)


def test_find_roots_resolves_long_parent_chains(spark, either_plan):
    forest = [(node, node - 1 if node % 20 else None) for node in range(41)]
    actual = sorted_rows(find_roots(table(spark, "node long, parent long", forest)))
    assert actual == [(node, node - node % 20, node % 20) for node in range(41)]


def test_connected_components_on_permuted_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((130, leaf) for leaf in range(100, 130)),
        (200, 200),
        (100, 130),
    ]
    actual = sorted_rows(
        connected_components(table(spark, "node long, other long", edges))
    )
    assert actual == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 131)
    ]


def test_page_rank_converges_on_graphs_where_power_iteration_oscillates(spark):
    star = [(0, leaf, leaf) for leaf in range(1, 40)]
    path = [(node, node + 1, 1) for node in range(50, 57)]
    edges = [
        edge
        for a, b, weight in [*star, *path, (90, 91, 1000)]
        for edge in ((a, b, weight), (b, a, weight))
    ]
    assert_matches_reference_page_rank(
        sorted_rows(
            page_rank(table(spark, "node long, other long, weight long", edges))
        ),
        edges,
    )


def test_word_centrality_is_within_one_percent(spark, collection):
    assert_matches_reference_page_rank(
        sorted_rows(word_centrality(spark, collection)),
        fetch_rows(collection, NEIGHBOUR_LINKS_SQL),
    )
