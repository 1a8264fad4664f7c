"""Every query with a SQL equivalent returns the same rows as its reference SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.cli import find_queries
from termloom.sources.tables import SCHEMAS
from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, get_data_folder, rows

QUERIES = find_queries()

# Together, these queries cover every operator whose plan depends on input size.
SIZE_DEPENDENT_QUERIES = [
    "audit_saved_index",
    "lookup_words",
    "phrase_search",
    "search_posting_blocks",
    "vocabulary_coverage",
]


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    def assert_query_matches(folder: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folder), folder, get_reference_sql(name)
        )

    # Query planning dominates small jobs, so running three concurrently takes little longer than one.
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_query_matches,
                [get_data_folder("sf0.001"), awkward_dir, empty_dir],
            )
        )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_input_plans(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    assert rows(QUERIES[name](spark, empty_dir)) == (
        [("/", 0, 0, 0)] if name == "approx_corpus_stats" else []
    )
