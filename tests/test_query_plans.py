"""Regression tests for the physical plans that matter for performance at scale."""

import re

import pytest

from termloom import (
    build_frequency_index,
    build_postings,
    frequency_index,
    sort_by_word,
)
from termloom.queries import counting, search, words
from termloom.sources.tables import Tables
from tests.support import get_data_folder, get_physical_plan


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (hash|range)partitioning", plan)


def test_postings_prune_columns_and_filter_stop_words_before_single_shuffle(spark):
    tables = Tables(spark, get_data_folder("sf0.001"))
    plan = get_physical_plan(
        build_postings(tables.read("corpus_lines"), tables.stop_list())
    )
    assert "ReadSchema: struct<doc:string,text:string>" in plan
    assert find_shuffles(plan) == ["hash"]
    assert plan.index("partial_count") < plan.index("BroadcastHashJoin")
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_index_aggregation_and_sort_share_one_shuffle(pets):
    assert find_shuffles(
        get_physical_plan(sort_by_word(frequency_index(build_postings(pets))))
    ) == ["range"]


def test_assigning_word_ids_adds_no_shuffle_or_join_of_postings(pets):
    plan = get_physical_plan(build_frequency_index(pets))
    assert find_shuffles(plan) == ["range"]
    assert "Join" not in plan


def test_top_stop_words_avoids_global_sort(spark):
    assert "TakeOrderedAndProject" in get_physical_plan(
        counting.top_stop_words(spark, get_data_folder("sf0.001"))
    )


def test_top_k_per_group_is_applied_before_shuffle(spark):
    plan = get_physical_plan(words.prefix_completion(spark, get_data_folder("sf0.001")))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_keyword_in_context_tokenizes_corpus_once(spark):
    plan = get_physical_plan(
        search.keyword_in_context(spark, get_data_folder("sf0.001"))
    )
    assert plan.count("regexp_extract_all(lower(text") == 1


def test_lookup_pushes_word_filter_down_to_index_scan(spark):
    plan = get_physical_plan(search.lookup_words(spark, get_data_folder("sf0.001")))
    assert "PushedFilters: [In(word" in plan


@pytest.fixture(scope="module")
def search_index(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("index"))


@pytest.mark.parametrize(
    "name",
    [
        "boolean_search",
        "wildcard_search",
        "ranked_search",
        "approx_ranked_search",
        "phrase_search",
        "proximity_search",
    ],
)
def test_searches_push_down_word_filter_and_skip_corpus_scan(
    spark, awkward_dir, search_index, name
):
    results_df = getattr(search, name)(spark, awkward_dir, search_index)
    assert re.search(r"PushedFilters: \[[^\]]*In\(word", get_physical_plan(results_df))
    assert not any("corpus_lines" in path for path in results_df.inputFiles())


def test_weights_are_sorted_within_partitions_and_written_without_shuffle(
    spark, awkward_dir, tmp_path, written_plans
):
    search.approx_ranked_search(spark, awkward_dir, str(tmp_path))
    (plan,) = (
        plan for path, plan in written_plans.items() if f"{tmp_path}/weights" in path
    )
    assert "Sort [word" in plan
    assert find_shuffles(plan) == []
