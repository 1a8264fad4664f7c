import pytest
from termloom.queries.search import phrase_search, proximity_search
from tests.support import table


@pytest.mark.parametrize("query", [phrase_search, proximity_search])
def test_positions_are_written_sorted_by_word_without_shuffle(
    spark, awkward_dir, tmp_path, written_plans, query
):
    query(spark, awkward_dir, f"{tmp_path}/index")
    (plan,) = (plan for path, plan in written_plans.items() if str(tmp_path) in path)
    assert "Sort [word" in plan
    assert "partitioning" not in plan
