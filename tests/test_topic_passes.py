import pytest

from termloom import build_postings
from termloom.models.topics import fit_topics
from tests.support import rows


def test_iterations_avoid_salted_join_on_postings(pets, as_if_large, written_plans):
    topic_mixtures = fit_topics(build_postings(pets), k=2, min_gain=1.0).mixes
    assert [
        total for _, total in rows(topic_mixtures.groupBy("doc").sum("weight"))
    ] == pytest.approx([1, 1])
    assert not any("_salt" in plan for plan in written_plans.values())


def test_iteration_uses_single_cogroup_and_no_joins(pets, written_plans):
    fit_topics(build_postings(pets), k=2, min_gain=1.0)
    *_, previous_plan, last_plan = written_plans.values()
    assert "homes" in previous_plan
    assert last_plan.count("FlatMapCoGroupsInArrow") == 1
    assert "Join" not in last_plan
