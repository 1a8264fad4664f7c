from termloom import build_postings
from termloom.models.latent_semantics import fit_semantic_space


def test_weighting_and_iterations_avoid_salted_join_of_postings(
    pets, as_if_large, written_plans
):
    assert fit_semantic_space(build_postings(pets), k=2).coordinates.count() == 4
    assert not any("_salt" in plan for plan in written_plans.values())
