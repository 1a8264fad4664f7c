from termloom import workspace
from termloom.operators.associations import count_cooccurrences
from tests.support import get_physical_plan, sorted_rows, table


def test_counts_symmetric_cooccurrences_in_one_shuffle(spark):
    cooccurrences_df = count_cooccurrences(
        table(spark, "text string", [("a b a",), ("b c",), (None,)])
    )
    assert get_physical_plan(cooccurrences_df).count("Exchange") == 1
    assert sorted_rows(cooccurrences_df) == [
        ("a", "b", 2),
        ("b", "a", 2),
        ("b", "c", 1),
        ("c", "b", 1),
    ]


def test_materialize_releases_shuffles_only_for_large_tables(spark, pets, monkeypatch):
    release_calls = []
    original_release = workspace._release_shuffles
    monkeypatch.setattr(
        workspace,
        "_release_shuffles",
        lambda session: release_calls.append(original_release(session)),
    )
    small_df = workspace.materialize(count_cooccurrences(pets))
    monkeypatch.setattr(workspace, "_LARGE_TABLE_BYTES", 0)
    assert sorted_rows(workspace.materialize(count_cooccurrences(pets))) == sorted_rows(
        small_df
    )
    assert len(release_calls) == 1
