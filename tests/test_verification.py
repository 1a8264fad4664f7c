import re

from termloom import build_postings
from termloom.plans.verification import compare_postings
from tests.support import get_physical_plan, sorted_rows, table


def test_compares_aggregated_postings_without_extra_shuffle(spark):
    corpus = table(
        spark, "doc string, text string", [("a", "cat cat dog elk"), (None, "cat dog")]
    )
    stored = [
        ("cat", "a", 1),
        ("cat", "a", 1),
        ("dog", "a", 3),
        ("fox", "b", 1),
        ("cat", None, 1),
        ("dog", None, 2),
    ]
    mismatches = compare_postings(
        table(spark, "word string, doc string, tf long", stored), build_postings(corpus)
    )
    join_inputs_plan = get_physical_plan(mismatches).partition("FullOuter")[2]
    assert len(re.findall("Exchange hashpartitioning", join_inputs_plan)) == 2
    assert sorted_rows(mismatches) == [
        ("dog", None, 2, 1, "miscounted"),
        ("dog", "a", 3, 1, "miscounted"),
        ("elk", "a", 0, 1, "missing"),
        ("fox", "b", 1, 0, "extra"),
    ]
