import re

from termloom.operators.top_matches import top_matches
from tests.support import get_physical_plan, sorted_rows, table


def test_scores_pairs_without_shuffling_by_word_and_doc(spark, as_if_large):
    queries = table(
        spark,
        "query string, word string, query_weight double",
        [("q", "a", 1.0), ("q", "b", 2.0)],
    )
    weights = [("a", "both", 3.0), ("b", "both", 2.0), ("c", "both", 9.0)]
    weights += [
        (word, f"{word}{i}", weight)
        for word, weight in (("a", 4.0), ("b", 3.0))
        for i in range(9)
    ]
    matches = top_matches(
        queries, table(spark, "word string, doc string, weight double", weights), k=2
    )
    assert not re.search(
        r"hashpartitioning\(word#\d+, doc#", get_physical_plan(matches)
    )
    assert sorted_rows(matches) == [("q", "b0", 6.0, 2), ("q", "both", 7.0, 1)]
