from datetime import date, timedelta

import pytest
from termloom.plans.maintenance import (
    AppendOnlyDictionary,
    ReplaceableStopListIndex,
    RevisableCounts,
    RevisableIndex,
)
from termloom.sources import files
from termloom.sources.tables import SCHEMAS
from tests.awkward_tables import START
from tests.support import sorted_rows, table, make_words_df


def make_revisions_df(spark, *revisions: tuple[int, str, str | None]):
    """Build a revisions DataFrame from (day offset, document, new text) tuples. A text of None marks a delete."""
    records = [
        (day, doc, body is None, body, START + timedelta(days=day), START)
        for day, doc, body in revisions
    ]
    return table(spark, SCHEMAS["doc_revisions"], records)


@pytest.fixture
def corpus(spark):
    return table(
        spark,
        "doc string, text string",
        [("a", "ant ant"), ("a", "bee"), ("b", "bee"), ("c", "cow")],
    )


def test_index_applies_out_of_order_revisions_idempotently(spark, corpus, tmp_path):
    index = RevisableIndex(spark, str(tmp_path))
    index.load(corpus)
    index.apply(
        make_revisions_df(
            spark,
            (5, "a", "elk elk"),
            (5, "a", "elk elk"),
            (6, "b", None),
            (7, "d", "doe"),
        )
    )
    index.apply(
        make_revisions_df(spark, (1, "a", "stale"), (2, "b", "revived"), (8, "d", ""))
    )
    assert sorted_rows(index.postings()) == [("cow", "c", 1, None), ("elk", "a", 2, 5)]

    paths_before = sorted(tmp_path.iterdir())
    index.load(corpus)
    index.apply(make_revisions_df(spark, (5, "a", "elk elk"), (7, "d", "doe")))
    assert sorted(tmp_path.iterdir()) == paths_before


def test_interrupted_update_leaves_index_unchanged(
    spark, corpus, tmp_path, monkeypatch
):
    index = RevisableIndex(spark, str(tmp_path))
    index.load(corpus)
    postings_before = sorted_rows(index.postings())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        index.apply(make_revisions_df(spark, (1, "c", "elk")))
    assert sorted_rows(index.postings()) == postings_before
    index.apply(make_revisions_df(spark, (1, "c", "elk")))
    assert sorted_rows(index.postings()) == [*postings_before[:-1], ("elk", "c", 1, 1)]


def test_revisions_retract_counts_of_original_and_revised_text(spark, corpus, tmp_path):
    counts_store = RevisableCounts(corpus, str(tmp_path))
    counts_store.apply(make_revisions_df(spark, (1, "a", "elk elk cow")))
    assert sorted_rows(counts_store.counts()) == [("bee", 1), ("cow", 2), ("elk", 2)]
    for _ in range(2):
        counts_store.apply(
            make_revisions_df(
                spark, (2, "a", "elk"), (3, "b", None), (4, "unknown", None)
            )
        )
        assert sorted_rows(counts_store.counts()) == [("cow", 1), ("elk", 1)]
    assert sorted_rows(counts_store.original_counts()) == [
        ("ant", 2),
        ("bee", 2),
        ("cow", 1),
    ]


def test_word_ids_are_stable_and_assigned_once(spark, tmp_path):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    for words, month in (("elk cow cow", may), ("elk cow", may), ("fox ant elk", june)):
        batch_df = table(
            spark, "word string, month date", [(word, month) for word in words.split()]
        )
        AppendOnlyDictionary(spark, str(tmp_path)).extend(batch_df)
    actual = sorted_rows(AppendOnlyDictionary(spark, str(tmp_path)).words())
    assert actual == [
        (1, "cow", may),
        (2, "elk", may),
        (3, "ant", june),
        (4, "fox", june),
    ]


def test_stop_list_update_writes_postings_only_for_former_stop_words(
    spark, corpus, tmp_path, monkeypatch
):
    index = ReplaceableStopListIndex(corpus, str(tmp_path))
    index.load(make_words_df(spark, "ant"))
    postings_before = sorted_rows(index.postings())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        index.apply(make_words_df(spark, "bee"))
    assert (sorted_rows(index.postings()), sorted_rows(index.stop_words())) == (
        postings_before,
        [("ant",)],
    )

    index.apply(make_words_df(spark, "bee", None))
    assert sorted_rows(index.postings()) == [
        (1, "ant", "a", 2, True),
        (2, "cow", "c", 1, False),
    ]
    added_df = spark.read.parquet(f"{tmp_path}/changes-{1:010d}-*/postings")
    assert sorted_rows(added_df.select("word").distinct()) == [("ant",)]
    paths_before = sorted(tmp_path.iterdir())
    index.apply(make_words_df(spark, "bee", "bee"))
    assert sorted(tmp_path.iterdir()) == paths_before

    index.apply(make_words_df(spark))
    index.apply(make_words_df(spark, "ant", "cow"))
    assert sorted_rows(index.postings()) == [
        (1, "bee", "a", 1, True),
        (1, "bee", "b", 1, True),
    ]
