from termloom.plans.maintenance import ReplaceableStopListIndex
from termloom.settings import BROADCAST_BYTES
from tests.support import configured, sorted_rows, table, make_words_df


def test_large_dictionary_assigns_word_ids_without_materializing_all_postings(
    spark, tmp_path, written_plans
):
    docs = "abcdefghijklmnopqrst"
    corpus = table(
        spark,
        "doc string, text string",
        [(doc, f"the ant bee cat z{doc}") for doc in docs],
    )
    index = ReplaceableStopListIndex(corpus, str(tmp_path))
    index.load(make_words_df(spark, "the"))
    written_plans.clear()
    with configured(spark, {BROADCAST_BYTES.key: 500}):
        actual = sorted_rows(index.postings().select("word_id", "word", "doc"))
    common_postings = [
        (word_id, word, doc)
        for word_id, word in enumerate(["ant", "bee", "cat"], 1)
        for doc in docs
    ]
    assert actual == common_postings + [
        (word_id, f"z{doc}", doc) for word_id, doc in enumerate(docs, 4)
    ]
    assert [
        df.count()
        for df in map(spark.read.parquet, written_plans)
        if "doc" in df.columns
    ] == [len(docs)]
