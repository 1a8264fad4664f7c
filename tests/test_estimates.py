"""Check that approximate queries stay within their error bounds, using exact DuckDB results as the reference."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from termloom.operators import summaries
from termloom.operators.estimates import (
    estimate_document_frequencies,
    estimate_stop_words,
)
from termloom.queries import estimates, search
from termloom.queries.common_sql import CORPUS_CTES, SEARCH_CTES
from termloom.queries.search_sql import BM25_SCORES
from tests.support import (
    configured,
    get_data_folder,
    fetch_rows,
    rows,
    sorted_rows,
    table,
)


def fetch_exact_results(folder: str, select_sql: str) -> list[tuple]:
    return fetch_rows(folder, f"WITH {CORPUS_CTES}, {SEARCH_CTES} {select_sql}")


def test_index_size_is_within_five_percent(spark, collection):
    exact = fetch_exact_results(
        collection,
        """SELECT coalesce(folder, '/'), count(word), count(DISTINCT word), count(DISTINCT word || '/' || doc)
           FROM (SELECT DISTINCT folder FROM corpus_lines) LEFT JOIN tokens USING (folder) GROUP BY ROLLUP (folder)""",
    )
    actual = sorted_rows(estimates.approx_corpus_stats(spark, collection))
    assert [row[:2] for row in actual] == [row[:2] for row in sorted(exact)]
    for actual_row, exact_row in zip(actual, sorted(exact)):
        assert actual_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_estimated_stop_words_are_accurate_and_deterministic(spark, collection):
    exact = dict(
        fetch_exact_results(
            collection, "SELECT word, freq FROM counts WHERE freq >= 3400"
        )
    )
    actual = dict(rows(estimates.approx_stop_words(spark, collection)))
    assert (
        {word for word, freq in exact.items() if freq >= 5000}
        <= actual.keys()
        <= exact.keys()
    )
    assert actual == pytest.approx({word: exact[word] for word in actual}, rel=0.15)
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 50_000,
            "spark.sql.shuffle.partitions": 7,
        },
    ):
        assert dict(rows(estimates.approx_stop_words(spark, collection))) == actual


def test_estimated_stop_words_are_independent_of_input_partitioning(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    lines = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    original, repartitioned = (
        sorted_rows(estimates.approx_stop_words(spark, path))
        for path in (folder, str(tmp_path))
    )
    assert original == repartitioned != []


def test_words_occurring_only_in_duplicates_of_one_row_are_counted_exactly(spark):
    duplicates_df = table(
        spark, "id long, text string", list(enumerate("abcdefgh")) * 4001
    )
    assert dict(rows(estimate_stop_words(duplicates_df, ["id"]))) == dict.fromkeys(
        "abcdefgh", 4001
    )


def test_sampling_is_robust_to_long_lines_duplicates_and_bursts(spark):
    texts = [
        "long " * 4001,
        "shy " * 4000,
        *["copied"] * 9000,
        *["b " * 40] * 101,
        *["c " * 40] * 100,
        None,
    ]
    actual = dict(
        rows(
            estimate_stop_words(
                table(spark, "id long, text string", enumerate(texts)), ["id"]
            )
        )
    )
    assert actual == {"long": 4001, "copied": pytest.approx(9000, rel=0.05), "b": 4040}


def test_document_frequencies_are_accurate_for_very_common_words(spark):
    doc_counts = {f"word{power}": 3**power for power in range(13)}
    words = table(spark, "word string, size long", doc_counts.items())
    tokens = words.select("word", explode(sequence(lit(1), "size")).alias("doc"))
    result_df = estimate_document_frequencies(tokens.union(tokens))
    assert dict(rows(result_df.select("word", "n_docs"))) == pytest.approx(
        doc_counts, rel=0.1
    )


def test_document_frequencies_are_within_ten_percent(spark, collection):
    exact = sorted(
        fetch_exact_results(collection, "SELECT word, freq, n_docs FROM word_stats")
    )
    actual = sorted_rows(estimates.approx_document_frequencies(spark, collection))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(1 <= n_docs <= freq for _, freq, n_docs in actual)
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in exact], rel=0.1, abs=2
    )


def test_length_quantiles_are_within_rank_error_bound(spark, collection):
    lengths = sorted(
        length
        for (length,) in fetch_exact_results(
            collection, "SELECT n_docs FROM word_stats"
        )
    )
    actual = dict(rows(estimates.approx_posting_length_quantiles(spark, collection)))
    assert list(actual) == [500, 750, 900, 990, 999, 1000]
    assert actual[1000] == lengths[-1]
    tolerance = 0.0005 * len(lengths) + 1
    for permille, length in actual.items():
        rank = len(lengths) * permille / 1000
        assert (
            length
            in lengths[math.ceil(rank - tolerance) - 1 : math.floor(rank + tolerance)]
        )


def test_count_min_sketch_never_underestimates_and_rarely_exceeds_error_bound(
    spark, collection
):
    exact = dict(
        fetch_exact_results(
            collection,
            "SELECT word, coalesce(freq, 0) FROM search_words LEFT JOIN counts USING (word)",
        )
    )
    [(n_tokens,)] = fetch_exact_results(collection, "SELECT count(*) FROM tokens")
    actual = dict(rows(estimates.approx_word_count_lookup(spark, collection)))
    assert actual.keys() == exact.keys()
    errors = [actual[word] - exact[word] for word in exact]
    assert min(errors) >= 0
    assert sum(error > math.ceil(0.0001 * n_tokens) for error in errors) <= 0.02 * len(
        errors
    )


def test_sketch_size_is_bounded_regardless_of_vocabulary_size(spark):
    counts = (
        spark.range(400_000)
        .select(lit("f"), "id", lit(1))
        .toDF("folder", "word", "freq")
    )
    assert (
        summaries.build_count_min_sketches(counts, "folder").count()
        <= summaries.SKETCH_DEPTH * summaries.SKETCH_WIDTH
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(
    spark, collection
):
    matches_sql = """SELECT search_id, doc FROM required JOIN postings USING (word)
                 GROUP BY search_id, doc, n_required HAVING count(*) = n_required"""
    exact = set(fetch_exact_results(collection, matches_sql))
    [(n_docs,)] = fetch_exact_results(
        collection, "SELECT count(DISTINCT doc) FROM postings"
    )
    [(n_searches,)] = fetch_exact_results(
        collection, "SELECT count(DISTINCT search_id) FROM required"
    )
    actual = rows(estimates.approx_document_filters(spark, collection))
    assert len(actual) == len(set(actual))
    assert exact <= set(actual)
    assert len(actual) - len(exact) <= 0.01 * (n_docs * n_searches - len(exact))


def test_large_vocabulary_does_not_saturate_bloom_filter(spark):
    word = col("id").cast("string").alias("word")
    filters = summaries.build_document_bloom_filters(
        spark.range(32_768).select(lit("huge").alias("doc"), word)
    )
    required = spark.range(30_000, 40_000).select(
        col("id").alias("search_id"), word, lit(1).alias("n_required")
    )
    matched_ids = {
        search_id
        for search_id, _ in rows(summaries.shortlist_documents(filters, required))
    }
    expected_ids = set(range(30_000, 32_768))
    assert expected_ids <= matched_ids
    assert len(matched_ids - expected_ids) <= 0.005 * (10_000 - len(expected_ids))


def test_pruned_ranking_has_exact_scores_and_recalls_nine_of_top_ten(spark, collection):
    exact = defaultdict(dict)
    actual = defaultdict(dict)
    for search_id, doc, score in fetch_rows(collection, BM25_SCORES):
        exact[search_id][doc] = score
    for search_id, doc, score in rows(search.approx_ranked_search(spark, collection)):
        actual[search_id][doc] = score
    assert actual.keys() == exact.keys()
    for search_id, scores in exact.items():
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert actual[search_id] == pytest.approx(
            {doc: scores[doc] for doc in actual[search_id]}
        )
        assert len(actual[search_id]) == len(top_scores)
        assert sorted(actual[search_id].values(), reverse=True)[:9] == pytest.approx(
            top_scores[:9]
        )
