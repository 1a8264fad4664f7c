"""Test the queries against SQL or plain Python references on the full sample tables, and on empty tables."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termloom.llm import queries, queries_sql
from termloom.workspace import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    align_tokens_by_bytes,
    library_ids,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, get_data_folder, rows, sorted_rows, table

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, folder) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def frame(folder: str, table_name: str) -> pd.DataFrame:
    records = pd.read_parquet(f"{folder}/{table_name}.parquet")
    return records.set_index(records.columns[0]).sort_index()


def manifest(texts: list[tuple[int, str]]) -> list[tuple]:
    expected, offset = [], 0
    for doc_id, text in texts:
        token_ids = np.array([*library_ids(text), queries.END_ID], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    return expected


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "benchmark_overlap", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        folder,
        getattr(queries_sql, name.upper()),
    )


def test_source_mix_reaches_nearest_achievable_size_per_source(spark, folder):
    mix = queries.source_mix(spark, folder).toPandas().set_index("doc_id").sort_index()
    assert mix["size"].tolist() == [
        len(text.encode().split()) for text in frame(folder, "documents").text
    ]
    sources = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    weights = np.resize(queries.SOURCE_WEIGHTS, len(sources))
    assert sources.target.tolist() == pytest.approx(
        weights * mix["size"].sum() / weights.sum()
    )
    for source, sizes in mix.groupby("source")["size"]:
        target, subset_sums = round(sources.target[source]), {0}
        remainder = target % sizes.sum()
        for size in sizes:
            subset_sums |= {total + size for total in subset_sums}
        assert abs(sources.taken[source] - target) == min(
            abs(total - remainder) for total in subset_sums
        )


def test_token_files_and_counts_match_reference_tokenizer(spark, folder):
    expected = manifest(list(frame(folder, "documents").text.items()))
    assert sorted_rows(queries.token_file_manifest(spark, folder)) == expected
    counts = sorted_rows(queries.document_token_counts(spark, folder))
    texts = frame(folder, "documents").text
    assert counts == [
        (doc_id, len(texts[doc_id].encode()), n - 1, n - 1 > 512)
        for doc_id, _, n, _ in expected
    ]


def test_shards_are_balanced_by_bytes(spark, folder):
    shards = (
        queries.byte_balanced_shards(spark, folder).toPandas().sort_values("doc_id")
    )
    assert shards.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in frame(folder, "documents").text
    ]
    assert shards.slot.tolist() == shards.groupby("shard").cumcount().tolist()
    assert set(shards.law) == {"bytes"}
    assert shards.grown_shard.isna().all()
    sizes = shards.groupby("shard")["size"].sum()
    assert sizes.tolist() == pytest.approx(
        [sizes.mean()] * queries.N_SHARDS, abs=int(shards["size"].max())
    )


def test_main_text_matches_article_element(spark, folder):
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page in frame(folder, "pages").html
    )
    texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert [row[2:] for row in sorted_rows(queries.page_main_text(spark, folder))] == [
        (text, len(text)) for text in texts
    ]


def test_predicted_languages_match_url_paths_unseen_by_model(spark, folder):
    predictions = queries.page_languages(spark, folder).toPandas()
    assert np.mean(predictions.lang == predictions.url.str.split("/").str[3]) >= 0.97


def test_quality_accuracy_on_held_out_labels(spark, folder):
    scores = (
        queries.quality_scores(spark, folder)
        .toPandas()
        .join(frame(folder, "labels"), "doc_id", "inner")
    )
    assert np.mean((scores.predicted == scores.quality)[scores.held_out]) >= 0.95


@pytest.mark.parametrize(
    "query, n_folds, fold",
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
    ids=["quality", "toxic"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, folder, tmp_path, query, n_folds, fold
):
    def is_held_out(doc_ids: pd.Series) -> list[bool]:
        return [
            zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids
        ]

    labels = frame(folder, "labels")
    labels[is_held_out(labels.index)] ^= 1
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    frame(folder, "documents").assign(lang="xx", source="any").reset_index().to_parquet(
        tmp_path / "documents.parquet"
    )
    scores = sorted_rows(query(spark, folder))
    assert scores == sorted_rows(query(spark, str(tmp_path)))
    assert [row[1] for row in scores] == is_held_out(frame(folder, "documents").index)
    assert all(predicted == (score >= 0.3) for _, _, score, predicted, *_ in scores)


def test_toxicity_false_positive_rate_and_recall_on_held_out_labels(spark):
    larger_folder = get_data_folder("sf0.1")
    scores = (
        queries.toxicity_scores(spark, larger_folder)
        .toPandas()
        .join(frame(larger_folder, "labels"), "doc_id", "inner")
    )
    positive_rate_by_label = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] <= 0.02
    assert positive_rate_by_label[1] >= 0.85


def test_whitened_embeddings_match_exact_covariance_eigendecomposition(spark, folder):
    quantized = (
        np.floor(
            64 * np.stack(frame(folder, "embeddings").embedding).astype(float)
        ).astype(np.int64)
        + 10**6
    )
    n_rows = len(quantized)
    scaled = n_rows * quantized - quantized.sum(axis=0)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(scaled.T @ scaled / n_rows**3)
    )
    expected = (scaled / n_rows @ eigenvectors / np.sqrt(variances))[:, :32]

    result = (
        queries.whitened_embeddings(spark, folder)
        .toPandas()
        .pivot(index="vec_id", columns="component")
    )
    assert result.whitened.columns.tolist() == list(range(1, 33))
    whitened = result.whitened.to_numpy()
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        result.explained.drop_duplicates(),
        [variances[:32] / variances.sum()],
        rtol=1e-12,
    )
    assert (result.deviation.to_numpy() == (scaled**2).sum(axis=1, keepdims=True)).all()
    assert (result.n.to_numpy() == n_rows).all()
    assert 0 < result.identity_error.to_numpy().max() < 1e-12


def test_token_alignments_match_brute_force(spark, folder):
    texts = frame(folder, "documents").text
    expected = [
        (
            doc_id,
            *sizes,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for doc_id, (*sizes, groups, _, n_best, count_sum) in zip(
            texts.index, align_tokens_by_bytes(texts.tolist())
        )
    ]
    assert sorted_rows(queries.token_alignments(spark, folder)) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.page_main_text,
        queries.benchmark_overlap,
        queries.quality_scores,
        queries.byte_balanced_shards,
        queries.page_languages,
        queries.nearest_embeddings,
        queries.whitened_embeddings,
        queries.token_alignments,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_every_pipeline_stage_takes_effect(spark, folder):
    sample = frame(folder, "documents")
    labels = frame(folder, "labels")
    good_texts = (
        sample.loc[labels.index[labels.quality == 1]].sort_values("n_chars").text
    )
    # Inject two synthetic documents: a near-duplicate and one that quotes a benchmark item.
    injected_texts = {
        9001: f"{good_texts.iloc[-1]} The end.",
        9002: f"{good_texts.iloc[30][:400]} {frame(folder, 'benchmark').text[0]}",
    }
    records = [
        (*record, None)
        for record in [
            *injected_texts.items(),
            *enumerate(EDGE_CASE_TEXTS, 8000),
            (None, "No id."),
        ]
        * 2
    ]
    docs = queries.read_table(spark, folder, "documents")
    docs = docs.unionByName(
        table(spark, "doc_id long, text string, source string", records),
        allowMissingColumns=True,
    )
    docs, expected_columns, stage_outputs = (
        add_conflicting_columns(docs, "size"),
        [*docs.columns, *CONFLICTING_COLUMNS, "size"],
        {},
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == expected_columns
        assert rows(docs.select("size").distinct()) == [("mine",)]
        stage_outputs[name] = (
            docs.select("doc_id", "text").toPandas().set_index("doc_id").text
        )

    assert (
        np.mean(labels.index.isin(stage_outputs["quality"].index) == labels.quality)
        >= 0.98
    )
    assert set(injected_texts) <= set(stage_outputs["quality"].index)
    assert set(injected_texts) & set(stage_outputs["near_duplicates"].index) == {9002}
    assert stage_outputs["near_duplicates"][
        stage_outputs["near_duplicates"].duplicated()
    ].tolist() == ["No id."]
    assert 9002 not in stage_outputs["decontamination"].index
    assert len(stage_outputs["decontamination"]) > 0.9 * len(
        stage_outputs["near_duplicates"]
    )
    assert set(stage_outputs["mixing"].index.dropna()) < set(
        stage_outputs["decontamination"].index.dropna()
    )
    assert 1 < stage_outputs["mixing"].index.value_counts().max() <= 3
    written_manifest = sorted(
        rows(corpus_pipeline.STAGES[-1][1](spark, docs, folder)), key=lambda row: row[1]
    )
    assert written_manifest == manifest(sorted_rows(docs.select("doc_id", "text")))
