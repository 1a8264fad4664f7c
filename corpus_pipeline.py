"""Five-stage pipeline that turns raw documents into training tokens.

    spark-submit corpus_pipeline.py TABLES OUTPUT

reads ``documents``, ``labels`` and ``benchmark`` from the directory TABLES, and writes the token files to
``OUTPUT/tokens`` and their manifest to ``OUTPUT/manifest``.

Every stage loads each text in full, so a task needs tens of times the size of its longest text in memory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.llm.columns import pack_rows, unpack_rows, word_count
from termloom.llm.decontamination import drop_contaminated
from termloom.llm.jaccard_join import drop_near_duplicates
from termloom.llm.mixing import assign_cyclic_weights, mix_sources
from termloom.llm.quality import drop_low_quality
from termloom.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    export_token_manifest,
    fit_quality_classifier,
    read_table,
)
from termloom.session import build_session
from termloom.sources.files import require_not_exists
from termloom.workspace import materialize, new_scratch_path, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects, including any with no letters. Duplicate rows get the same result."""
    return drop_low_quality(
        docs, fit_quality_classifier(docs, sf_dir), QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts never match and are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight.

    A document appears 0 to 3 times, always with its original id.
    """
    packed_df = pack_rows(docs, doc_id=col("doc_id"), source=col("source"))
    return unpack_rows(
        mix_sources(
            packed_df,
            assign_cyclic_weights(docs, SOURCE_WEIGHTS),
            size=word_count("row.text"),
        )
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token ids and return the manifest.

    The files go to ``path``, or to the shared scratch directory by default.
    """
    return export_token_manifest(docs, path or new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing intermediate results as Parquet, and return the manifest.

    The first four stages preserve their input columns, whatever their names. Empty input gives empty output.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, token_path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and tokenize documents."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the token files and their manifest"
    )
    args = parser.parse_args()
    spark = build_session()
    require_not_exists(spark, args.output)
    with temporary_tables(spark):
        run(spark, args.tables, f"{args.output}/tokens").write.parquet(
            f"{args.output}/manifest"
        )


if __name__ == "__main__":
    main()
