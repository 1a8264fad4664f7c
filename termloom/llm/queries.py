"""Queries that run each operator on a full table from a directory of Parquet tables, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from termloom.llm.boosting import BoostedTrees
from termloom.llm.columns import byte_count, word_count
from termloom.llm.cross_tokenizer import TokenizerPair
from termloom.llm.decontamination import find_contamination
from termloom.llm.jaccard_join import JaccardJoin
from termloom.llm.language import identify_languages, train_text_model
from termloom.llm.main_text import (
    bootstrap_labels,
    extract_main_text,
    train_content_model,
)
from termloom.llm.mixing import assign_cyclic_weights, plan_mix
from termloom.llm.quality import score_quality, train_quality_model
from termloom.llm.sharding import assign_shards, record_bytes
from termloom.llm.token_counts import count_tokens
from termloom.llm.token_files import read_token_files, write_token_files
from termloom.llm.toxicity import score_toxicity, train_toxicity_model
from termloom.llm.vector_search import top_k_search
from termloom.llm.vectors import is_finite, quantise
from termloom.llm.whitening import (
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from termloom.sources.files import literal
from termloom.workspace import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2
QUALITY_THRESHOLD = 0.3
N_FOLDS = 5
N_SHARDS = 40
CONTEXT_TOKENS = 512
STEPS_PER_UNIT = 64
ZERO_POINT = 1_000_000
N_COMPONENTS = 32
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


def is_held_out(n_folds: int = N_FOLDS, fold: int = 0) -> Column:
    """Return whether a document belongs to the held-out test fold."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labels of ``docs``, excluding the held-out fold."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def export_token_manifest(docs: DataFrame, path: str) -> DataFrame:
    """Write ``docs`` as token files, then read them back and return a manifest of their contents."""
    write_token_files(docs, path, END_ID)
    stored_tokens = read_token_files(docs.sparkSession, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document in a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    plan = plan_mix(doc_sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS), col("size"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the range-coded token files, with a checksum of its decoded token IDs."""
    return export_token_manifest(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text. Pages are unlabelled, so the model trains on their text in synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_content_model(bootstrap_labels(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    components = JaccardJoin(
        read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    ).classes()
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, fit_quality_classifier(docs, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards. Boundaries depend on the shard count, so ``grown_shard`` is null."""
    checksum = coalesce(crc32("text"), lit(0)).alias("text_crc32")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", record_bytes().alias("size"), checksum
    )
    sharded = assign_shards(materialize(doc_sizes), N_SHARDS, col("size"))
    sharded = sharded.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a text model trained on all documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    predictions = identify_languages(read_table(spark, data_dir, "pages"), model)
    return predictions.select(
        "page_id", "url", "lang", "probability", "text_lang", "declared_lang"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantising in steps of 1/64."""
    quantised = quantise("embedding", STEPS_PER_UNIT).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised)
    return top_k_search(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20, exclude_self=True
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    token_counts = count_tokens(read_table(spark, data_dir, "documents"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select(
        "doc_id", byte_count().alias("n_bytes"), "n_tokens", over_limit
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each finite embedding onto 32 whitened components, after quantising (step 1/64, zero point 1,000,000)."""
    quantised = transform(
        quantise("embedding", STEPS_PER_UNIT), lambda x: x + ZERO_POINT
    )
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = materialize(embeddings.select("vec_id", quantised.alias("vector")))
    whitening = fit_whitening(vectors, N_COMPONENTS)
    whitened = whiten(vectors, whitening).withColumn(
        "deviation", scaled_squared_distance(vectors)
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(whitening.n_rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(whitening.explained)[col("index")].alias("explained"),
        lit(identity_error(vectors, whitening)).alias("identity_error"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links by corpus frequency."""
    tokenizer_pair = TokenizerPair(spark)
    tokens = materialize(
        tokenizer_pair.encode(read_table(spark, data_dir, "documents"))
    )
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = tokenizer_pair.score(
        tokens,
        materialize(tokenizer_pair.count_links(tokens)),
        *summary_cols,
        digest,
        details=["groups"],
    )
    return scored.select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count its offending sentences, using a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(4, fold=2)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, TOXICITY_THRESHOLD).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("offending").cast("long").alias("n_offending"),
    )
