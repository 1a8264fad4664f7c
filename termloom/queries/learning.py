"""Machine learning on the index: subject classification, clustering, topic modelling and embeddings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termloom.models.clustering import fit_clusters
from termloom.models.embeddings import embed_vocabulary, find_nearest_words
from termloom.models.latent_semantics import fit_semantic_space
from termloom.models.segmentation import fit_segmenter, tokenize_unspaced
from termloom.models.subjects import SubjectModel, accuracy
from termloom.models.topics import fit_topics
from termloom.operators.associations import count_cooccurrences
from termloom.operators.index import term_frequency
from termloom.queries.common import get_indexed_postings
from termloom.sources.results import write_table
from termloom.sources.tables import Tables
from termloom.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def classify_subjects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the labelled documents and predict a subject for every indexed document.

    Writes the ``model``, its ``predictions``, and their ``accuracy`` on the held-out labels.
    """
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    labels = tables.read("doc_subjects")
    postings = materialize(get_indexed_postings(tables))
    SubjectModel.fit(postings, labels.filter(~col("held_out"))).save(f"{output}/model")
    predictions = write_table(
        SubjectModel.load(spark, f"{output}/model").predict(postings),
        f"{output}/predictions",
    )
    metrics = write_table(
        accuracy(predictions, labels.filter("held_out")), f"{output}/accuracy"
    ).first()
    log.info("Accuracy on %d held-out documents: %s", metrics.n_docs, metrics.accuracy)
    return predictions


def cluster_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign the documents to six clusters by vocabulary similarity and write the centroids."""
    tables = Tables(spark, data_dir)
    clustering = fit_clusters(get_indexed_postings(tables))
    write_table(clustering.centres, output or new_scratch_path(spark))
    return clustering.members


def topic_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit six topics, write the topic-word (``topics``) and document-topic (``mixes``) weights, and union them."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    model = fit_topics(get_indexed_postings(tables))
    topic_words = write_table(model.words, f"{output}/topics").select(lit("word"), "*")
    doc_topics = write_table(model.mixes, f"{output}/mixes").select(lit("doc"), "*")
    return topic_words.union(doc_topics).toDF("kind", "item", "topic", "weight")


def latent_semantic_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project the documents into a ten-dimensional latent space and write the word weights for projecting new ones."""
    tables = Tables(spark, data_dir)
    semantic_space = fit_semantic_space(get_indexed_postings(tables))
    write_table(semantic_space.word_weights, output or new_scratch_path(spark))
    return semantic_space.coordinates


def word_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an embedding for each indexed word and return its five nearest neighbours for query expansion.

    Stop words are used as context but are not embedded. A word with no context gets one row with a null neighbour.
    """
    tables = Tables(spark, data_dir)
    vectors = embed_vocabulary(
        get_indexed_postings(tables), count_cooccurrences(tables.lines())
    )
    vectors = write_table(vectors, output or new_scratch_path(spark))
    return vectors.select("word").join(
        find_nearest_words(vectors.dropna()), "word", "left"
    )


def index_unspaced_scripts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a word segmenter for scripts written without spaces, which the tokenizer drops, and write their postings."""
    lines = Tables(spark, data_dir).lines().select("doc", "text")
    return write_table(
        term_frequency(tokenize_unspaced(lines, fit_segmenter(lines))),
        output or new_scratch_path(spark),
    )
