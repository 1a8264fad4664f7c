"""A toxicity classifier that learns sentence-level scores from document-level labels.

A document is a bag of sentences and is toxic if any sentence is. Training has two steps. Spark first counts words
and stems, and selects as features (cues) those that are far more frequent in toxic documents than in clean ones.
A noisy-or model then learns the feature weights at the sentence level. No predefined word list is needed, so it
works for any language that separates words with spaces.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    xxhash64,
)

from termloom.functions.numbers import keyness
from termloom.llm.columns import byte_count, pack_rows, unpack_rows, whole_text
from termloom.llm.noisy_or import Bags, NoisyOr, fit_noisy_or
from termloom.llm.sampling import hash_sample
from termloom.llm.sentences import Sentences, iter_term_postings, split_sentences
from termloom.llm.tasks import lengths_to_offsets, owners, flag_run_starts, slabs
from termloom.workspace import materialize, temporary_tables

MAX_TRAINING_ROWS = 40_000
MAX_TRAINING_BYTES = 256 * 1024 * 1024
MAX_FEATURES = 20_000

# A feature must be this many times more likely in toxic documents, with a log-likelihood ratio significant at 0.001.
_MIN_LIFT = 3
_MIN_LOG_LIKELIHOOD_RATIO = 10.83
_CANDIDATES_PER_FEATURE = 10

_RESULT_SCHEMA = "score double, offending array<struct<start: long, end: long, score: double, text: string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """The feature terms in ``cues`` (words and stems marked with ``*``) and a noisy-or model with a weight for each."""

    cues: pa.Array
    noisy_or: NoisyOr

    def judge(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        """Return each text's ``score`` and its ``offending`` sentences in order of appearance."""
        sentences = split_sentences(texts)
        sentence_scores, text_scores = self.noisy_or.probabilities(
            _build_bags(len(texts), sentences, self.cues)
        )
        is_toxic = sentence_scores >= sentence_threshold
        toxic_sentences = sentences.texts.filter(is_toxic).cast(pa.string())
        starts = sentences.starts[is_toxic]
        fields = [
            starts,
            starts + pc.utf8_length(toxic_sentences).to_numpy(),
            sentence_scores[is_toxic],
            toxic_sentences,
        ]
        toxic_spans = pa.StructArray.from_arrays(
            fields, ["start", "end", "score", "text"]
        )
        offending = _group_by_row(toxic_spans, sentences.rows[is_toxic], len(texts))
        return pa.StructArray.from_arrays(
            [text_scores, offending], ["score", "offending"]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    max_cues: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model to predict ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) from only the ``text`` of ``docs``.

    The model has at most ``max_cues`` features. It is fitted on whole labelled texts, sampled by hash up to
    ``max_training_rows`` or ``max_training_bytes``; texts larger than an eighth of the byte limit are skipped.
    Only each sentence's feature matches are collected to the driver. Null labels and ids are ignored, and duplicate
    texts are deduplicated and their labels averaged. Without toxic examples, the model flags nothing as toxic.
    """
    with temporary_tables(docs.sparkSession):
        examples = materialize(
            _sample_training_texts(docs, labels, max_training_rows, max_training_bytes)
        )
        feature_terms, llr_scores = _select_features(examples, max_cues)
        fitted = fit_noisy_or(*_collect_bags(examples, feature_terms), llr_scores)
    has_weight = fitted.weights > 0
    return ToxicityModel(
        feature_terms.filter(has_weight),
        NoisyOr(fitted.weights[has_weight], fitted.leak),
    )


def predict_toxicity(
    model: ToxicityModel, text: Column | str = "text", sentence_threshold: float = 0.3
) -> Column:
    """Return a struct column with the ``score`` and ``offending`` fields described in :func:`score_toxicity`."""

    @arrow_udf(_RESULT_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(chunk, sentence_threshold) for chunk in slabs(texts)]
        )

    return score_texts(whole_text(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its ``offending`` sentences to ``docs``.

    ``offending`` lists the sentences that score at least ``sentence_threshold``, each with its ``start`` and ``end``
    in code points, its ``score`` and its ``text``. A sentence with no features scores 0, so clean text neither
    raises nor dilutes the document score. Null, empty and featureless texts all get the model's minimum score.

    Rows are scored independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Existing ``score`` and ``offending`` columns are replaced; all other columns are kept. A very long text needs
    about five times its size in memory.
    """
    scored = pack_rows(docs, found=predict_toxicity(model, "text", sentence_threshold))
    return unpack_rows(scored.select("row", "found.*"), "score", "offending")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(predict_toxicity(model)["score"] < threshold)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``draw, toxic, text`` for a hash sample of the distinct texts. Only the sampled texts are shuffled."""
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    labelled = labels.select("doc_id", col("toxic").cast("double")).dropna().distinct()
    labelled = (
        texts.select("doc_id", "draw", byte_count().alias("size"))
        .distinct()
        .join(labelled, "doc_id")
    )
    labelled = labelled.groupBy("draw", "size").agg(
        avg("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    sample = hash_sample(
        materialize(labelled.filter(8 * col("size") <= max_bytes)),
        col("draw"),
        max_rows,
    )
    sample = sample.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("draw"))
    ).filter(col("so_far") <= max_bytes)
    return (
        texts.join(broadcast(materialize(sample)), ["doc_id", "draw"])
        .select("draw", "toxic", "text")
        .distinct()
    )


def _select_features(examples: DataFrame, max_cues: int) -> tuple[pa.Array, np.ndarray]:
    """Return the selected terms and their log-likelihood ratios.

    Clean texts are searched only for terms that occur in more than one toxic text.
    """
    is_toxic = col("toxic") >= 0.5
    n_toxic, n_clean = examples.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    candidates = _count_document_frequency(
        examples.filter(is_toxic), "in_toxic"
    ).filter(col("in_toxic") > 1)
    candidates = materialize(
        candidates.orderBy(desc("in_toxic"), "term").limit(
            _CANDIDATES_PER_FEATURE * max_cues
        )
    )
    clean_counts = _count_document_frequency(
        examples.filter(~is_toxic),
        "in_clean",
        candidates.toArrow()["term"].combine_chunks(),
    )

    in_toxic = col("in_toxic")
    in_clean = coalesce("in_clean", lit(0))
    high_lift = candidates.join(clean_counts, "term", "left").filter(
        in_toxic * n_clean > _MIN_LIFT * in_clean * n_toxic
    )
    scored = high_lift.select(
        "term",
        keyness(in_toxic, in_clean, lit(n_toxic), lit(n_clean)).alias("evidence"),
    )
    selected = (
        scored.filter(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(desc("evidence"), "term")
        .limit(max_cues)
    )
    terms, llr_scores = selected.toArrow()
    return terms.combine_chunks(), llr_scores.to_numpy()


def _count_document_frequency(
    examples: DataFrame, output_col: str, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return each ``term`` with the number of texts that contain it in ``output_col``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, term_ids, terms in iter_term_postings(batch["text"], vocabulary):
                doc_counts = np.bincount(term_ids, minlength=len(terms))
                yield pa.record_batch({"term": terms, "holders": doc_counts}).filter(
                    doc_counts > 0
                )

    partial_counts = examples.select("text").mapInArrow(
        count_terms, "term string, holders long"
    )
    return partial_counts.groupBy("term").agg(F.sum("holders").alias(output_col))


def _collect_bags(
    examples: DataFrame, feature_terms: pa.Array
) -> tuple[Bags, np.ndarray]:
    """Collect the examples as bags of sentences, along with their labels.

    Sentences with no features are omitted because they don't affect any score.
    """

    def match_features(texts: pa.Array) -> pa.Array:
        bags = _build_bags(len(texts), split_sentences(texts), feature_terms)
        matches = pa.StructArray.from_arrays(
            [bags.instances, bags.features], ["sentence", "cue"]
        )
        return _group_by_row(matches, bags.bag_of[bags.instances], len(texts))

    @arrow_udf("array<struct<sentence: long, cue: int>>")
    def match_features_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([match_features(chunk) for chunk in slabs(texts)])

    collected = (
        examples.select("draw", "toxic", match_features_udf("text").alias("hits"))
        .toArrow()
        .sort_by("draw")
    )
    matches = collected["hits"].combine_chunks()
    bag_ids = owners(pc.list_value_length(matches).to_numpy())
    sentence_ids, feature_ids = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    is_first = flag_run_starts(bag_ids, sentence_ids)
    return (
        Bags(len(matches), bag_ids[is_first], np.cumsum(is_first) - 1, feature_ids),
        collected["toxic"].to_numpy(),
    )


def _build_bags(n_texts: int, sentences: Sentences, feature_terms: pa.Array) -> Bags:
    instances = [np.zeros(0, np.int64)]
    features = [np.zeros(0, np.int32)]
    for sentence_ids, term_ids, _ in iter_term_postings(sentences.texts, feature_terms):
        instances.append(sentence_ids)
        features.append(term_ids)
    return Bags(
        n_texts, sentences.rows, np.concatenate(instances), np.concatenate(features)
    )


def _group_by_row(
    items: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``items`` into one list per row. The items must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)), items
    )
