"""Language identification for web pages, by Bayesian fusion of four signals.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

The text likelihood comes from a naive Bayes model of byte trigrams, calibrated on held-out texts to correct its
overconfidence. The other two factors are estimated from the crawl itself, by summing the text-only posteriors per
declared language and per URL suffix, domain and host. Each of the three URL priors is smoothed towards its parent
level, so a page from an unseen host backs off to its domain, then to its suffix, and then to the whole crawl.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    col,
    crc32,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    transform,
    when,
    zip_with,
)

from termloom.llm.columns import pack_rows, unpack_rows, whole_text
from termloom.llm.dom import parse
from termloom.llm.tasks import lengths_to_offsets, segment_sums, slabs, utf8_bytes
from termloom.operators.joins import attach
from termloom.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
# Fibonacci hashing constant: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Each byte appears in three trigrams, so a trigram counts as at most a third of an independent observation.
_TRIGRAM_WEIGHT = 1 / 3

# One in this many texts is held out to select the calibration.
_CALIBRATION_FOLDS = 5
_SPLIT_COUNT_COLUMNS = ("n_learnt", "n_held_out")

# Losses are summed as integer millionths so that the selected calibration doesn't depend on row order.
_LOSS_SCALE = 1_000_000

# Match the primary subtag of the <html> lang attribute, falling back to a Content-Language <meta> tag.
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Common two-label public suffixes under country-code TLDs, as in example.co.uk.
_TWO_LABEL_SUFFIX_PATTERN = (
    r"\.(?:ac|co|com|edu|go|gob|gouv|gov|mil|ne|net|or|org)\.[a-z]{2}\z"
)
_URL_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Calibration:
    """Scales scores so that n trigrams have an effective sample size of ``weight * n / (1 + correlation * (n - 1))``.

    Any positive correlation bounds that size, so a text cannot outweigh all other signals through length alone.
    """

    weight: float = _TRIGRAM_WEIGHT
    correlation: float = 0.0

    def applied(self, scores: np.ndarray, n_trigrams: np.ndarray) -> np.ndarray:
        return (
            scores
            * (self.weight / (1 + self.correlation * np.maximum(n_trigrams - 1, 0)))[
                :, None
            ]
        )


CALIBRATION_GRID = [
    Calibration(_TRIGRAM_WEIGHT / 2 ** (step / 2), correlation)
    for correlation in (0.0, *(2.0**power for power in range(-14, 0)))
    for step in range(8)
]


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model holding the log probabilities of hashed byte trigrams, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    temper: Calibration = Calibration()

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated log likelihoods, one row per text, shifted so that each row's maximum is 0."""
        return self.temper.applied(*self.naive_scores(texts))

    def naive_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return uncalibrated :meth:`log_likelihoods` (assuming independent trigrams) and each text's trigram count."""
        buckets, offsets = _hash_trigrams(texts)
        scores = np.column_stack(
            [
                segment_sums(row.take(buckets), offsets, np.float64)
                for row in self.log_probabilities
            ]
        )
        return scores - scores.max(axis=1, keepdims=True), np.diff(offsets)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte trigram that doesn't cross a text boundary, and the per-text offsets."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    data = np.pad(data, (0, 2)).astype(np.uint32)
    buckets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * _HASH_MULTIPLIER >> (
        32 - _BUCKET_BITS
    )
    boundary_indices = np.append(offsets - 1, offsets - 2)
    valid_buckets = np.delete(buckets, boundary_indices[boundary_indices >= 0]).astype(
        np.intp
    )
    return valid_buckets, lengths_to_offsets(np.maximum(np.diff(offsets) - 2, 0))


def train_text_model(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> TextModel:
    """Train a model by counting the trigrams of each full ``text`` per ``lang``. Tasks emit only aggregated counts.

    The calibration is selected by training on four fifths of the texts and minimising log loss on the rest.
    Identical texts fall in the same split, and ties go to the weakest calibration. The returned model is trained
    on both splits.

    Rows with a null language are ignored. If there is no text, the model's only language is ``und``. The model
    takes 256 KiB per language, so ``ValueError`` is raised if there are more than ``max_languages``.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(
            lambda: np.zeros((len(_SPLIT_COUNT_COLUMNS), _N_BUCKETS), np.int64)
        )
        for batch in batches:
            for split, rows in enumerate(
                [
                    batch.filter(pc.invert(batch["held_out"])),
                    batch.filter(batch["held_out"]),
                ]
            ):
                for language, chunk in _iter_chunks_by_language(rows):
                    counts_by_language[language][split] += np.bincount(
                        _hash_trigrams(chunk)[0], minlength=_N_BUCKETS
                    )
        for language, counts in counts_by_language.items():
            buckets = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                [pa.repeat(language, len(buckets)), buckets, *counts[:, buckets]],
                ["lang", "bucket", *_SPLIT_COUNT_COLUMNS],
            )

    docs = docs.select(col("lang").cast("string"), whole_text().alias("text")).dropna(
        subset="lang"
    )
    if docs.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    docs = docs.withColumn("held_out", crc32("text") % _CALIBRATION_FOLDS == 0)
    bucket_counts = docs.mapInArrow(
        count_trigrams, "lang string, bucket long, n_learnt long, n_held_out long"
    )
    bucket_counts = (
        bucket_counts.groupBy("lang", "bucket")
        .agg(*(F.sum(name).alias(name) for name in _SPLIT_COUNT_COLUMNS))
        .toArrow()
    )
    calibration = _select_calibration(
        docs.filter("held_out"),
        _build_model_from_counts(bucket_counts, bucket_counts["n_learnt"]),
    )
    return _build_model_from_counts(
        bucket_counts,
        pc.add(bucket_counts["n_learnt"], bucket_counts["n_held_out"]),
        calibration,
    )


def _iter_chunks_by_language(rows: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for language in rows["lang"].unique():
        for chunk in slabs(rows["text"].filter(pc.equal(rows["lang"], language))):
            yield language.as_py(), chunk


def _build_model_from_counts(
    table: pa.Table,
    frequencies: pa.ChunkedArray,
    calibration: Calibration = Calibration(),
) -> TextModel:
    """Build a model from the observed ``frequencies`` of each ``lang, bucket`` row in ``table``."""
    table = table.append_column("n", frequencies).filter(pc.field("n") > 0)
    languages = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), _N_BUCKETS))
    counts[
        pc.index_in(table["lang"], pa.array(languages)).to_numpy(),
        table["bucket"].to_numpy(),
    ] = table["n"]
    # Smooth with a fixed uniform weight so that an unseen trigram's penalty doesn't depend on a language's corpus size.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / _N_BUCKETS
    )
    return TextModel(languages, np.log(probabilities).astype(np.float32), calibration)


def _select_calibration(docs: DataFrame, model: TextModel) -> Calibration:
    """Return the calibration with the lowest log loss over all ``docs`` whose language is in the model."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = TextModel(*broadcast_model.value)
        losses = np.zeros(len(CALIBRATION_GRID), np.int64)
        for language, chunk in chain.from_iterable(
            map(_iter_chunks_by_language, batches)
        ):
            uncalibrated = local_model.naive_scores(chunk)
            label_index = local_model.languages.index(language)
            for i, calibration in enumerate(CALIBRATION_GRID):
                scores = calibration.applied(*uncalibrated)
                text_losses = (
                    np.log(np.exp(scores).sum(axis=1)) - scores[:, label_index]
                )
                losses[i] += np.rint(text_losses * _LOSS_SCALE).astype(np.int64).sum()
        yield pa.record_batch(
            {"temper": np.arange(len(CALIBRATION_GRID)), "loss": losses}
        )

    losses = docs.filter(col("lang").isin(model.languages)).mapInArrow(
        sum_losses, "temper long, loss long"
    )
    totals = losses.groupBy("temper").agg(
        F.sum(col("loss").cast("decimal(28)")).alias("loss")
    )
    best = totals.orderBy("loss", "temper").first()
    return CALIBRATION_GRID[best.temper] if best else Calibration()


def identify_languages(
    pages: DataFrame, model: TextModel, prior_strength: float = 10.0
) -> DataFrame:
    """Add ``lang``, its ``probability``, ``text_lang`` and ``declared_lang`` to ``pages``, and drop ``html``.

    ``text_lang`` is the prediction from the full visible text alone, or null if the text is uninformative.
    ``prior_strength`` is the number of pages a host, domain or suffix needs to outweigh its parent level. The
    priors are leave-one-out, so a page's own text isn't counted twice.

    Missing signals are skipped: a page with null ``html`` is classified by its ``url``, or failing that by the
    crawl-wide prior. Ties go to the first language by name. Duplicate rows are kept and each one counts. Empty
    input gives empty output. Other columns are preserved, except that those named like an output column are
    overwritten. A very long page needs about twenty-five times its size in memory.
    """
    n_languages = len(model.languages)
    signals = materialize(_collect_language_signals(pages, model))
    votes = array(*(F.sum(col("vote")[i]) for i in range(n_languages))).alias("votes")
    crawl_votes = np.array([total or 0.0 for total in signals.agg(votes).first()[0]])

    enriched = signals.withColumn(
        "prior", lit((crawl_votes + 1) / (crawl_votes.sum() + n_languages))
    )
    for level in _URL_LEVELS:
        level_votes = (
            signals.filter(col(level) != "")
            .groupBy(level)
            .agg(votes, F.sum("has_vote").alias("n_votes"))
        )
        enriched = attach(enriched, materialize(level_votes), level, "left")
        total_weight = col("n_votes") - col("has_vote") + prior_strength
        other_votes = zip_with(
            "votes", "vote", lambda total, vote: greatest(total - vote, lit(0.0))
        )
        smoothed = zip_with(
            other_votes,
            "prior",
            lambda n, parent_prior: (n + prior_strength * parent_prior) / total_weight,
        )
        enriched = enriched.withColumn("prior", coalesce(smoothed, "prior")).drop(
            "votes", "n_votes"
        )

    declarations = (
        signals.filter(col("declared_lang").isNotNull())
        .groupBy("declared_lang")
        .agg(votes)
    )
    enriched = attach(
        enriched,
        _estimate_declaration_likelihoods(declarations, model, prior_strength),
        "declared_lang",
        "left",
    )
    log_posterior = transform(
        "text_scores",
        lambda score, i: score
        + log(col("prior")[i] * coalesce(col("likelihood")[i], lit(1.0))),
    )
    predictions = enriched.withColumn("log_posterior", log_posterior).withColumn(
        "best", array_max("log_posterior")
    )
    normaliser = aggregate(
        "log_posterior", lit(0.0), lambda acc, x: acc + exp(x - col("best"))
    )
    predictions = predictions.withColumns(
        {
            "lang": _best_language("log_posterior", model),
            "probability": 1 / normaliser,
            "text_lang": when(
                col("has_vote") > 0, _best_language("text_scores", model)
            ),
        }
    )
    return unpack_rows(predictions, "lang", "probability", "text_lang", "declared_lang")


def _best_language(scores_col: str, model: TextModel) -> Column:
    return lit(model.languages)[array_position(scores_col, array_max(scores_col)) - 1]


def _collect_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return packed pages with URL levels, declared language, ``text_scores`` and ``vote`` (the text-only posterior)."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )
    calibration = model.temper

    @arrow_udf("text_scores array<double>, vote array<double>, has_vote long")
    def score_text(htmls: pa.Array) -> pa.Array:
        texts = pa.array(
            [
                " ".join(node.text for node in parse(html.as_py()) if node.text)
                for html in htmls
            ]
        )
        scores = np.vstack(
            [
                TextModel(*broadcast_model.value, calibration).log_likelihoods(chunk)
                for chunk in slabs(texts)
            ]
        )
        has_vote = scores.any(axis=1)
        votes = np.exp(scores) * (has_vote / np.exp(scores).sum(axis=1))[:, None]
        columns = [
            pa.array(list(scores)),
            pa.array(list(votes)),
            pa.array(has_vote.astype(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["text_scores", "vote", "has_vote"])

    declarations = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    host = btrim(regexp_extract(lower(whole_text("url")), _HOST_PATTERN, 1), lit("."))
    n_suffix_labels = when(host.rlike(_TWO_LABEL_SUFFIX_PATTERN), 2).otherwise(1)
    packed = pack_rows(
        pages,
        read=score_text(whole_text("html")),
        declared_lang=lower(coalesce(*declarations)),
        host=host,
        domain=call_function("substring_index", host, lit("."), -n_suffix_labels - 1),
        suffix=substring_index(host, ".", -1),
    )
    return (
        packed.withColumn("row", col("row").dropFields("html"))
        .select("*", "read.*")
        .drop("read")
    )


def _estimate_declaration_likelihoods(
    declarations: DataFrame, model: TextModel, prior_strength: float
) -> DataFrame:
    """Return ``declared_lang, likelihood``: the probability of each declaration given each true language.

    The prior assumes that 90% of declarations are correct. A default such as ``en`` that appears on pages in
    every language ends up equally likely under all of them, and is therefore uninformative.
    """
    n_languages = len(model.languages)
    declarations = materialize(declarations)
    totals = declarations.agg(
        *(F.sum(col("votes")[i]) for i in range(n_languages))
    ).first()
    likelihoods = []
    for i, (language, total) in enumerate(zip(model.languages, totals)):
        prior = when(col("declared_lang") == language.lower(), 0.9).otherwise(
            0.1 / n_languages
        )
        likelihoods.append(
            (col("votes")[i] + prior_strength * prior)
            / ((total or 0.0) + prior_strength)
        )
    return declarations.select("declared_lang", array(*likelihoods).alias("likelihood"))
