"""Incremental maintenance of stored indexes, counts and dictionaries as the corpus changes.

Each is backed by a :class:`~termloom.sources.change_log.ChangeLog`. Updates append only their changes, and
are atomic and idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termloom.functions.dates import utc_month
from termloom.operators.counts import merge_counts, word_count
from termloom.operators.index import build_postings, term_frequency
from termloom.operators.joins import attach
from termloom.operators.ordering import SortedRows
from termloom.operators.revisions import (
    latest_revisions,
    newer_revisions,
    revision_postings,
)
from termloom.operators.tokens import tokenize
from termloom.operators.word_lists import keep_words, remove_stopwords
from termloom.sources.change_log import ChangeLog, TableSet
from termloom.workspace import materialize

# "heads" tracks the latest revision of each revised document, including deleted ones. A posting is live if its
# revision_id matches its document's head, or if its revision_id is null and the document has no head.
_REVISION_TABLE_SCHEMAS = {
    "heads": "doc string, changed_at timestamp, revision_id long",
    "postings": "word string, doc string, tf long, revision_id long",
}


class RevisableIndex:
    """A postings index that accepts document inserts, updates and deletes in any order."""

    def __init__(
        self, spark: SparkSession, path: str, stopwords: DataFrame | None = None
    ):
        self._log = ChangeLog(spark, path, _REVISION_TABLE_SCHEMAS, _drop_superseded)
        self._stopwords = stopwords

    def load(self, corpus: DataFrame) -> None:
        """Index the base corpus, unless the index is already initialized."""
        if self._log.n_commits() == 0:
            postings = build_postings(corpus, self._stopwords).withColumn(
                "revision_id", lit(None)
            )
            self._log.append({"postings": postings})

    def apply(self, revisions: DataFrame) -> None:
        """Index the revisions that are newer than the stored ones. No other text is read."""
        new_revisions = materialize(
            newer_revisions(revisions, self._log.read_unmerged()["heads"])
        )
        if not new_revisions.isEmpty():
            self.add(new_revisions)

    def add(self, new_revisions: DataFrame) -> None:
        """Index revisions without checking the stored state. The caller must ensure they aren't already stored."""
        self._log.append(
            {
                "heads": new_revisions,
                "postings": revision_postings(new_revisions, self._stopwords),
            }
        )

    def n_updates(self) -> int:
        """Return the number of committed loads and additions."""
        return self._log.n_commits()

    def postings(self) -> DataFrame:
        """Return the current ``word, doc, tf, revision_id`` rows; ``revision_id`` is null for unrevised documents."""
        return self._log.read()["postings"]


class ReplaceableStopListIndex:
    """A numbered frequency index of a fixed corpus, stored together with a replaceable stop list.

    Each stop list version has a dictionary that assigns ids to the indexed words and records the version in which
    their postings were written. A new stop word's postings are soft-deleted by omitting it from the dictionary, and
    purged at the next compaction. An update therefore writes only the vocabulary and the postings of words removed
    from the stop list.
    """

    _SCHEMAS = {
        "stop_words": "word string, version long",
        "dictionary": "word_id long, word string, since long, version long",
        "postings": "word string, doc string, tf long, since long",
    }

    def __init__(self, corpus: DataFrame, path: str):
        self._log = ChangeLog(corpus.sparkSession, path, self._SCHEMAS, self._merge)
        self._corpus = corpus.select("doc", "text")

    def load(self, stopwords: DataFrame) -> None:
        """Index the corpus with its initial stop list, unless the index is already initialized."""
        if self._log.n_commits() == 0:
            self._commit(stopwords, build_postings(self._corpus, stopwords))

    def apply(self, stopwords: DataFrame) -> None:
        """Replace the stop list. The corpus is rescanned only if words leave the list, and only those are indexed."""
        self.load(stopwords)
        new_stopwords = materialize(stopwords.select("word").dropna())
        old_stopwords = self.stop_words()
        restored_words = materialize(old_stopwords.subtract(new_stopwords))
        if not restored_words.isEmpty():
            self._commit(
                new_stopwords,
                keep_words(term_frequency(tokenize(self._corpus)), restored_words),
            )
        elif not new_stopwords.subtract(old_stopwords).isEmpty():
            self._commit(new_stopwords, build_postings(self._corpus.limit(0)))

    def stop_words(self) -> DataFrame:
        """Return the current stop list."""
        return self._latest(self._log.read_unmerged()["stop_words"]).select("word")

    def postings(self) -> DataFrame:
        """Return ``word_id, word, doc, tf, restored``; ``restored`` flags words that an earlier stop list excluded."""
        tables = self._log.read_unmerged()
        live_postings = attach(
            tables["postings"],
            self._latest(tables["dictionary"]),
            ["word", "since"],
            stored=True,
        )
        return live_postings.select(
            "word_id", "word", "doc", "tf", (col("since") > 0).alias("restored")
        )

    def _commit(self, stopwords: DataFrame, new_postings: DataFrame) -> None:
        version = lit(self._log.n_commits()).cast("long")
        new_postings = materialize(new_postings.withColumn("since", version))
        retained_words = remove_stopwords(
            self._latest(self._log.read_unmerged()["dictionary"]), stopwords
        )
        words = retained_words.select("word", "since").union(
            new_postings.select("word", "since").distinct()
        )
        dictionary = (
            SortedRows(words, ["word"])
            .numbered("word_id")
            .withColumn("version", version)
        )
        versioned_stopwords = (
            stopwords.select("word").dropna().distinct().withColumn("version", version)
        )
        self._log.append(
            {
                "stop_words": versioned_stopwords,
                "dictionary": dictionary,
                "postings": new_postings,
            }
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.filter(col("version") == self._log.n_commits() - 1)

    def _merge(self, tables: TableSet) -> TableSet:
        latest = {
            name: self._latest(tables[name]) for name in ("stop_words", "dictionary")
        }
        live_postings = attach(
            tables["postings"],
            latest["dictionary"],
            ["word", "since"],
            "left_semi",
            stored=True,
        )
        return {**latest, "postings": live_postings}


class RevisableCounts:
    """Corpus word counts that are updated incrementally from revisions.

    Postings are stored only for revised documents, so that a later revision can retract them. A document's
    first revision retracts the counts of its original text in ``corpus``.
    """

    def __init__(self, corpus: DataFrame, path: str):
        schemas = {
            **_REVISION_TABLE_SCHEMAS,
            "original": "word string, freq long",
            "corrections": "word string, freq long",
        }
        self._log = ChangeLog(corpus.sparkSession, path, schemas, self._merge)
        self._corpus = corpus.select("doc", "text")

    def load(self) -> None:
        """Count the words of the base corpus, unless the counts are already initialized."""
        if self._log.n_commits() == 0:
            self._log.append({"original": word_count(tokenize(self._corpus))})

    def apply(self, revisions: DataFrame) -> None:
        """Update the counts with the revisions that are newer than the stored ones."""
        self.load()
        tables = self._log.read_unmerged()
        new_revisions = materialize(newer_revisions(revisions, tables["heads"]))
        if new_revisions.isEmpty():
            return
        changed_docs = new_revisions.select("doc")
        first_revision_docs = materialize(
            changed_docs.join(
                tables["heads"].select("doc").distinct(), "doc", "left_anti"
            )
        )
        original_counts = word_count(
            tokenize(attach(self._corpus, first_revision_docs, "doc", "left_semi"))
        )
        old_postings = attach(
            _drop_superseded(tables)["postings"], changed_docs, "doc", "left_semi"
        )
        new_postings = materialize(revision_postings(new_revisions))
        corrections = merge_counts(
            new_postings.select("word", col("tf").alias("freq")),
            old_postings.select("word", (-col("tf")).alias("freq")),
            original_counts.withColumn("freq", -col("freq")),
        )
        self._log.append(
            {
                "heads": new_revisions,
                "postings": new_postings,
                "corrections": corrections,
            }
        )

    def original_counts(self) -> DataFrame:
        """Return ``word, freq`` for the base corpus."""
        return self._log.read_unmerged()["original"]

    def counts(self) -> DataFrame:
        """Return ``word, freq`` for the current corpus, excluding words whose count dropped to zero."""
        tables = self._log.read_unmerged()
        return _net_counts(tables["original"], tables["corrections"])

    @staticmethod
    def _merge(tables: TableSet) -> TableSet:
        return {
            **tables,
            **_drop_superseded(tables),
            "corrections": _net_counts(tables["corrections"]),
        }


class AppendOnlyDictionary:
    """A dictionary with stable word ids. Each batch assigns the next available ids to its new words, in sorted order."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = ChangeLog(
            spark, path, {"words": "word_id long, word string, first_month date"}
        )

    def extend(self, batch: DataFrame) -> None:
        """Add the words in a batch of ``word, month`` rows that don't have an id yet."""
        existing_words = self.words()
        batch_words = batch.groupBy("word").agg(F.min("month").alias("first_month"))
        new_words = SortedRows(
            batch_words.join(existing_words, "word", "left_anti"), ["word"]
        ).numbered("word_id")
        if not new_words.isEmpty():
            self._log.append(
                {
                    "words": new_words.withColumn(
                        "word_id", col("word_id") + existing_words.count()
                    )
                }
            )

    def extend_monthly(
        self, lines: DataFrame, stopwords: DataFrame | None = None
    ) -> None:
        """Load lines in batches by UTC arrival month, earliest first. The text is scanned only once."""
        tokens = tokenize(lines.select(utc_month("arrived_at").alias("month"), "text"))
        monthly_words = materialize(remove_stopwords(tokens.distinct(), stopwords))
        for month in sorted(
            row.month for row in monthly_words.select("month").distinct().collect()
        ):
            self.extend(monthly_words.filter(col("month") == month))

    def words(self) -> DataFrame:
        """Return the dictionary as ``word_id, word, first_month``."""
        return self._log.read()["words"]


def _drop_superseded(tables: TableSet) -> TableSet:
    heads = materialize(latest_revisions(tables["heads"]))
    joined = attach(
        tables["postings"],
        heads.select("doc", col("revision_id").alias("head")),
        "doc",
        "left",
    )
    live_postings = joined.filter(col("revision_id").eqNullSafe(col("head")))
    return {
        "heads": heads,
        "postings": live_postings.select(*tables["postings"].columns),
    }


def _net_counts(*counts: DataFrame) -> DataFrame:
    return merge_counts(*counts).filter(col("freq") != 0)
