"""Streaming jobs that incrementally maintain inverted indexes and saved-search matches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    every,
    lit,
    row_number,
    size,
    when,
)

from termloom.functions.dates import utc_date
from termloom.operators.deliveries import distinct_lines
from termloom.operators.index import build_postings, merge_postings
from termloom.operators.joins import attach, broadcast_if_small
from termloom.operators.revisions import latest_revisions
from termloom.operators.searches import get_required_words
from termloom.operators.tokens import tokenize
from termloom.plans.maintenance import RevisableIndex
from termloom.sources.change_log import ChangeLog, TableSet
from termloom.streaming.job import StreamJob
from termloom.streaming.pruning import filter_to_batch_dates
from termloom.workspace import materialize


class LineIndexStream(StreamJob):
    """Maintain ``word, doc, tf`` postings from a stream of lines, deduplicating redelivered lines.

    The keys of indexed lines are committed together with their postings. A duplicate keeps the original
    arrival time, so each batch is checked only against the keys for its own dates, and no executor
    holds state that grows with the corpus.
    """

    _SCHEMAS = {
        "seen": "arrived_on date, folder string, doc string, byte_offset long, commit_no long",
        "postings": "word string, doc string, tf long",
    }

    def __init__(
        self, spark: SparkSession, folder: str, stopwords: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._stopwords = stopwords
        self._log = ChangeLog(spark, f"{folder}/log", self._SCHEMAS, self._merge)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(
            utc_date("arrived_at").alias("arrived_on"),
            "folder",
            "doc",
            "byte_offset",
            "text",
        )
        seen_keys = filter_to_batch_dates(
            self._log.read_unmerged()["seen"], lines, "arrived_on"
        )
        new_lines = materialize(distinct_lines(lines, seen_keys.drop("commit_no")))
        new_keys = new_lines.withColumn("commit_no", lit(self._log.n_commits()))
        self._log.append(
            {"seen": new_keys, "postings": build_postings(new_lines, self._stopwords)}
        )

    def result(self) -> DataFrame:
        return self._log.read()["postings"]

    @staticmethod
    def _merge(tables: TableSet) -> TableSet:
        """Re-aggregate postings only for documents whose lines came from multiple or unknown commits."""
        is_single_commit = every(col("commit_no").isNotNull()) & (
            F.min("commit_no") == F.max("commit_no")
        )
        docs = tables["seen"].groupBy("doc").agg((~is_single_commit).alias("is_spread"))
        flagged_postings = attach(
            tables["postings"], materialize(docs.filter("is_spread")), "doc", "left"
        )
        needs_merge = col("is_spread").isNotNull() | col("doc").isNull()
        postings = merge_postings(flagged_postings.filter(needs_merge)).unionByName(
            flagged_postings.filter(~needs_merge).drop("is_spread")
        )
        return {
            "seen": tables["seen"].sortWithinPartitions("arrived_on"),
            "postings": postings,
        }


class RevisionIndexStream(StreamJob):
    """Maintain ``word, doc, tf, revision_id`` postings from edits and deletions that may arrive out of order.

    The streaming state holds only revision IDs, to deduplicate redelivered revisions. Each batch indexes its latest
    revision of each document without reading stored data. Late revisions that are already superseded are dropped
    when the index is read or compacted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stopwords: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._index = RevisableIndex(spark, f"{folder}/log", stopwords)

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.dropDuplicates(["revision_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        revisions = materialize(latest_revisions(batch))
        if batch_id >= self._index.n_updates():
            self._index.add(revisions)

    def result(self) -> DataFrame:
        return self._index.postings()


class SearchAlertStream(StreamJob):
    """Track when a growing document first contains all words of a search, as ``search_id, doc, matched_at``.

    The state for each search and document is the earliest arrival time of each required word. It is
    tied to the searches the stream started with, so changing them requires a new folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        searches: DataFrame,
        stopwords: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._searches = searches
        self._stopwords = stopwords
        schemas = {"alerts": "search_id long, doc string, matched_at timestamp"}
        self._log = ChangeLog(spark, f"{folder}/log", schemas, self._merge)

    def prepare(self, source: DataFrame) -> DataFrame:
        slot = row_number().over(Window.partitionBy("search_id").orderBy("word"))
        required_words = materialize(
            get_required_words(self._searches, self._stopwords).withColumn("slot", slot)
        )
        n_slots = required_words.agg(F.max("slot")).first()[0] or 1
        first_arrivals = [
            F.min(when(col("slot") == i + 1, col("arrived_at"))) for i in range(n_slots)
        ]
        matched_tokens = tokenize(source).join(
            broadcast_if_small(required_words), "word"
        )
        return matched_tokens.groupBy("search_id", "doc", "n_required").agg(
            array(*first_arrivals).alias("arrivals")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        full_matches = batch.filter(
            size(array_compact("arrivals")) == col("n_required")
        )
        self._log.append(
            {"alerts": full_matches.withColumn("matched_at", array_max("arrivals"))}
        )

    def result(self) -> DataFrame:
        return self._log.read()["alerts"]

    @staticmethod
    def _merge(tables: TableSet) -> TableSet:
        """Keep the earliest match time. Late lines can only move it earlier, and repeated writes are idempotent."""
        return {
            "alerts": tables["alerts"]
            .groupBy("search_id", "doc")
            .agg(F.min("matched_at").alias("matched_at"))
        }
