"""Streaming word count jobs. Source rows are lines with ``text``, ``written_at`` and ``arrived_at``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    rank,
    struct,
    unix_micros,
    when,
)

from termloom.functions.dates import utc_date
from termloom.operators.counts import (
    REPORT_TOP_N,
    STOP_WORD_THRESHOLD,
    frequent_words,
    merge_counts,
    rank_by_frequency,
    rank_order,
    word_count,
)
from termloom.operators.joins import attach
from termloom.operators.ordering import top_per_group
from termloom.operators.tokens import tokenize
from termloom.operators.word_lists import keep_words, remove_stopwords, skip_words
from termloom.sources.change_log import ChangeLog, TableSet
from termloom.sources.results import write_word_list
from termloom.streaming.job import StreamJob
from termloom.streaming.pruning import filter_to_batch_dates
from termloom.workspace import materialize


class WordCountStream(StreamJob):
    """Maintain running ``word, freq`` counts for all words not in the skip list."""

    def __init__(self, spark: SparkSession, folder: str, skip: DataFrame | None = None):
        super().__init__(spark, folder)
        self._skip = skip
        self._log = ChangeLog(
            spark, f"{folder}/log", {"counts": "word string, freq long"}, _latest_counts
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return word_count(tokenize(source))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._log.append({"counts": skip_words(batch, self._skip)})

    def result(self) -> DataFrame:
        return self._log.read()["counts"]


class StopWordStream(StreamJob):
    """Track stop words and the UTC day each exceeded the threshold, as ``place, word, freq, crossed_on``.

    The streaming state holds running counts per word and per word and day. Each batch updates only the counts of
    the words it contains, then overwrites the word list at ``stop_list`` using only the stored stop words.
    """

    _SCHEMAS = {
        "daily": "day date, word string, freq long",
        "stop_words": "word string, freq long",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_list: str,
        threshold: int = STOP_WORD_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._stop_list = stop_list
        self._threshold = threshold
        self._log = ChangeLog(spark, f"{folder}/log", self._SCHEMAS, _latest_counts)

    def prepare(self, source: DataFrame) -> DataFrame:
        tokens = tokenize(source.select(utc_date("arrived_at").alias("day"), "text"))
        rollup_day = explode(array("day", lit(None)))
        return word_count(tokens.withColumn("day", rollup_day), "day")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated_counts = materialize(batch)
        is_total = col("day").isNull()
        stop_words = frequent_words(updated_counts.filter(is_total), self._threshold)
        self._log.append(
            {"daily": updated_counts.filter(~is_total), "stop_words": stop_words}
        )
        write_word_list(self._log.read()["stop_words"], self._stop_list)

    def result(self) -> DataFrame:
        tables = self._log.read()
        daily_counts = keep_words(tables["daily"], materialize(tables["stop_words"]))
        running_total = F.sum("freq").over(Window.partitionBy("word").orderBy("day"))
        flagged_counts = daily_counts.withColumn(
            "passed_on", when(running_total > self._threshold, col("day"))
        )
        word_totals = flagged_counts.groupBy("word").agg(
            F.sum("freq").alias("freq"), F.min("passed_on").alias("crossed_on")
        )
        return rank_by_frequency(word_totals)


class DailyTopWordStream(StreamJob):
    """Track the most frequent words per UTC day, as ``written_on, place, word, freq``.

    A line is counted if it arrived within ``max_delay`` of being written, regardless of its batch.
    Other lines go to the late table. Each batch recomputes rankings only for the days it affects.
    """

    _SCHEMAS = {
        "daily": "written_on date, word string, freq long",
        "rankings": "written_on date, place long, word string, freq long, batch_id long",
        "late": "doc string, folder string, byte_offset long, text string, written_at timestamp, arrived_at timestamp",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: DataFrame | None = None,
        max_delay: timedelta = timedelta(hours=24),
        k: int = REPORT_TOP_N,
    ):
        super().__init__(spark, folder)
        self._stopwords = stopwords
        self._max_delay = max_delay
        self._k = k
        self._log = ChangeLog(spark, f"{folder}/log", self._SCHEMAS, self._merge)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self._log.n_commits():
            return
        delay = unix_micros("arrived_at") - unix_micros("written_at")
        is_on_time = coalesce(
            delay <= self._max_delay // timedelta(microseconds=1), lit(False)
        )
        on_time_lines = batch.filter(is_on_time).select(
            utc_date("written_at").alias("written_on"), "text"
        )
        batch_counts = materialize(
            remove_stopwords(
                word_count(tokenize(on_time_lines), "written_on"), self._stopwords
            )
        )
        totals = merge_counts(
            batch_counts,
            filter_to_batch_dates(
                self._log.read_unmerged()["daily"], batch_counts, "written_on"
            ),
        )
        rankings = top_per_group(
            totals, ["written_on"], rank_order(), self._k
        ).withColumn("batch_id", lit(batch_id))
        self._log.append(
            {
                "daily": batch_counts,
                "rankings": rankings,
                "late": batch.filter(~is_on_time),
            }
        )

    def result(self) -> DataFrame:
        return self._log.read()["rankings"].drop("batch_id")

    def late_lines(self) -> DataFrame:
        """Return the lines that exceeded ``max_delay`` or had a null ``written_at``."""
        return self._log.read()["late"]

    @staticmethod
    def _merge(tables: TableSet) -> TableSet:
        recency_rank = rank().over(
            Window.partitionBy("written_on").orderBy(desc("batch_id"))
        )
        rankings = (
            tables["rankings"]
            .withColumn("age", recency_rank)
            .filter(col("age") == 1)
            .drop("age")
        )
        daily_counts = merge_counts(tables["daily"]).sortWithinPartitions("written_on")
        return {"daily": daily_counts, "rankings": rankings, "late": tables["late"]}


class NewWordStream(StreamJob):
    """Track the first occurrence of each word, as ``word, first_written_at, doc``.

    A late line with an earlier timestamp updates the entry. Lines with a null ``written_at`` are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schemas = {"register": "word string, first_written_at timestamp, doc string"}
        self._log = ChangeLog(spark, f"{folder}/log", schemas, self._merge)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(
            col("written_at").alias("first_written_at"), "doc", "text"
        ).dropna()
        # min() over (timestamp, doc) would sort every occurrence, while the timestamp alone allows a hash aggregate.
        # Find the earliest timestamps first, then break ties among the few lines that have those timestamps.
        min_timestamps = (
            tokenize(lines)
            .groupBy("word")
            .agg(F.min("first_written_at").alias("first_written_at"))
        )
        candidate_lines = attach(
            lines,
            materialize(min_timestamps.drop("word").distinct()),
            "first_written_at",
            "left_semi",
        )
        self._log.append(
            self._merge({"register": tokenize(candidate_lines).distinct()})
        )

    def result(self) -> DataFrame:
        return self._log.read()["register"]

    @staticmethod
    def _merge(tables: TableSet) -> TableSet:
        """Keep the earliest occurrence of each word, which makes repeated writes idempotent."""
        first_occurrences = (
            tables["register"]
            .groupBy("word")
            .agg(F.min(struct("first_written_at", "doc")).alias("first"))
        )
        return {"register": first_occurrences.select("word", "first.*")}


def _latest_counts(tables: TableSet) -> TableSet:
    """Keep the maximum count per key. Running counts only increase, so it is the latest and writes are idempotent."""
    max_freq = F.max("freq").alias("freq")
    return {
        name: counts.groupBy(*counts.drop("freq").columns).agg(max_freq)
        for name, counts in tables.items()
    }
