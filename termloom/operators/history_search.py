"""Point-in-time Boolean search over the posting history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, sequence, stack

from termloom.operators.joins import attach
from termloom.operators.ordering import SortedRows
from termloom.operators.searches import get_boolean_terms
from termloom.operators.word_lists import fetch_words
from termloom.workspace import materialize


def match_as_of(
    history: DataFrame,
    as_of_times: DataFrame,
    searches: DataFrame,
    stopwords: DataFrame | None = None,
) -> DataFrame:
    """Return ``search_id, as_of, doc, n_hits`` for the search matches at each ``as_of`` in ``as_of_times``.

    ``history`` is a table of ``posting_intervals``. To avoid a range join, each interval adds to its document's
    running totals at the first as-of time that it covers, and subtracts from them after the last. Only the ranges
    in which a search matches are then exploded to one row per as-of time.
    """
    terms = get_boolean_terms(searches, stopwords)
    endpoints = stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1)).alias(
        "instant", "step"
    )
    changes = (
        fetch_words(history, terms)
        .select("word", "doc", "tf", endpoints)
        .dropna(subset="instant")
    )
    timeline = _build_timeline(changes, as_of_times)
    numbered_times = timeline.filter("is_moment").select(
        col("instant").alias("as_of"), "moment_no"
    )
    n_times = numbered_times.count()
    changes = attach(changes, timeline.filter(~col("is_moment")), "instant").filter(
        col("moment_no") < n_times
    )

    is_required = col("n_required").isNotNull().cast("long")
    increments = {
        "n_found": is_required,
        "n_banned": 1 - is_required,
        "n_hits": is_required * col("tf"),
    }
    deltas = (
        attach(changes, terms, "word")
        .groupBy("search_id", "doc", "moment_no")
        .agg(
            F.max("n_required").alias("n_required"),
            *(
                F.sum(col("step") * increment).alias(name)
                for name, increment in increments.items()
            ),
        )
    )
    running_window = Window.partitionBy("search_id", "doc").orderBy("moment_no")
    intervals = deltas.withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in increments},
            "n_required": F.max("n_required").over(running_window),
            "last_no": lead("moment_no", 1, n_times).over(running_window) - 1,
        }
    )
    matches = intervals.filter(
        (col("n_found") == col("n_required")) & (col("n_banned") == 0)
    )
    exploded = matches.withColumn(
        "moment_no", explode(sequence("moment_no", "last_no"))
    )
    return attach(exploded, numbered_times, "moment_no").select(
        "search_id", "as_of", "doc", "n_hits"
    )


def _build_timeline(changes: DataFrame, as_of_times: DataFrame) -> DataFrame:
    """Return ``instant, is_moment, moment_no``, numbering the as-of times from 0.

    Each change gets the number of the first as-of time at or after it.
    """
    instants = changes.select("instant", lit(False).alias("is_moment")).union(
        as_of_times.select("as_of", lit(True))
    )
    as_of_indicator = col("is_moment").cast("long")
    running_counts = SortedRows(
        instants.dropna().distinct(), ["instant", "is_moment"]
    ).with_totals({"so_far": as_of_indicator})
    return materialize(
        running_counts.select(
            "instant", "is_moment", (col("so_far") - as_of_indicator).alias("moment_no")
        )
    )
