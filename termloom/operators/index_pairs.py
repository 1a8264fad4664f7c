"""Merging and comparing two indexes. Identically bucketed indexes are joined without shuffling postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def outer_join_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two indexes into ``word, doc, old_tf, new_tf``, using 0 for missing postings."""
    joined = old.withColumnRenamed("tf", "old_tf").join(
        new.withColumnRenamed("tf", "new_tf"), ["word", "doc"], "full"
    )
    return joined.fillna(0, ["old_tf", "new_tf"])


def merge_indexes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two indexes by summing term frequencies per word and document."""
    return outer_join_postings(old, new).select(
        "word", "doc", (col("old_tf") + col("new_tf")).alias("tf")
    )


def compute_posting_churn(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the added, removed and updated postings of each changed word, along with its net ``freq_change``."""
    old_tf, new_tf = col("old_tf"), col("new_tf")
    changed = outer_join_postings(old, new).filter(old_tf != new_tf)
    return changed.groupBy("word").agg(
        count_if(old_tf == 0).alias("n_gained"),
        count_if(new_tf == 0).alias("n_lost"),
        count_if((old_tf > 0) & (new_tf > 0)).alias("n_recounted"),
        F.sum(new_tf - old_tf).alias("freq_change"),
    )
