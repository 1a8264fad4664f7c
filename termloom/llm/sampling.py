"""Bounded, deterministic sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame


def hash_sample(df: DataFrame, hash_col: Column, n_rows: int) -> DataFrame:
    """Return up to ``n_rows`` distinct rows with the smallest values of the 64-bit hash ``hash_col``.

    Rows whose hash is far too large to qualify are filtered out first, so the input to the single task that
    selects the sample doesn't grow with the table size or partition count.
    """
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(hash_col)
        .limit(n_rows)
    )
