"""Prune scans of a growing table to the rows that a batch can affect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_to_batch_dates(
    stored_df: DataFrame, batch: DataFrame, date_col: str
) -> DataFrame:
    """Return the rows of ``stored_df`` whose ``date_col`` value occurs in ``batch``.

    The dates are cheap to collect, with at most one per calendar day. As literals they are pushed down
    to the Parquet scan, which skips the files and pages for all other dates.
    """
    batch_dates = [row[date_col] for row in batch.select(date_col).distinct().collect()]
    return stored_df.filter(col(date_col).isin(batch_dates))
