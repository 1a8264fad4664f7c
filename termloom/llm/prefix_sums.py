"""Global prefix sums computed with one shuffle, without moving all rows to a single partition."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from termloom.workspace import materialize


class PrefixSums(NamedTuple):
    """The rows with their prefix sum columns, and the grand total of each sum."""

    rows: DataFrame
    totals: dict[str, int | float]


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], sum_columns: Mapping[str, str]
) -> PrefixSums:
    """For each ``name: column`` in ``sum_columns``, add the exclusive prefix sum of ``column`` as ``name``.

    Input columns must be non-null longs or doubles. Rows are range-partitioned and sorted, and the local sums
    within each partition are materialized. The partition totals, one row each, are then collected to compute
    each partition's offset. Tied rows get consecutive positions.
    """
    sum_columns = dict(sum_columns)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(sum_columns, 0)
        for batch in batches:
            for name, column in sum_columns.items():
                cumulative = np.cumsum(
                    np.insert(batch[column].to_numpy(), 0, running_totals[name])
                )
                running_totals[name] = cumulative[-1]
                batch = batch.append_column(name, pa.array(cumulative[:-1]))
            yield batch

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn("_partition", spark_partition_id())
    schema = sorted_df.withColumns(
        {name: col(column) for name, column in sum_columns.items()}
    ).schema
    summed_df = materialize(sorted_df.mapInArrow(sum_partition, schema))

    partition_totals = summed_df.groupBy("_partition").agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    partition_totals = {row["_partition"]: row for row in partition_totals.collect()}
    partition_ids = range(max(partition_totals, default=0) + 1)
    totals = {}
    for name in sum_columns:
        offsets = list(
            accumulate(
                (
                    partition_totals[i][name] if i in partition_totals else 0
                    for i in partition_ids
                ),
                initial=0,
            )
        )
        totals[name] = offsets[-1]
        summed_df = summed_df.withColumn(
            name, col(name) + lit(np.array(offsets))[col("_partition")]
        )
    return PrefixSums(summed_df.drop("_partition"), totals)


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number, ordered by ``order_by``, as ``output_col``."""
    return prefix_sums(
        df.withColumn("_one", lit(1).cast("long")), order_by, {output_col: "_one"}
    ).rows.drop("_one")
