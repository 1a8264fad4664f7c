"""Ranking, running totals and lag, without shuffling an entire table or group into one partition.

Rows are split into consecutive slices. Each slice is processed independently and then combined with
values carried over from the preceding slices, taken from a summary with one row per slice.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from termloom.functions.numbers import integer_divide
from termloom.operators.joins import broadcast_if_small
from termloom.workspace import materialize, checkpoint_reliably

Order = Sequence[Column | str]
Totals = Mapping[str, Column]

# Spark stores a row's offset within its partition in the low 33 bits of monotonically_increasing_id.
_ROW_OFFSET_MASK = (1 << 33) - 1


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. Each task emits only its local top ``k``."""
    top_k = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_k.withColumn("place", monotonically_increasing_id() + 1)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank in ``place``.

    Spark also applies the limit map-side, so large groups are pruned before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_k = df.withColumn("place", rank).filter(col("place") <= k)
    return top_k.withColumn("place", col("place").cast("long"))


class SortedRows:
    """Rows grouped by the non-null ``within`` columns and sorted by ``order_by``, which must have no ties.

    Slices are Spark's range partitions. They stay balanced under any skew and need at most one offset row
    per partition. Partition bounds are sampled, so the sorted rows are checkpointed to ensure that
    the summary and the rows use the same bounds. Both public methods preserve the sort order.
    """

    def __init__(self, df: DataFrame, order_by: Order, within: Sequence[str] = ()):
        row_number = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1
        sorted_df = df.orderBy(*within, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": row_number}
        )
        self._sliced = checkpoint_reliably(sorted_df)
        self._within = within
        self.rows = self._sliced.select(*df.columns)

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group. Ungrouped rows need no shuffle."""
        count = {name: lit(1)}
        if self._within:
            return self.with_totals(count)
        return self._continued(self._sliced.withColumn(name, col("_place")), count)

    def with_totals(self, totals: Totals) -> DataFrame:
        """Add a running total within each group, including the current row, for each entry of ``totals``."""
        partitioned = self._sliced.repartitionById(
            max(self._sliced.rdd.getNumPartitions(), 1), "_slice"
        )
        return self._continued(
            _add_slice_running_sums(partitioned, self._within, "_place", totals), totals
        )

    def _continued(self, local_sums: DataFrame, totals: Totals) -> DataFrame:
        """Offset each slice's running sums by the totals of the preceding slices."""
        local_sums = local_sums.drop("_place")
        if self._within:
            offsets_df = checkpoint_reliably(
                _compute_slice_offsets(self._sliced, self._within, totals)
            )
            return _add_slice_offsets(
                local_sums, broadcast(offsets_df), self._within, totals
            )
        slice_totals = {
            row["_slice"]: row
            for row in _aggregate_slice_totals(self._sliced, (), totals).collect()
        }
        for name in totals:
            sums = (
                slice_totals[i][name] if i in slice_totals else 0
                for i in range(max(slice_totals, default=0))
            )
            offsets = lit(list(accumulate(sums, initial=0))).cast("array<long>")
            local_sums = local_sums.withColumn(name, col(name) + offsets[col("_slice")])
        return local_sums.drop("_slice")


class PositionedRows:
    """Rows with an integer ``position`` that is unique within each group of the ``within`` columns.

    Integer division of the position gives slices of at most ``slice_width`` rows, avoiding a global sort.
    Both methods read ``df`` twice.
    """

    def __init__(
        self,
        df: DataFrame,
        within: Sequence[str],
        position: Column,
        slice_width: int = 2**16,
    ):
        self._sliced = df.withColumn("_slice", integer_divide(position, slice_width))
        self._within = within
        self._position = position

    def with_totals(self, totals: Totals) -> DataFrame:
        """Add a running total within each group, including the current row, for each entry of ``totals``."""
        offsets_df = materialize(
            _compute_slice_offsets(self._sliced, self._within, totals)
        )
        local_sums = _add_slice_running_sums(
            self._sliced, self._within, self._position, totals
        )
        return _add_slice_offsets(
            local_sums, broadcast_if_small(offsets_df), self._within, totals
        )

    def with_previous(self, value_col: str, name: str) -> DataFrame:
        """Add column ``name`` as the lag of the non-null column ``value_col``; null for each group's first row."""
        keys = [*self._within, "_slice"]
        last_values = self._sliced.groupBy(*keys).agg(
            max_by(value_col, self._position).alias("_last")
        )
        previous_last = lag("_last").over(
            Window.partitionBy(*self._within).orderBy("_slice")
        )
        carry_over = materialize(
            last_values.select(*keys, previous_last.alias("_carried")).dropna(
                subset="_carried"
            )
        )
        lagged = self._sliced.withColumn(
            name, lag(value_col).over(Window.partitionBy(*keys).orderBy(self._position))
        )
        joined = lagged.join(broadcast_if_small(carry_over), keys, "left")
        return joined.withColumn(name, coalesce(name, "_carried")).drop(
            "_slice", "_carried"
        )


def _add_slice_running_sums(
    sliced: DataFrame, within: Sequence[str], position: Column | str, totals: Totals
) -> DataFrame:
    window = (
        Window.partitionBy(*within, "_slice")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )


def _aggregate_slice_totals(
    sliced: DataFrame, within: Sequence[str], totals: Totals
) -> DataFrame:
    return sliced.groupBy(*within, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )


def _compute_slice_offsets(
    sliced: DataFrame, within: Sequence[str], totals: Totals
) -> DataFrame:
    """Return the totals of the preceding slices, with one row for each slice after a group's first."""
    window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {f"_carried_{name}": F.sum(name).over(window) for name in totals}
    summary = (
        _aggregate_slice_totals(sliced, within, totals)
        .withColumns(offset_columns)
        .drop(*totals)
    )
    return summary.dropna(how="all", subset=list(offset_columns))


def _add_slice_offsets(
    local_sums: DataFrame, offsets_df: DataFrame, within: Sequence[str], totals: Totals
) -> DataFrame:
    joined = local_sums.join(offsets_df, [*within, "_slice"], "left")
    running_totals = {
        name: col(name) + coalesce(f"_carried_{name}", lit(0)) for name in totals
    }
    return joined.withColumns(running_totals).select(*local_sums.drop("_slice").columns)
