"""Skew-aware joins for heavily skewed keys such as words and documents.

A lookup table is broadcast only after its size has been measured. If it exceeds the limit, the subset that
matches the most rows is still broadcast. The remainder uses a salted shuffle join, in which each hot key is
spread over a number of tasks proportional to its share of the rows.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from termloom.functions.numbers import total
from termloom.settings import BROADCAST_BYTES
from termloom.workspace import materialize

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_BUCKETS_PER_TASK = 128

# A partial broadcast is selected from this many key buckets and must cover more than this fraction of the rows.
_LOOKUP_BUCKETS = 2**18
_MIN_BROADCAST_COVERAGE = 0.5
_BINS_PER_DOUBLING = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        size = base_size + octet_length(value)
    elif isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            base_size,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        size = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    else:
        return base_size
    return coalesce(size, base_size)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return _estimate_value_bytes(struct(*df.columns), df.schema) + _ROW_OVERHEAD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is below the broadcast limit."""
    return df.agg(total(_estimate_row_bytes(df))).first()[0] < BROADCAST_BYTES.get(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough. Intended for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def attach(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    fits: bool | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join ``lookup``, which has few rows per key, to ``df``, whose join keys may be skewed.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is read twice, so
    materialize it if it is expensive to compute. ``fits`` takes an earlier :func:`fits_broadcast` result for
    a lookup of this size and skips the size check. Set ``stored`` if both inputs are cheap to
    re-read, to avoid materializing them when the lookup is too large to broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    fits = fits_broadcast(lookup) if fits is None else fits
    if fits or BROADCAST_BYTES.get(df.sparkSession) <= 0:
        return SkewJoiner(df, keys, fits=fits).attach(lookup, how)
    if not stored:
        df, lookup = materialize(df), materialize(lookup)
    bucket = _key_bucket(df, keys, _LOOKUP_BUCKETS)
    if (hot_buckets := _find_hot_buckets(df, lookup, bucket)) is None:
        return SkewJoiner(df, keys, fits=False).attach(lookup, how)

    def filter_by_bucket(table: DataFrame, join_type: str) -> DataFrame:
        return (
            table.withColumn("_bucket", bucket)
            .join(broadcast(hot_buckets), "_bucket", join_type)
            .drop("_bucket")
        )

    hot_joined = filter_by_bucket(df, "left_semi").join(
        broadcast(filter_by_bucket(lookup, "left_semi")), keys, how
    )
    return hot_joined.union(
        SkewJoiner(filter_by_bucket(df, "left_anti"), keys, fits=False).attach(
            filter_by_bucket(lookup, "left_anti"), how
        )
    )


def _key_bucket(df: DataFrame, keys: Sequence[str], n_buckets: int) -> Column:
    """Hash the join keys into a fixed number of buckets, so they can be counted without shuffling the keys."""
    typed_keys = (
        col(field.name).try_cast(field.dataType) for field in df.select(*keys).schema
    )
    return pmod(xxhash64(*typed_keys), n_buckets)


def _find_hot_buckets(
    df: DataFrame, lookup: DataFrame, bucket: Column
) -> DataFrame | None:
    """Return the buckets with the most rows per lookup byte, up to the broadcast limit, or None if coverage is low."""
    combined = df.select(bucket, lit(1), lit(0)).union(
        lookup.select(bucket, lit(0), _estimate_row_bytes(lookup))
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    sizes = (
        combined.toDF("_bucket", "n_rows", "n_bytes")
        .groupBy("_bucket")
        .agg(*sums)
        .filter(col("n_rows") > 0)
    )
    density_bin = floor(log2(col("n_rows") / (col("n_bytes") + 1)) * _BINS_PER_DOUBLING)
    sizes = materialize(sizes.withColumn("grade", density_bin))
    bins = sorted(sizes.groupBy("grade").agg(*sums).collect(), reverse=True)
    limit = BROADCAST_BYTES.get(df.sparkSession)
    selected_bins = [
        row
        for row, cum_bytes in zip(bins, accumulate(row.n_bytes for row in bins))
        if cum_bytes < limit
    ]
    if sum(row.n_rows for row in selected_bins) <= _MIN_BROADCAST_COVERAGE * sum(
        row.n_rows for row in bins
    ):
        return None
    return sizes.filter(col("grade") >= selected_bins[-1].grade).select("_bucket")


class SkewJoiner:
    """Join a large DataFrame to one or more lookups on the same key. No lookup may be larger than the first.

    The lookup size check and hot key detection each run only once. With ``reuse``, the large side is also
    shuffled only once and cached, which suits iterative jobs; call :meth:`release` when finished.
    """

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        reuse: bool = False,
        fits: bool | None = None,
    ):
        self._rows = df
        self._keys = [on] if isinstance(on, str) else list(on)
        self._reuse = reuse
        self._fits = fits
        self._shuffled: DataFrame | None = None

    def attach(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``lookup`` to the large side; see :func:`attach`."""
        if self._fits is None:
            self._fits = fits_broadcast(lookup)
        if self._fits:
            return self._rows.join(broadcast(lookup), self._keys, how)
        self._rows = materialize(self._rows)
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        replicated_lookup = self._with_salt(lookup, all_salts).hint("merge")
        return (
            self._salted_rows()
            .join(replicated_lookup, [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    def release(self) -> None:
        """Unpersist the cached shuffled rows."""
        if self._shuffled is not None:
            self._shuffled.unpersist()
            self._shuffled = None

    def _salted_rows(self) -> DataFrame:
        row_hash = xxhash64(spark_partition_id(), *self._rows.columns)
        salted = self._with_salt(self._rows, pmod(row_hash, "_salts"))
        if not self._reuse:
            return salted
        if self._shuffled is None:
            keys = [*self._keys, "_salt"]
            repartitioned = salted.repartition(
                get_shuffle_partitions(salted.sparkSession), *keys
            )
            self._shuffled = repartitioned.sortWithinPartitions(*keys).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        return self._shuffled

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", self._bucket()).join(
            broadcast(self._hot_buckets), "_bucket", "left"
        )
        return (
            bucketed.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_bucket", "_salts")
        )

    def _bucket(self) -> Column:
        return _key_bucket(
            self._rows,
            self._keys,
            _BUCKETS_PER_TASK * get_shuffle_partitions(self._rows.sparkSession),
        )

    @cached_property
    def _hot_buckets(self) -> DataFrame:
        """Salt counts for buckets over a quarter of the average partition size (at most four per shuffle partition)."""
        sizes = materialize(
            self._rows.groupBy(self._bucket().alias("_bucket")).agg(
                count("*").alias("_rows")
            )
        )
        n_rows = sizes.agg(total("_rows")).first()[0]
        rows_per_salt = max(
            1.0, n_rows / (4 * get_shuffle_partitions(sizes.sparkSession))
        )
        hot_buckets = sizes.filter(col("_rows") > rows_per_salt)
        return materialize(
            hot_buckets.select(
                "_bucket", ceil(col("_rows") / rows_per_salt).alias("_salts")
            )
        )
