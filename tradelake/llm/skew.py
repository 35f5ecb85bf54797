"""Skew-resistant joins and running totals that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tradelake.staging import materialize

_MAX_HOT_KEYS = 10_000
_HOT_KEY_MIN_ROWS = 100
_MIN_SHARDS = 256


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shard_count(df: DataFrame) -> int:
    """Return the number of shards to use when aggregating key counts one shard at a time."""
    return max(_MIN_SHARDS, 4 * shuffle_partitions(df))


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before expensive work, with a fixed count so Spark won't coalesce small partitions."""
    return df.repartition(shuffle_partitions(df), *keys)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join. Use on the smaller side of a join when that side grows with the corpus.

    The DataFrame is hashed per partition and never broadcast, and the larger side does not need to be sorted.
    """
    return df.hint("shuffle_hash")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one narrow row per key and the key's frequency in ``count_col``.

    The 10,000 most frequent keys are broadcast, so their rows are never shuffled, and no other key can hold more
    than 1/10,000 of the rows. Both inputs are read twice and should be materialized.
    """
    keys = list(keys)
    hot_keys = broadcast(
        lookup_df.filter(col(count_col) >= _HOT_KEY_MIN_ROWS)
        .orderBy(desc(count_col), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    return df.join(hot_keys, keys).unionByName(
        df.join(hot_keys, keys, "left_anti").join(
            hint_shuffle_hash(lookup_df), keys, how
        )
    )


def filter_duplicate_keys(df: DataFrame, key: str, is_sampled: Column) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, using a single shuffle.

    The 10,000 most frequent duplicate keys in the sample are already known to qualify, so they skip that shuffle.
    The sample only reduces skew and does not affect the result.
    """
    sample_counts = df.filter(is_sampled).groupBy(key).count().filter("count > 1")
    hot_keys = broadcast(
        materialize(sample_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS))
    )
    remaining = df.join(hot_keys, key, "left_anti").withColumn(
        "is_shared", count("*").over(Window.partitionBy(key)) > 1
    )
    return df.join(hot_keys, key, "left_semi").unionByName(
        remaining.filter("is_shared").drop("is_shared")
    )


def with_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``slice``, the ID of each row's roughly equal-sized range partition, non-decreasing along ``order_by``."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums``, partitioned by ``keys``, which must not be null.

    Rows are ordered by ``slice`` and then by ``order_by``. Each task processes one slice, or one row per slice.
    """
    slice_keys = [*keys, "slice"]
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = df.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    slice_offsets = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in sums)
    )
    prefix_sums = {
        name: zeroifnull(col("carried")[name])
        + zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    }
    joined = df.join(
        slice_totals.select(*slice_keys, slice_offsets.alias("carried")), slice_keys
    )
    return joined.withColumns(prefix_sums).drop("carried")
