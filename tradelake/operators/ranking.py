"""Top-N selection per key and global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, dense_rank, desc, lit, spark_partition_id

from tradelake.arguments import require_positive
from tradelake.operators.dedup import keep_latest
from tradelake.staging import materialize

# Target limit on candidate rows per key in the final ranking task; determines the number of salt buckets.
_MAX_CANDIDATES = 2_000_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: int,
    newest: bool = True,
    has_versions: bool = True,
) -> DataFrame:
    """Return the rows with the ``count`` highest (or lowest) ``order_by`` values per key, with a 1-based ``rank``.

    Rows with equal ``keys`` and ``order_by`` share a rank and, with ``has_versions``, are deduplicated to the
    latest version. Rows are first ranked within salt buckets derived from the input partition, and only each
    bucket's top ``count`` ranks are shuffled by key. These candidates always include the overall top rows.
    """
    require_positive(count=count)
    sort_exprs = [desc(column) if newest else asc(column) for column in order_by]

    def select_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = dense_rank().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_exprs)
        )
        top_df = candidates.withColumn("rank", rank).filter(col("rank") <= count)
        return (
            keep_latest(top_df, [*partition_cols, *order_by])
            if has_versions
            else top_df
        )

    salt = spark_partition_id() % max(_MAX_CANDIDATES // count, 1)
    return select_top_n(
        select_top_n(df.withColumn("_heat", salt), [*keys, "_heat"]).drop("_heat"), keys
    )


def last_n_rows(
    df: DataFrame, order_by: Sequence[str], count: int, output_col: str
) -> DataFrame:
    """Return the last ``count`` rows by ``order_by``, numbered in ascending order from 1 in ``output_col``.

    Unlike ``limit``, this avoids moving the rows to a single partition, so ``count`` may be as large as the table.
    """
    sort_exprs = [desc(column) for column in order_by]
    local_rank = F.row_number().over(Window.partitionBy("_heat").orderBy(*sort_exprs))
    ranked_df = df.withColumn("_heat", spark_partition_id()).withColumn(
        "_place", local_rank
    )
    candidates = number_rows(
        ranked_df.filter(col("_place") <= count).select(df.columns),
        sort_exprs,
        output_col,
    )
    top_df = candidates.filter(col(output_col) <= count)
    return top_df.withColumn(
        output_col, (top_df.count() + 1 - col(output_col)).cast("int")
    )


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Repartition ``df`` into ordered ranges of similar size and add the partition ID as ``output_col``.

    Range boundaries are sampled, so the result is materialized to keep them consistent across downstream branches.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id())
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. ``order_by`` must define a total order.

    Rows are numbered within ordered ranges, at most one per shuffle partition, and only the row count of
    each range is collected to the driver.
    """
    partitioned_df = assign_range_partitions(df, order_by, "_range")
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(range_id, 0) for range_id in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col("_range")]
    row_number = offset + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned_df.select(*df.columns, row_number.alias(output_col))
