"""Many-to-one joins that stay parallel when join keys are skewed.

Symbol, account and cursor tables grow with the data, so nothing here forces a broadcast. Spark
broadcasts a side smaller than ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles,
and adaptive query execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tradelake.functions.numbers import floor_div
from tradelake.functions.times import utc_literal

_RANGES_PER_SPAN = 32


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_table`` using null-safe key equality and an optional ``condition``.

    Null-safe equality also allows AQE to split skewed partitions. With plain equality, Spark shares one
    shuffle between the join and an adjacent aggregation on the same key, and it cannot split the
    partitions of a shared shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_{key}_of_table" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(
        lookup_table.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def get_column_bounds(rows: DataFrame, column: str) -> tuple | None:
    """Return the ``(min, max)`` of ``column``, or ``None`` if it has no non-null values."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return None if min_value is None else (min_value, max_value)


def prune_to_bounds(rows: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Drop the rows whose ``column`` is outside its min/max bounds in ``reference``. Nulls are kept.

    The bounds are collected first because literals, unlike subqueries, can be pushed down to the
    Parquet reader to skip row groups and pages.
    """
    bounds = get_column_bounds(reference, column)
    return _filter_by_ranges(rows, column, [bounds] if bounds else [])


def prune_to_ranges(rows: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Like ``prune_to_bounds``, but split an integer range into buckets and read only the non-empty subranges.

    One old key among many new ones then adds only its own pages to the scan, rather than all pages in between.
    """
    bounds = get_column_bounds(reference, column)
    if bounds is None or not isinstance(bounds[0], int):
        return _filter_by_ranges(rows, column, [bounds] if bounds else [])
    buckets = reference.dropna(subset=column).groupBy(
        floor_div(column, (bounds[1] - bounds[0]) // _RANGES_PER_SPAN + 1)
    )
    return _filter_by_ranges(
        rows,
        column,
        sorted(
            bucket[1:] for bucket in buckets.agg(F.min(column), F.max(column)).collect()
        ),
    )


def _filter_by_ranges(
    rows: DataFrame, column: str, ranges: Sequence[tuple]
) -> DataFrame:
    literals = [
        [
            utc_literal(bound) if isinstance(bound, datetime) else bound
            for bound in bounds
        ]
        for bounds in ranges
    ]
    return rows.filter(
        reduce(
            or_, [col(column).between(*bounds) for bounds in literals], isnull(column)
        )
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, pruning by ranges of the last key column before the semi join."""
    return lookup(
        prune_to_ranges(rows, keys, keys.columns[-1]), keys, keys.columns, "left_semi"
    )


def union_with_label(
    dataframes: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union ``dataframes`` by column name, prepending a ``label_column`` that identifies each row's source."""
    return reduce(
        DataFrame.unionByName,
        [
            rows.select(lit(name).alias(label_column), "*")
            for name, rows in dataframes.items()
        ],
    )
