"""Row filters shared by the scans and jobs: by symbol, group, ticket, strategy and time."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import IntegralType

from tradelake.functions.symbols import matches_group
from tradelake.functions.times import TimeLike, as_timestamp, utc_range, in_time_range
from tradelake.operators.joins import lookup
from tradelake.staging import is_materialized, materialize

# One or more symbol names, or a DataFrame with a ``symbol`` column when there are too many to list.
Symbols = str | Sequence[str] | DataFrame


def symbol_names(symbols: str | Sequence[str]) -> list[str]:
    """Trim and deduplicate symbol names, preserving their order."""
    names = [
        name.strip() for name in ([symbols] if isinstance(symbols, str) else symbols)
    ]
    if not names or not all(names):
        raise ValueError("at least one symbol is required, and none may be blank")
    return list(dict.fromkeys(names))


def symbol_table(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Build a DataFrame with one row per requested symbol."""
    if isinstance(symbols, DataFrame):
        return symbols.select("symbol").dropna().distinct()
    return spark.range(0, 1, 1, 1).select(
        explode(lit(symbol_names(symbols))).alias("symbol")
    )


def series_table(
    spark: SparkSession, symbols: Symbols, timeframes: Sequence[int]
) -> DataFrame:
    """Build a DataFrame with one row per requested symbol and timeframe code."""
    codes = lit(list(timeframes)).cast("array<bigint>")
    return symbol_table(spark, symbols).withColumn("timeframe", explode(codes))


def materialize_symbols(symbols: Symbols | None) -> Symbols | None:
    """Materialize ``symbols`` if it is a DataFrame, so it is cheap to reuse and Spark has size statistics for it."""
    if not isinstance(symbols, DataFrame) or is_materialized(symbols):
        return symbols
    return materialize(symbol_table(symbols.sparkSession, symbols))


def filter_symbols(df: DataFrame, symbols: Symbols | None) -> DataFrame:
    """Filter rows to the requested symbols; ``None`` selects all."""
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return lookup(
            df,
            materialize_symbols(symbols).select("symbol").dropna(),
            "symbol",
            "left_semi",
        )
    return df.filter(col("symbol").isin(symbol_names(symbols)))


def filter_series(
    rates: DataFrame, symbols: Symbols | None, timeframes: Sequence[int] | None
) -> DataFrame:
    """Filter bars to the requested symbols and timeframe codes; ``None`` selects all."""
    if timeframes is not None:
        if not timeframes:
            raise ValueError("at least one timeframe is required")
        rates = rates.filter(col("timeframe").isin(list(timeframes)))
    return filter_symbols(rates, symbols)


def filter_by_criteria(
    df: DataFrame,
    symbols: Symbols | None = None,
    group: str | None = None,
    tickets: Sequence[int] | None = None,
    position_id: int | None = None,
    magic: int | None = None,
) -> DataFrame:
    """Return the orders, positions or deals that match all given criteria.

    Rows cannot be attributed to a strategy without a ``magic`` column. If it is missing, filtering by
    ``magic`` returns no rows rather than risk returning another strategy's.
    """
    if group is not None:
        df = df.filter(matches_group(group))
    if tickets is not None:
        df = df.filter(col("ticket").isin(list(tickets)))
    if position_id is not None:
        df = df.filter(col("position_id") == position_id)
    if magic is not None:
        df = df.filter(col("magic") == magic if "magic" in df.columns else lit(False))
    return filter_symbols(df, symbols)


def time_between(df: DataFrame, column: str, start: TimeLike, end: TimeLike) -> Column:
    """Build a predicate that checks whether a time column is between ``start`` and ``end``, inclusive.

    Epoch seconds are compared numerically to preserve predicate pushdown to the Parquet scan.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, IntegralType):
        start_epoch, end_epoch = (
            bound.replace(tzinfo=UTC).timestamp() for bound in utc_range(start, end)
        )
        return col(column).between(math.ceil(start_epoch), math.floor(end_epoch))
    return in_time_range(as_timestamp(column, data_type), start, end)
