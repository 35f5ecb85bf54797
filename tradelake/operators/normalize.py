"""Normalize raw and legacy data to the canonical schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat_ws, count, lit, struct, when
from pyspark.sql.types import NumericType

from tradelake.datasets import LEGACY_RATES, RATES, VERSION_COLUMN, Dataset
from tradelake.functions.symbols import clean_symbol
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframe, Timeframes
from tradelake.functions.times import (
    as_timestamp,
    truncate_to_millis,
    from_epoch,
    parse_time,
)
from tradelake.operators.ranking import number_rows
from tradelake.operators.selection import symbol_names
from tradelake.operators.validation import OperatorResult, validate_schema

_EPOCH_SECOND_COLUMNS = ("time", "time_setup", "time_done")
TIME_COLUMNS = (*_EPOCH_SECOND_COLUMNS, "time_msc", "time_setup_msc", "time_done_msc")


def with_utc_times(df: DataFrame, columns: Iterable[str] = TIME_COLUMNS) -> DataFrame:
    """Convert ``columns`` to UTC timestamps, skipping missing columns. Unparseable values become null."""
    time_cols = set(columns)
    fields = [field for field in df.schema if field.name in time_cols]
    return df.withColumns(
        {field.name: as_timestamp(field.name, field.dataType) for field in fields}
    )


def to_storage_format(df: DataFrame) -> DataFrame:
    """Convert epoch-second columns to timestamps for storage; ``_msc`` columns stay numeric."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {
            name: from_epoch(name)
            for name in numeric_cols
            if name in _EPOCH_SECOND_COLUMNS
        }
    )


def normalize(
    df: DataFrame,
    dataset: Dataset,
    symbol: str | None = None,
    timeframe: Timeframe | None = None,
    sort: bool = False,
) -> DataFrame:
    """Validate the required columns and convert all time columns to UTC timestamps.

    A terminal response for a single series does not identify the series. ``symbol`` and, for bars,
    ``timeframe`` are prepended as columns if missing; existing columns are never overwritten.
    ``sort`` orders the result by time, at the cost of a shuffle.
    """
    if not df.columns:
        return df
    series_keys = {}
    if symbol is not None and "symbol" not in df.columns:
        series_keys["symbol"] = lit(symbol_names(symbol)[0])
    if timeframe is not None and dataset == RATES and "timeframe" not in df.columns:
        series_keys["timeframe"] = lit(STANDARD_TIMEFRAMES.resolve(timeframe)).cast(
            "bigint"
        )
    keyed_df = df.select(
        *[value.alias(name) for name, value in series_keys.items()], "*"
    )
    validate_schema(keyed_df, dataset)
    normalized_df = with_utc_times(keyed_df)
    return normalized_df.orderBy(dataset.time_column) if sort else normalized_df


def symbol_list(df: DataFrame) -> DataFrame:
    """Return the distinct cleaned symbols, numbered by ``list_position`` in first-seen order."""
    cleaned_df = df.select(
        clean_symbol("symbol").alias("symbol"), VERSION_COLUMN
    ).dropna(subset="symbol")
    stats = cleaned_df.groupBy("symbol").agg(
        F.min(VERSION_COLUMN).alias("first_seq"), count("*").alias("row_count")
    )
    return number_rows(stats, [asc("first_seq"), asc("symbol")], "list_position")


def parse_legacy_keys(legacy_df: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Parse the string key columns into a canonical ``key`` struct. Unparseable fields become null."""
    validate_schema(legacy_df, LEGACY_RATES, also_required=RATES.key)
    key = struct(
        clean_symbol("symbol").alias("symbol"),
        timeframes.parse("timeframe").alias("timeframe"),
        truncate_to_millis("_instant").alias("time"),
    )
    return legacy_df.withColumn("_instant", parse_time("time")).select(
        *legacy_df.columns, key.alias("key")
    )


def split_legacy_rates(keyed_df: DataFrame) -> OperatorResult:
    """Split into valid bars with canonical keys and rejected rows with their original values and a ``reason``."""
    key_errors = [
        when(col("key")[field].isNull(), f"unreadable {field}") for field in RATES.key
    ]
    checked_df = keyed_df.withColumn("reason", concat_ws(", ", *key_errors))
    valid_df = checked_df.filter("reason = ''").withColumns(
        {field: col("key")[field] for field in RATES.key}
    )
    return OperatorResult(
        valid_df.drop("key", "reason"), checked_df.filter("reason <> ''").drop("key")
    )
