"""Validation, normalization and deduplication of data from collectors and legacy stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradelake.datasets import (
    HISTORY_DATASETS,
    HISTORY_ORDERS,
    LEGACY_RATES,
    ORDER_SNAPSHOTS,
    POSITION_SNAPSHOTS,
    RATES,
    TICKS,
)
from tradelake.functions.times import (
    TimeLike,
    epoch_seconds,
    format_iso_timestamp,
    parse_time,
    utc_literal,
)
from tradelake.jobs import legacy
from tradelake.operators import dedup, normalize, validation
from tradelake.plans.defaults import BAR_COLUMNS, TICK_COLUMNS
from tradelake.sources.feed import Feed
from tradelake.sources.store import Store
from tradelake.staging import make_scratch_path


def validate_dataset_schemas(
    spark: SparkSession,
    data_dir: str,
    also_required: Sequence[str] = ("login",),
    strict: bool = False,
) -> DataFrame:
    """Report the presence and null count of each dataset's required columns."""
    feed = Feed(spark, data_dir)
    datasets = (*HISTORY_DATASETS.values(), ORDER_SNAPSHOTS, POSITION_SNAPSHOTS)
    tables = {dataset: feed.read_as_delivered(dataset) for dataset in datasets}
    return validation.schema_report(tables, also_required, strict)


def normalize_history_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the epoch columns of raw orders to UTC timestamps."""
    orders = normalize.normalize(
        Feed(spark, data_dir).read_checked(HISTORY_ORDERS), HISTORY_ORDERS
    )
    time_columns = ("time_setup", "time_setup_msc", "time_done", "time_done_msc")
    return orders.select(
        "ingest_seq",
        "ticket",
        "symbol",
        *time_columns,
        "type",
        "state",
        "volume_initial",
        "price_open",
    )


def canonical_store_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy time value as a timestamp, a canonical ISO 8601 string and epoch seconds."""
    bars = Feed(spark, data_dir).read(LEGACY_RATES)
    parsed = bars.select(
        "ingest_seq",
        col("time").alias("raw_time"),
        parse_time("time").alias("time_utc"),
    )
    return parsed.withColumns(
        {
            "time_text": format_iso_timestamp("time_utc"),
            "epoch_seconds": epoch_seconds("time_utc"),
        }
    )


def normalize_symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized symbols of the legacy bars, in first-seen order."""
    return normalize.symbol_list(Feed(spark, data_dir).read(LEGACY_RATES))


def dedup_ticks_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by symbol and millisecond, keeping the first ingested row."""
    ticks = Feed(spark, data_dir).read(TICKS).select(*TICK_COLUMNS, "ingest_seq")
    return dedup.deduplicate(ticks, TICKS, keep_first=True)


def dedup_rates_scoped(
    spark: SparkSession, data_dir: str, since: TimeLike = "2025-03-12"
) -> DataFrame:
    """Deduplicate the bars of listed symbols from ``since`` onward, keeping all other bars."""
    feed = Feed(spark, data_dir)
    bars = feed.read(RATES).select("ingest_seq", *RATES.key, "close", "tick_volume")
    scope = dedup.DedupScope(
        feed.listed_symbols().withColumn("start_time", utc_literal(since))
    )
    return dedup.deduplicate_scoped(bars, RATES, [scope])


def dedup_mixed_time_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate legacy bars, treating different formats of the same timestamp as equal."""
    bars = (
        Feed(spark, data_dir)
        .read(LEGACY_RATES)
        .select("ingest_seq", *RATES.key, "close")
    )
    return dedup.deduplicate(bars, LEGACY_RATES)


def import_legacy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy bars into a new store and return its rates table."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    legacy.import_legacy_rates(
        feed.read_checked(LEGACY_RATES), store, feed.timeframes()
    )
    return store.table(RATES.name).read().select(*BAR_COLUMNS, "ingest_seq")
