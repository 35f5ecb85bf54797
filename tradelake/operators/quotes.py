"""Latest quotes and metadata, spread statistics and feed quality metrics per symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    percentile_approx,
    pmod,
    shiftright,
)

from tradelake.datasets import SYMBOL_METADATA_COLUMNS, VERSION_COLUMN
from tradelake.functions.numbers import (
    floor_div,
    false_if_null,
    is_valid,
    finite_positive_or_null,
)
from tradelake.functions.times import TimeLike, epoch_micros, epoch_seconds, utc_literal
from tradelake.functions.trading import spread_ratio
from tradelake.operators.dedup import keep_latest
from tradelake.operators.joins import lookup
from tradelake.operators.selection import Symbols, symbol_table
from tradelake.operators.timeline import as_of
from tradelake.operators.validation import require_columns
from tradelake.staging import materialize


def latest_ticks(ticks: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the latest tick per key, even if its prices are invalid: a stale valid quote is worse than none.

    Ordering by two columns would make Spark sort every tick. Instead, group by the high bits of time and
    version and pack their low bits into one integer, so a hash aggregation leaves only a few rows to sort.
    """
    require_columns(ticks, [*keys, "time_msc", VERSION_COLUMN], "the tick table")
    high_bits = [shiftright("time_msc", 31), shiftright(VERSION_COLUMN, 32)]
    low_bits = pmod("time_msc", 2**31) * 2**32 + pmod(VERSION_COLUMN, 2**32)
    latest_values = [
        max_by(column, "_low_bits").alias(column)
        for column in ticks.columns
        if column not in keys
    ]
    candidates = (
        ticks.withColumn("_low_bits", low_bits)
        .groupBy(*keys, *high_bits)
        .agg(*latest_values)
    )
    return keep_latest(
        candidates.select(ticks.columns), keys, ["time_msc", VERSION_COLUMN]
    )


def prune_ticks_for_asof_join(ticks: DataFrame, events: DataFrame) -> DataFrame:
    """Prune ticks for an as-of join with ``events`` (``symbol``, ``time_msc``) without limiting the lookback.

    For each symbol, keep all ticks in minutes that contain an event, plus the last tick of every minute.
    """
    bucket_keys = ["symbol", "_minute"]
    minute = floor_div("time_msc", 60_000)
    bucketed_df = ticks.withColumn("_minute", minute)
    event_buckets = materialize(
        events.withColumn("_minute", minute).select(bucket_keys).distinct()
    )
    return (
        lookup(bucketed_df, event_buckets, bucket_keys, "left_semi")
        .unionByName(latest_ticks(bucketed_df, bucket_keys))
        .drop("_minute")
    )


def latest_metadata(metadata: DataFrame) -> DataFrame:
    """Return the latest metadata record per symbol, even if it comes from a failed lookup."""
    order_by = (
        ["time", VERSION_COLUMN] if VERSION_COLUMN in metadata.columns else ["time"]
    )
    return keep_latest(metadata, ["symbol"], order_by).drop(*order_by)


def market_state(ticks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per symbol with its latest metadata, ``bid`` and ``ask``. Invalid prices become null."""
    quotes = latest_ticks(ticks).select(
        "symbol",
        finite_positive_or_null("bid").alias("bid"),
        finite_positive_or_null("ask").alias("ask"),
    )
    return quotes.join(latest_metadata(metadata), "symbol", "full")


def with_spread(quotes: DataFrame) -> DataFrame:
    """Null out invalid prices and add ``spread_ratio`` and ``quote_ok``."""
    cleaned_df = quotes.withColumns(
        {
            "bid": finite_positive_or_null("bid"),
            "ask": finite_positive_or_null("ask"),
            "spread_ratio": spread_ratio(),
        }
    )
    return cleaned_df.withColumn("quote_ok", isnotnull("bid") & isnotnull("ask"))


def spread_quantiles(ticks: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Calculate the median, 95th and 99th percentile spread ratio of each symbol's valid quotes.

    The quantiles are approximated with mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    ratios = ticks.select("symbol", spread_ratio().alias("ratio")).dropna(
        subset="ratio"
    )
    percentiles = percentile_approx("ratio", [0.5, 0.95, 0.99], accuracy)
    percentile_cols = [
        percentiles[index].alias(name)
        for index, name in enumerate(("p50", "p95", "p99"))
    ]
    return ratios.groupBy("symbol").agg(
        count("*").alias("tick_count"), *percentile_cols
    )


def feed_health(ticks: DataFrame) -> DataFrame:
    """Report invalid and crossed quote counts, maximum delivery latency and staleness per symbol.

    Staleness is measured against the latest tick across all symbols, so weekends do not trigger false alerts.
    """
    is_valid_quote = false_if_null(is_valid("bid") & is_valid("ask"))
    stats = materialize(
        ticks.groupBy("symbol").agg(
            count("*").alias("row_count"),
            count_if(~is_valid_quote).alias("unusable_quotes"),
            count_if(is_valid_quote & (col("bid") > col("ask"))).alias(
                "crossed_quotes"
            ),
            F.max(epoch_seconds("received_at") - epoch_seconds("time")).alias(
                "max_delay_seconds"
            ),
            F.max("time").alias("last_time"),
        )
    )
    latest_epoch_seconds = stats.agg(epoch_seconds(F.max("last_time"))).scalar()
    return stats.withColumn(
        "silent_seconds", latest_epoch_seconds - epoch_seconds("last_time")
    )


def with_metadata_as_of(
    df: DataFrame, metadata: DataFrame, columns: list[str]
) -> DataFrame:
    """Add the metadata ``columns`` for each row's symbol as of the row's ``time``."""
    events, states = (
        source_df.withColumn("_at", epoch_micros("time"))
        for source_df in (df, metadata)
    )
    joined_df = as_of(events, states, "symbol", "_at", columns)
    return joined_df.select(
        *df.columns, *[col("state")[column].alias(column) for column in columns]
    )


def metadata_snapshot(
    metadata: DataFrame, symbols: Symbols, snapshot_time: TimeLike
) -> DataFrame:
    """Return one row per requested symbol with its metadata as of ``snapshot_time``, which is also its ``time``.

    Symbols with no metadata record, or whose latest record has a null or zero ``point``, get null metadata.
    """
    latest_df = latest_metadata(
        metadata.filter(col("time") <= utc_literal(snapshot_time))
    ).filter(col("point") != 0)
    requested_df = symbol_table(metadata.sparkSession, symbols).withColumn(
        "time", utc_literal(snapshot_time)
    )
    return requested_df.join(
        latest_df.select("symbol", *SYMBOL_METADATA_COLUMNS), "symbol", "left"
    )
