"""Latest-value tables for monitoring.

Both are streaming aggregations: Spark partially aggregates before the shuffle, keeps one small state row per
key, and emits only the keys updated in each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from tradelake.datasets import VERSION_COLUMN
from tradelake.operators.quotes import with_spread
from tradelake.operators.snapshots import account_gauges
from tradelake.sources.store import Store
from tradelake.sources.stored_feed import LATEST_QUOTES
from tradelake.streaming.runner import start_stream

ACCOUNT_GAUGES = "account_gauges"


def start_latest_quotes(
    ticks: DataFrame, store: Store, interval_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``latest_quotes`` with each symbol's latest quote, spread and input row count."""
    latest_quote = F.max(struct("time_msc", VERSION_COLUMN, "bid", "ask")).alias(
        "quote"
    )
    state = ticks.groupBy("symbol").agg(latest_quote, count("*").alias("rows_seen"))
    quotes = with_spread(state.select("symbol", "quote.*", "rows_seen"))
    return _start_upsert_stream(
        quotes, store, LATEST_QUOTES, "symbol", interval_seconds
    )


def start_account_gauges(
    runs: DataFrame, store: Store, interval_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``account_gauges`` with each account's latest metrics and failed run count."""
    return _start_upsert_stream(
        account_gauges(runs), store, ACCOUNT_GAUGES, "login", interval_seconds
    )


def _start_upsert_stream(
    changes: DataFrame,
    store: Store,
    name: str,
    key: str,
    interval_seconds: float | None,
) -> StreamingQuery:
    return start_stream(
        changes,
        store,
        name,
        lambda batch: store.table(name).upsert(batch, [key]),
        interval_seconds,
    )
