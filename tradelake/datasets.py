"""Schemas, required columns and natural keys of the datasets written by collectors.

All ``timestamp_ntz`` values are in UTC. ``ingest_seq`` is the ingestion order within a dataset, so among
rows that share a natural key, the one with the highest ``ingest_seq`` is the current version.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from tradelake.arguments import require_choice

VERSION_COLUMN = "ingest_seq"
SERIES_KEYS = ("symbol", "timeframe")


@dataclass(frozen=True)
class Dataset:
    """Schema and key metadata for a dataset.

    ``keys`` lists the natural key first, then fallback keys for sources that lack its columns.
    """

    name: str
    schema: str
    required: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()
    time_column: str = "time"

    @property
    def key(self) -> tuple[str, ...]:
        return self.keys[0]

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "tick_volume",
    "spread",
    "real_volume",
)
TICK_VALUE_COLUMNS = ("time", "bid", "ask", "last", "volume", "flags", "volume_real")
SYMBOL_METADATA_COLUMNS = (
    "point",
    "digits",
    "trade_contract_size",
    "volume_min",
    "volume_max",
    "volume_step",
    "trade_tick_size",
    "trade_tick_value",
    "currency_profit",
)

TIMEFRAMES = Dataset("timeframes", "timeframe bigint, granularity string")

RATES = Dataset(
    "rates",
    """ingest_seq bigint, received_at timestamp_ntz, login bigint, symbol string, timeframe bigint,
    time timestamp_ntz, open double, high double, low double, close double, tick_volume bigint,
    spread bigint, real_volume bigint""",
    required=("time", *BAR_VALUE_COLUMNS),
    keys=(("symbol", "timeframe", "time"), ("symbol", "time")),
)

LEGACY_RATES = Dataset(
    "legacy_rates",
    """ingest_seq bigint, symbol string, timeframe string, time string, open double, high double,
    low double, close double, tick_volume bigint, spread bigint, real_volume bigint""",
    required=RATES.required,
    keys=RATES.keys,
)

TICKS = Dataset(
    "ticks",
    """ingest_seq bigint, received_at timestamp_ntz, symbol string, time timestamp_ntz, time_msc bigint,
    bid double, ask double, last double, volume bigint, flags int, volume_real double""",
    required=(
        "time",
        "bid",
        "ask",
        "last",
        "volume",
        "time_msc",
        "flags",
        "volume_real",
    ),
    keys=(("symbol", "time_msc"), ("symbol", "time")),
)

SYMBOLS = Dataset(
    "symbols",
    """ingest_seq bigint, symbol string, time timestamp_ntz, point double, digits int,
    trade_contract_size double, volume_min double, volume_max double, volume_step double,
    trade_tick_size double, trade_tick_value double, currency_profit string, trade_stops_level int,
    filling_mode int, trade_exemode int, margin_buy double, margin_sell double,
    margin_tiers array<struct<volume_from: double, surcharge: double>>""",
    required=("symbol", "time", *SYMBOL_METADATA_COLUMNS),
    keys=(("symbol", "time"),),
)

HISTORY_DEALS = Dataset(
    "history_deals",
    """ingest_seq bigint, received_at timestamp_ntz, login bigint, ticket bigint, order_ticket bigint,
    position_id bigint, symbol string, time timestamp_ntz, time_msc bigint, type int, entry int,
    volume double, price double, profit double, commission double, swap double, fee double,
    magic bigint, comment string""",
    required=(
        "ticket",
        "order_ticket",
        "time",
        "type",
        "entry",
        "symbol",
        "volume",
        "price",
        "profit",
    ),
    keys=(("ticket",), ("symbol", "time", "type", "entry")),
)

HISTORY_ORDERS = Dataset(
    "history_orders",
    """ingest_seq bigint, received_at timestamp_ntz, login bigint, ticket bigint, position_id bigint,
    symbol string, time_setup bigint, time_setup_msc bigint, time_done bigint, time_done_msc bigint,
    type int, state int, volume_initial double, volume_current double, price_open double,
    price_current double, magic bigint, comment string""",
    required=(
        "ticket",
        "time_setup",
        "type",
        "state",
        "symbol",
        "volume_initial",
        "price_open",
    ),
    keys=(("ticket",), ("symbol", "time", "type")),
    time_column="time_setup",
)

SNAPSHOT_RUNS = Dataset(
    "snapshot_runs",
    """run_id bigint, observed_at bigint, status string, detail string, login bigint,
    account struct<server: string, currency: string, balance: double, equity: double, margin: double,
        margin_free: double, margin_level: double, profit: double, leverage: int>,
    terminal struct<name: string, connected: boolean, community_account: boolean,
        trade_allowed: boolean, trade_expert: boolean, path: string, company: string, language: string>""",
    required=("run_id", "observed_at", "status"),
    keys=(("run_id",),),
    time_column="observed_at",
)

POSITION_SNAPSHOTS = Dataset(
    "position_snapshots",
    """ingest_seq bigint, run_id bigint, ticket bigint, position_id bigint, symbol string,
    time timestamp_ntz, type int, volume double, price_open double, sl double, tp double,
    price_current double, profit double, swap double, magic bigint, comment string""",
    required=(
        "ticket",
        "time",
        "type",
        "symbol",
        "volume",
        "price_open",
        "price_current",
        "profit",
    ),
)

ORDER_SNAPSHOTS = Dataset(
    "order_snapshots",
    """ingest_seq bigint, run_id bigint, ticket bigint, symbol string, time_setup timestamp_ntz, type int,
    state int, volume_current double, price_open double, price_current double, magic bigint,
    comment string""",
    required=(
        "ticket",
        "time_setup",
        "type",
        "state",
        "symbol",
        "volume_current",
        "price_open",
    ),
    time_column="time_setup",
)

ORDER_REQUESTS = Dataset(
    "order_requests",
    """request_id bigint, login bigint, time timestamp_ntz, symbol string, side string, volume double,
    price double, sl_ratio double, tp_ratio double, position_id bigint, magic bigint, dry_run boolean,
    error string, response string""",
    keys=(("request_id",),),
)

CLOCK_POLLS = Dataset(
    "clock_polls",
    """poll_seq bigint, attempt_id bigint, server string, phase string, symbol string,
    host_time timestamp_ntz, time bigint, time_msc bigint, bid double, ask double, last double""",
    keys=(("poll_seq",),),
    time_column="host_time",
)

HISTORY_DATASETS = {
    dataset.name: dataset
    for dataset in (RATES, TICKS, HISTORY_ORDERS, HISTORY_DEALS, SYMBOLS)
}

# Tick data is much larger than the other datasets, so jobs only process it when explicitly requested.
DEFAULT_HISTORY_DATASETS = (RATES.name, HISTORY_ORDERS.name, HISTORY_DEALS.name)


def get_history_datasets(names: Iterable[str]) -> list[Dataset]:
    """Return the history datasets for ``names``, deduplicated and in input order."""
    unique_names = list(dict.fromkeys(names))
    for name in unique_names:
        require_choice("dataset", name, HISTORY_DATASETS)
    return [HISTORY_DATASETS[name] for name in unique_names]
