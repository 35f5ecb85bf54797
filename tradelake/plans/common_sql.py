"""Shared DuckDB SQL fragments. Each dataset is available as a view of the same name."""


def latest_per_key(key: str, source: str, order_by: str = "ingest_seq DESC") -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def positive_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) AND {value} > 0 THEN {value} END)"


def seconds(timestamp: str) -> str:
    return f"floor(epoch({timestamp}))::BIGINT"


def from_epoch_seconds(epoch_seconds: str) -> str:
    return f"make_timestamp(({epoch_seconds}) * 1000000)"


def to_cents(amount: str) -> str:
    return (
        f"(CASE WHEN isfinite({amount}) THEN round({amount} * 100)::BIGINT ELSE 0 END)"
    )


BARS = latest_per_key("symbol, timeframe, time", "rates")
TICKS = latest_per_key("symbol, time_msc", "ticks")
DEALS = latest_per_key("ticket", "history_deals")
ORDERS = latest_per_key("ticket", "history_orders")
REQUESTS = "(SELECT DISTINCT * FROM order_requests)"
QUOTES = latest_per_key("symbol", "ticks", "time_msc DESC, ingest_seq DESC")
METADATA = latest_per_key("symbol", "symbols", "time DESC, ingest_seq DESC")
ACCOUNT_RUNS = "(SELECT * FROM snapshot_runs WHERE status = 'ok' AND login IS NOT NULL)"
CURRENT_RUNS = latest_per_key("login", ACCOUNT_RUNS, "run_id DESC")
POSITIONS = f"(SELECT p.*, login, observed_at FROM position_snapshots p JOIN {CURRENT_RUNS} USING (run_id))"

IS_LISTED = "symbol IN (SELECT symbol FROM symbols)"
IN_GROUP = "contains(symbol, 'KEL')"
IS_CLOSING_DEAL = "type IN (0, 1) AND entry IN (1, 2, 3) AND symbol <> ''"

BAR_COLUMNS = (
    "symbol, timeframe, time, open, high, low, close, tick_volume, spread, real_volume"
)
TICK_COLUMNS = "symbol, time_msc, time, bid, ask, last, volume, flags, volume_real"
DEAL_COLUMNS = (
    "ticket, login, position_id, symbol, time, type, entry, volume, price, profit"
)
ORDER = f"""ticket, login, symbol, {from_epoch_seconds("time_setup")} AS time_setup, {from_epoch_seconds("time_done")} AS time_done,
    type, state, volume_initial, volume_current, price_open"""
