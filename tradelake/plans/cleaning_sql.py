"""DuckDB reference queries for the cleaning plans."""

from tradelake.plans.common_sql import (
    BAR_COLUMNS,
    IS_LISTED,
    TICK_COLUMNS,
    latest_per_key,
    seconds,
)

_REQUIRED_COLUMNS = {
    "rates": "time open high low close tick_volume spread real_volume login",
    "ticks": "time bid ask last volume time_msc flags volume_real",
    "order_snapshots": "ticket time_setup type state symbol volume_current price_open",
    "history_orders": "ticket time_setup type state symbol volume_initial price_open login",
    "position_snapshots": "ticket time type symbol volume price_open price_current profit",
    "history_deals": "ticket order_ticket time type entry symbol volume price profit login",
    "symbols": """symbol time point digits trade_contract_size volume_min volume_max volume_step
        trade_tick_size trade_tick_value currency_profit""",
}


def _column_check_sql(table: str, column: str, present: bool) -> str:
    null_count = f"count(*) FILTER ({column} IS NULL)" if present else "NULL::BIGINT"
    return f"""SELECT '{table}' AS dataset, '{column}' AS column_name, {present} AS present,
        count(*) AS row_count, {null_count} AS null_count FROM {table}"""


VALIDATE_DATASET_SCHEMAS = "\nUNION ALL ".join(
    _column_check_sql(table, column, column in columns.split())
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in dict.fromkeys([*columns.split(), "login"])
)


def _valid_timestamp_sql(column: str, units_per_second: int) -> str:
    in_range = f"{column} >= -9214560000 * {units_per_second} AND {column} < 9214646400 * {units_per_second}"
    return f"CASE WHEN {in_range} THEN make_timestamp({column} * {1_000_000 // units_per_second}) END AS {column}"


NORMALIZE_HISTORY_ORDERS = f"""
SELECT ingest_seq, ticket, symbol,
    {_valid_timestamp_sql("time_setup", 1)}, {_valid_timestamp_sql("time_setup_msc", 1000)},
    {_valid_timestamp_sql("time_done", 1)}, {_valid_timestamp_sql("time_done_msc", 1000)},
    type, state, volume_initial, price_open
FROM history_orders
"""

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"

_PARSED_TIMESTAMP = rf"""CASE
    WHEN regexp_full_match(time, '\d{{8}}') THEN try_strptime(time, '%Y%m%d')
    WHEN regexp_full_match(time, '\d{{1,11}}(\.\d+)?')
        THEN make_timestamp(floor(time::DECIMAL(28, 12) * 1000000)::BIGINT)
    WHEN regexp_full_match(time, '\d{{4}}-\d\d-\d\d|{_DATETIME_PATTERN}') THEN try_cast(time AS TIMESTAMP)
    WHEN regexp_full_match(time, '{_DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(time AS TIMESTAMPTZ)))
    ELSE try_strptime(time, '%b %-d %Y') END"""


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


CANONICAL_STORE_TIMES = f"""
SELECT *, replace(strftime(time_utc, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS time_text,
    {seconds("time_utc")} AS epoch_seconds
FROM (SELECT ingest_seq, time AS raw_time, {_PARSED_TIMESTAMP} AS time_utc FROM legacy_rates)
"""

NORMALIZE_SYMBOL_LIST = f"""
SELECT symbol, min(ingest_seq) AS first_seq, count(*) AS row_count,
    row_number() OVER (ORDER BY min(ingest_seq)) AS list_position
FROM (SELECT ingest_seq, {_trim_sql("symbol")} AS symbol FROM legacy_rates) WHERE symbol <> '' GROUP BY symbol
"""

DEDUP_TICKS_KEEP_FIRST = f"""
SELECT {TICK_COLUMNS}, ingest_seq, count(*) OVER copies AS versions FROM ticks
WINDOW copies AS (PARTITION BY symbol, time_msc) QUALIFY ingest_seq = min(ingest_seq) OVER copies
"""

DEDUP_RATES_SCOPED = f"""
SELECT * FROM (
    SELECT ingest_seq, symbol, timeframe, time, close, tick_volume,
        {IS_LISTED} AND time >= '2025-03-12' AS in_scope
    FROM rates
) QUALIFY NOT in_scope OR ingest_seq = max(ingest_seq) OVER (PARTITION BY symbol, timeframe, time)
"""

DEDUP_MIXED_TIME_ENCODINGS = f"""
SELECT ingest_seq, symbol, timeframe, time, close, count(*) OVER copies AS versions
FROM (SELECT *, date_trunc('millisecond', {_PARSED_TIMESTAMP}) AS instant FROM legacy_rates)
WINDOW copies AS (PARTITION BY symbol, timeframe, instant, if(instant IS NULL, time, NULL))
QUALIFY ingest_seq = max(ingest_seq) OVER copies
"""

_CANONICAL_BARS = f"""(
    SELECT old.* REPLACE (
        {_trim_sql("symbol")} AS symbol, known.timeframe AS timeframe,
        date_trunc('millisecond', {_PARSED_TIMESTAMP}) AS time
    )
    FROM (SELECT *, upper({_trim_sql("timeframe")}) AS size FROM legacy_rates) old
    JOIN timeframes known ON size = granularity OR regexp_full_match(size, '[+]?0*' || known.timeframe)
)"""

IMPORT_LEGACY_RATES = f"""
SELECT {BAR_COLUMNS}, ingest_seq FROM {latest_per_key("symbol, timeframe, time", _CANONICAL_BARS)}
WHERE symbol <> '' AND time IS NOT NULL
"""
