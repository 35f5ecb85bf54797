"""DuckDB SQL equivalents of the bar and tick reports."""

from tradelake.plans.common_sql import (
    BAR_COLUMNS,
    BARS,
    IN_GROUP,
    METADATA,
    QUOTES,
    TICK_COLUMNS,
    TICKS,
    latest_per_key,
    seconds,
    positive_or_null,
)

_ROW_NUMBER_ASC = (
    "(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time))::INT"
)
_ROW_NUMBER_DESC = (
    "(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time DESC))::INT"
)

_INTERVALS = """(
    SELECT *, try_cast(granularity[2:] AS BIGINT)
        * CASE granularity[1] WHEN 'M' THEN 60 WHEN 'H' THEN 3600 WHEN 'D' THEN 86400 WHEN 'W' THEN 604800 END
        AS granularity_seconds
    FROM timeframes
)"""


def bar_gaps_sql(rates_relation: str) -> str:
    return f"""(
        SELECT symbol, timeframe, earlier + to_seconds(granularity_seconds) AS gap_start,
            time - to_seconds(granularity_seconds) AS gap_end, time AS resumed_at,
            ceil(floor(epoch(time - earlier)) / granularity_seconds)::BIGINT - 1 AS missing_intervals
        FROM (SELECT *, lag(time) OVER (PARTITION BY symbol, timeframe ORDER BY time) AS earlier FROM {rates_relation})
        JOIN {_INTERVALS} USING (timeframe)
        WHERE missing_intervals >= 1
    )"""


BAR_GAPS = bar_gaps_sql("rates")

RATES_FROM_DATE = f"""
SELECT {BAR_COLUMNS}, {_ROW_NUMBER_ASC} AS bar_number FROM {BARS} WHERE time >= '2025-03-06' QUALIFY bar_number <= 100
"""

LATEST_RATES = f"""
SELECT {BAR_COLUMNS}, {_ROW_NUMBER_DESC} - 1 AS bar_position FROM {BARS} QUALIFY bar_position BETWEEN 5 AND 24
"""

CLOSED_BARS = f"SELECT {BAR_COLUMNS} FROM {BARS} QUALIFY {_ROW_NUMBER_DESC} > 1"

_SELECTED_ACCOUNT_RATES = "(SELECT * FROM rates QUALIFY login = max(login) OVER (PARTITION BY symbol, timeframe))"

LATEST_RATES_ACROSS_ACCOUNTS = f"""
SELECT {BAR_COLUMNS}, login, {_ROW_NUMBER_DESC} - 1 AS bar_position
FROM {latest_per_key("symbol, timeframe, time", _SELECTED_ACCOUNT_RATES)} QUALIFY bar_position < 100
"""

COLLECT_CLOSED_RATES_ACROSS_ACCOUNTS = f"""
WITH closed AS (
    SELECT * FROM {latest_per_key("symbol, timeframe, time", _SELECTED_ACCOUNT_RATES)} QUALIFY {_ROW_NUMBER_DESC} BETWEEN 2 AND 101
)
SELECT {BAR_COLUMNS}, coalesce(granularity, timeframe::VARCHAR) AS granularity, login, {_ROW_NUMBER_ASC} AS bar_number
FROM closed LEFT JOIN timeframes USING (timeframe)
"""

LOAD_RATE_SERIES = f"""
WITH newest AS (SELECT * FROM {BARS} QUALIFY {_ROW_NUMBER_DESC} <= 50),
targets AS (SELECT DISTINCT symbol, unnest([1, 16385, 16408])::BIGINT AS timeframe FROM symbols)
SELECT symbol, timeframe, granularity, if(time IS NULL, 0, {_ROW_NUMBER_ASC}) AS bar_number,
    time, open, high, low, close
FROM targets JOIN timeframes USING (timeframe) LEFT JOIN newest USING (symbol, timeframe)
"""

SERIES_CATALOG = f"""
WITH extents AS (
    SELECT symbol, timeframe, coalesce(granularity, timeframe::VARCHAR) AS granularity, granularity_seconds,
        count(DISTINCT time) AS bar_count, min(time) AS first_time, max(time) AS last_time
    FROM rates LEFT JOIN {_INTERVALS} USING (timeframe) GROUP BY ALL
)
SELECT symbol, timeframe, granularity, granularity_seconds,
    count(*) OVER (PARTITION BY symbol) AS timeframe_count,
    'rate_' || symbol || '__' || if(timeframe_count = 1, '', granularity || '_') || timeframe AS series_name,
    bar_count, first_time, last_time
FROM extents
"""

RESOLVE_SERIES_NAMES = """
WITH stored AS (SELECT symbol, list(DISTINCT timeframe) AS codes FROM rates GROUP BY symbol),
targets AS (SELECT DISTINCT symbol, unnest([1, 16385])::BIGINT AS timeframe FROM symbols)
SELECT symbol, timeframe,
    'rate_' || symbol || '__' || if(len(codes) > 1, granularity || '_', '') || timeframe AS series_name,
    coalesce(timeframe IN codes, false) AS "exists"
FROM targets JOIN timeframes USING (timeframe) LEFT JOIN stored USING (symbol)
"""

SYMBOLS_IN_GROUP = f"""
SELECT symbol, {positive_or_null("bid")} AS bid, {positive_or_null("ask")} AS ask, point, digits, trade_contract_size, volume_min,
    volume_max, volume_step, trade_tick_size, trade_tick_value, currency_profit
FROM {QUOTES} FULL JOIN {METADATA} USING (symbol) WHERE {IN_GROUP}
"""

RELATIVE_BAR_SPREAD = f"""
SELECT b.symbol, timeframe, b.time, spread, {positive_or_null("s.point")} AS point,
    spread * {positive_or_null("s.point")} / {positive_or_null("close")} AS relative_spread
FROM {BARS} b
ASOF LEFT JOIN {latest_per_key("symbol, time", "symbols")} s ON b.symbol = s.symbol AND b.time >= s.time
"""

TICKS_FROM_DATE = f"""
SELECT {TICK_COLUMNS} FROM {TICKS} WHERE time >= '2025-03-06' AND flags & 6 <> 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time_msc) <= 500
"""

RECENT_TICKS = f"""
SELECT {TICK_COLUMNS} FROM {TICKS} JOIN (SELECT symbol, time AS latest FROM {QUOTES}) USING (symbol)
WHERE time BETWEEN latest - INTERVAL 1 DAY AND latest
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time_msc DESC) <= 10000
"""

NEWEST_TICKS_OVERALL = """
SELECT ingest_seq, (row_number() OVER (ORDER BY time, ingest_seq))::INT AS row_position,
    symbol, time, bid, ask
FROM (SELECT * FROM ticks ORDER BY time DESC, ingest_seq DESC LIMIT 1000)
"""

LATEST_SPREAD_RATIO = f"""
SELECT *, (ask - bid) / ((ask + bid) / 2) AS spread_ratio, bid IS NOT NULL AND ask IS NOT NULL AS quote_ok
FROM (SELECT symbol, time_msc, {positive_or_null("bid")} AS bid, {positive_or_null("ask")} AS ask FROM {QUOTES})
"""

TICK_FEED_HEALTH = f"""
SELECT symbol, count(*) AS row_count, count(*) - count({positive_or_null("bid")} + {positive_or_null("ask")}) AS unusable_quotes,
    count(*) FILTER ({positive_or_null("bid")} > {positive_or_null("ask")}) AS crossed_quotes,
    max({seconds("received_at")} - {seconds("time")}) AS max_delay_seconds, max(time) AS last_time,
    {seconds("(SELECT max(time) FROM ticks)")} - {seconds("last_time")} AS silent_seconds
FROM ticks GROUP BY symbol
"""

TICK_GAP_REPORT = """
SELECT symbol, earlier + INTERVAL 1 MINUTE AS gap_start, time - INTERVAL 1 MINUTE AS gap_end,
    ceil(floor(epoch(time - earlier)) / 60)::BIGINT - 1 AS missing_intervals
FROM (SELECT symbol, time, lag(time) OVER (PARTITION BY symbol ORDER BY time) AS earlier FROM ticks)
WHERE missing_intervals >= 5
"""

GAP_TICK_EVIDENCE = f"""
SELECT g.symbol, timeframe, gap_start, resumed_at, missing_intervals, count(DISTINCT time_msc) AS tick_count
FROM {BAR_GAPS} g LEFT JOIN ticks t
    ON t.symbol = g.symbol AND epoch_ms(time_msc) >= gap_start AND epoch_ms(time_msc) < resumed_at
GROUP BY ALL
"""

REBUILD_MISSING_BARS = f"""
WITH rebuilt AS (
    SELECT symbol, 1::BIGINT AS timeframe, date_trunc('minute', epoch_ms(time_msc)) AS time,
        first(bid ORDER BY time_msc) AS open, max(bid) AS high, min(bid) AS low,
        last(bid ORDER BY time_msc) AS close, count(*) AS tick_volume
    FROM {TICKS} WHERE {positive_or_null("bid")} > 0 GROUP BY 1, 2, 3
)
SELECT rebuilt.* FROM rebuilt JOIN {BAR_GAPS} USING (symbol, timeframe) WHERE time BETWEEN gap_start AND gap_end
"""

SERIES_OVERVIEW = f"""
SELECT symbol, timeframe, series_name, bar_count, time AS closed_time, close,
    coalesce(gaps, granularity_seconds * 0) AS gap_count,
    coalesce(missing, granularity_seconds * 0) AS missing_intervals, time_msc AS quote_time_msc, spread_ratio
FROM ({SERIES_CATALOG})
LEFT JOIN (FROM {BARS} QUALIFY {_ROW_NUMBER_DESC} = 2) USING (symbol, timeframe)
LEFT JOIN (
    SELECT symbol, timeframe, count(*) AS gaps, sum(missing_intervals)::BIGINT AS missing FROM {BAR_GAPS} GROUP BY ALL
) USING (symbol, timeframe)
LEFT JOIN ({LATEST_SPREAD_RATIO}) USING (symbol)
"""
