"""DuckDB reference queries for the ledger reports."""

from tradelake.plans.common_sql import (
    ACCOUNT_RUNS,
    CURRENT_RUNS,
    DEAL_COLUMNS,
    DEALS,
    IN_GROUP,
    IS_CLOSING_DEAL,
    IS_LISTED,
    ORDER,
    ORDERS,
    POSITIONS,
    REQUESTS,
    TICKS,
    to_cents,
    from_epoch_seconds,
    seconds,
    positive_or_null,
)
from tradelake.plans.trading_sql import EXECUTION_RECEIPTS

POSITIONS_RECONSTRUCTED = f"""
SELECT position_id, symbol,
    min(time) FILTER (entry = 0) AS open_time,
    max(time) FILTER (entry IN (1, 2, 3)) AS close_time,
    min(type) FILTER (entry = 0) AS direction,
    sum(if(entry = 0, volume, 0)) AS volume_open,
    sum(if(entry IN (1, 2, 3), volume, 0)) AS volume_close,
    sum(if(entry = 2, volume, 0)) AS volume_reversal,
    sum(if(entry = 0, price * volume, 0)) / if(volume_open > 0, nullif(volume_open, 'NaN'), NULL) AS open_price,
    sum(if(entry IN (1, 2, 3), price * volume, 0)) / if(volume_close > 0, nullif(volume_close, 'NaN'), NULL)
        AS close_price,
    sum(profit) AS total_profit,
    count(*) FILTER (entry = 2) AS reversal_count,
    count(*) AS deals_count
FROM {DEALS}
WHERE type IN (0, 1) AND position_id <> 0
GROUP BY position_id, symbol
HAVING bool_or(entry IN (1, 2, 3))
"""

CASH_EVENTS = f"""
SELECT {seconds("time")} AS time, ticket, login, symbol, type, profit, comment
FROM {DEALS} WHERE type NOT IN (0, 1)
"""

TRADE_DEALS = f"""
SELECT {seconds("time")} AS time, commission, entry, fee, login, magic, order_ticket, position_id, price,
    profit, swap, symbol, ticket, type, volume
FROM {DEALS} WHERE type IN (0, 1)
"""

SYMBOL_PNL = f"""
SELECT {seconds("time")} AS time, ticket, symbol, profit, volume, price FROM {DEALS} WHERE {IS_CLOSING_DEAL}
"""

REALIZED_PNL_RANKING = f"""
SELECT symbol, sum(profit) AS cumulative_pnl, count(*) AS deal_count,
    row_number() OVER (ORDER BY round(sum(profit), 2) DESC NULLS LAST, symbol) AS pnl_rank
FROM {DEALS} WHERE {IS_CLOSING_DEAL} GROUP BY symbol
"""

TRADE_STATS = f"""
SELECT symbol, count(*) AS total_deals,
    count(*) FILTER (profit > 0 AND NOT isnan(profit)) AS winning_deals,
    count(*) FILTER (profit <= 0) AS losing_deals,
    sum(profit) AS total_profit, avg(profit) AS avg_profit,
    max(profit) AS max_profit, min(profit) AS min_profit,
    100 * winning_deals / total_deals AS win_rate_pct
FROM {DEALS} WHERE {IS_CLOSING_DEAL} GROUP BY symbol
"""

_COSTS = f"{to_cents('commission')} + {to_cents('swap')} + {to_cents('fee')}"

DAILY_ACCOUNT_PNL = f"""
WITH daily AS (
    SELECT login, time::DATE AS deal_date,
        sum(if(type IN (0, 1) AND entry IN (1, 2, 3), {to_cents("profit")}, 0))::BIGINT AS realized_cents,
        sum({_COSTS})::BIGINT AS cost_cents,
        sum(if(type NOT IN (0, 1), {to_cents("profit")}, 0))::BIGINT AS cash_cents
    FROM {DEALS} WHERE time IS NOT NULL AND type IS NOT NULL GROUP BY ALL
)
SELECT *,
    (sum(realized_cents + cost_cents) OVER (PARTITION BY login ORDER BY deal_date))::BIGINT AS running_cents
FROM daily
"""

RECENT_DEALS = f"SELECT {DEAL_COLUMNS} FROM {DEALS} WHERE time BETWEEN '2025-03-12 12:00' AND '2025-03-14 12:00'"

TRADE_HISTORY_WITH_ACCOUNT_EVENTS = f"""
SELECT {DEAL_COLUMNS}, coalesce(type NOT IN (0, 1), true) AS is_account_event
FROM {DEALS} WHERE is_account_event OR ({IN_GROUP} AND {IS_LISTED})
"""

_OPEN_POSITIONS_JOIN = f"""
JOIN (SELECT DISTINCT login, position_id, run_id FROM {POSITIONS}) USING (login, position_id)
WHERE position_id > 0
"""

DEALS_OF_OPEN_POSITIONS = (
    f"SELECT {DEAL_COLUMNS}, run_id FROM {DEALS} {_OPEN_POSITIONS_JOIN}"
)

ORDERS_OF_OPEN_POSITIONS = (
    f"SELECT {ORDER}, run_id FROM {ORDERS} {_OPEN_POSITIONS_JOIN}"
)

ORDER_FILL_RECONCILIATION = f"""
WITH fills AS (
    SELECT order_ticket, sum(volume) AS lots, count(*) AS deals
    FROM {DEALS} WHERE type IN (0, 1) AND order_ticket > 0 GROUP BY order_ticket
)
SELECT coalesce(ticket, fills.order_ticket) AS order_ticket,
    volume_initial - volume_current AS expected_volume,
    coalesce(lots, 0) AS filled_volume, coalesce(deals, 0) AS fill_count,
    CASE WHEN ticket IS NULL THEN 'no_order'
        WHEN (isfinite(expected_volume) AND isfinite(filled_volume)) IS NOT TRUE THEN 'unknown'
        WHEN abs(expected_volume - filled_volume) <= 1e-6 THEN 'matched'
        WHEN filled_volume < expected_volume THEN 'underfilled'
        ELSE 'overfilled' END AS status
FROM {ORDERS} FULL JOIN fills ON ticket = fills.order_ticket
"""

DEAL_SLIPPAGE = f"""
SELECT ticket, d.symbol, d.time_msc - t.time_msc AS quote_age_ms,
    if(type = 0, {positive_or_null("ask")}, {positive_or_null("bid")}) AS quote_price,
    if(type = 0, price - quote_price, quote_price - price) AS slippage
FROM {DEALS} d ASOF LEFT JOIN {TICKS} t ON d.symbol = t.symbol AND d.time_msc >= t.time_msc
WHERE type IN (0, 1)
"""

BALANCE_RECONCILIATION = f"""
WITH periods AS (
    SELECT run_id, login, observed_at, lag(observed_at) OVER walk AS since,
        {to_cents("account.balance")} - lag({to_cents("account.balance")}) OVER walk AS change_cents
    FROM {ACCOUNT_RUNS} WHERE isfinite(account.balance)
    WINDOW walk AS (PARTITION BY login ORDER BY observed_at, run_id)
)
SELECT run_id, p.login, count(ticket) AS deal_count, change_cents,
    sum({to_cents("profit")} + {_COSTS})::BIGINT AS booked_cents,
    change_cents - booked_cents AS unexplained_cents
FROM periods p LEFT JOIN {DEALS} d
    ON d.login = p.login AND time > {from_epoch_seconds("since")} AND time <= {from_epoch_seconds("observed_at")}
WHERE since IS NOT NULL
GROUP BY run_id, p.login, change_cents
"""

_NET_VOLUME_COLUMNS = (
    "login, position_id, round(sum(if(type = 0, volume, -volume)), 6) AS lots"
)
_HAS_POSITION_VOLUME = "type IN (0, 1) AND position_id > 0 AND isfinite(volume)"

OPEN_VOLUME_RECONCILIATION = f"""
WITH dealt AS (
    SELECT {_NET_VOLUME_COLUMNS} FROM {DEALS} JOIN {CURRENT_RUNS} USING (login)
    WHERE {_HAS_POSITION_VOLUME} AND time <= {from_epoch_seconds("observed_at")} GROUP BY ALL
), held AS (SELECT {_NET_VOLUME_COLUMNS} FROM {POSITIONS} WHERE {_HAS_POSITION_VOLUME} GROUP BY ALL)
SELECT login, position_id, coalesce(dealt.lots, 0) + 0 AS deal_volume,
    coalesce(held.lots, 0) + 0 AS snapshot_volume, deal_volume = snapshot_volume AS agrees
FROM dealt FULL JOIN held USING (login, position_id)
WHERE deal_volume <> 0 OR snapshot_volume <> 0
"""

AUDIT_EXECUTIONS = f"""
SELECT request_id, request.login, deal_ticket, receipt.order_ticket, filled_volume, filled_price,
    {positive_or_null("deal.volume")} AS deal_volume, {positive_or_null("deal.price")} AS deal_price,
    CASE WHEN deal_ticket IS NULL THEN 'no_ticket' WHEN deal.ticket IS NULL THEN 'deal_missing'
        WHEN deal.login <> request.login OR deal.symbol IS DISTINCT FROM request.symbol THEN 'other_trade'
        WHEN abs(filled_volume - deal_volume) > 1e-8 THEN 'volume_differs'
        WHEN abs(filled_price - deal_price) > 1e-8 THEN 'price_differs'
        WHEN filled_volume + deal_volume + filled_price + deal_price IS NULL THEN 'unverified'
        ELSE 'confirmed' END AS finding,
    coalesce(receipt.order_ticket IN (SELECT ticket FROM history_orders), false) AS order_stored
FROM ({EXECUTION_RECEIPTS}) receipt JOIN {REQUESTS} request USING (request_id)
LEFT JOIN {DEALS} deal ON deal.ticket = deal_ticket
WHERE status IN ('filled', 'partial_fill')
"""

_RECORD_COLUMNS = "ingest_seq, ticket, symbol"

LOOKUP_TRADING_RECORDS = f"""
WITH records AS (
    SELECT 'history_orders' AS dataset, {_RECORD_COLUMNS}, position_id FROM {ORDERS}
    UNION ALL SELECT 'history_deals', {_RECORD_COLUMNS}, position_id FROM {DEALS}
    UNION ALL SELECT 'position_snapshots', {_RECORD_COLUMNS}, position_id FROM {POSITIONS}
    UNION ALL SELECT 'order_snapshots', {_RECORD_COLUMNS}, NULL FROM order_snapshots JOIN {CURRENT_RUNS} USING (run_id)
), terms AS (
    SELECT 'symbol' AS kind, symbol AS term FROM order_requests
    UNION SELECT 'group', unnest(['*KEL*', '#*', '*_M1', '*.r', '*%'])
    UNION SELECT 'ticket', ticket::VARCHAR FROM order_snapshots WHERE ticket > 0
    UNION SELECT 'position', position_id::VARCHAR FROM order_requests WHERE position_id > 0
), matches AS (
    SELECT 'symbol' AS kind, symbol AS term, * FROM records
    UNION ALL SELECT 'ticket', ticket::VARCHAR, * FROM records
    UNION ALL SELECT 'position', position_id::VARCHAR, * FROM records
    UNION ALL SELECT * FROM (FROM terms WHERE kind = 'group') JOIN records ON symbol GLOB term
)
SELECT kind, term, coalesce(dataset, 'none') AS dataset, coalesce(ingest_seq, 0) AS ingest_seq, ticket, symbol
FROM terms LEFT JOIN matches USING (kind, term)
"""
