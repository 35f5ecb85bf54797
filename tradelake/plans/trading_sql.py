"""The margin, sizing and order reports in DuckDB SQL."""

from tradelake.plans.common_sql import (
    CURRENT_RUNS,
    IN_GROUP,
    METADATA,
    POSITIONS,
    QUOTES,
    REQUESTS,
    positive_or_null,
)

_MARKET_STATE = f"""(
    SELECT * EXCLUDE (time, ingest_seq),
        if(ask IS NULL, NULL, {positive_or_null("margin_buy")}) AS buy_lot,
        if(bid IS NULL, NULL, {positive_or_null("margin_sell")}) AS sell_lot,
        coalesce(nullif(volume_step, 0), volume_min) AS step,
        coalesce({positive_or_null("volume_max")}, 'inf') AS cap
    FROM (SELECT symbol, {positive_or_null("bid")} AS bid, {positive_or_null("ask")} AS ask FROM {QUOTES})
    FULL JOIN {METADATA} USING (symbol)
)"""

_ACCOUNTS = f"""(
    SELECT login, account.currency, account.margin, {positive_or_null("account.equity")} AS equity,
        if(account.margin_free > 0 AND NOT isnan(account.margin_free), account.margin_free, 0) AS margin_free
    FROM {CURRENT_RUNS}
)"""

_POSITION_MARGINS = f"""(
    SELECT login, symbol, bool_or(cost IS NULL) AS fails, if(fails, NULL, sum(cost)) AS held
    FROM (
        SELECT login, symbol, volume * if(type = 0, buy_lot, sell_lot) AS cost
        FROM {POSITIONS} LEFT JOIN {_MARKET_STATE} USING (symbol) WHERE type IN (0, 1) AND {positive_or_null("volume")} > 0
    ) GROUP BY login, symbol
)"""

_ORDERS = f"""(
    SELECT *,
        CASE WHEN lower(side) IN ('buy', 'long') THEN 1 WHEN lower(side) IN ('sell', 'short') THEN -1 END AS way,
        coalesce(side IS NOT NULL AND volume > 0 AND NOT isnan(volume), false) AS is_order,
        {positive_or_null("volume")} * CASE way WHEN 1 THEN buy_lot WHEN -1 THEN sell_lot END AS cost
    FROM {REQUESTS} LEFT JOIN {_MARKET_STATE} USING (symbol)
)"""

_ACCOUNT_SYMBOL_PAIRS = f"""(
    SELECT * FROM (SELECT DISTINCT login, symbol FROM order_requests)
    JOIN {_ACCOUNTS} USING (login) LEFT JOIN {_MARKET_STATE} USING (symbol)
)"""


def _round_price_sql(price: str, digits: str) -> str:
    return f"printf('%.' || {digits} || 'f', {price})::DOUBLE"


def _candidate_volumes_sql(upper_bound: str) -> str:
    """Build SQL listing the symbol's valid volumes up to just past ``upper_bound``, for a brute-force search."""
    steps = f"range(greatest(floor((least({upper_bound}, cap) - volume_min) / step)::BIGINT + 3, 0))"
    return (
        f"[v FOR v IN [round(volume_min + n * step, 10) FOR n IN {steps}] IF v <= cap]"
    )


POSITIONS_MARGIN_BY_SYMBOL = f"""
WITH requested AS (SELECT login, symbol FROM {POSITIONS} UNION SELECT login, symbol FROM {_ACCOUNT_SYMBOL_PAIRS})
SELECT login, symbol, coalesce(held, 0) AS margin
FROM requested LEFT JOIN {_POSITION_MARGINS} USING (login, symbol) WHERE symbol <> '' AND fails IS NOT TRUE
"""

ACCOUNT_POSITIONS_MARGIN = f"""
SELECT login, coalesce(sum(held), 0) AS safe_margin, if(bool_or(fails), NULL, safe_margin) AS strict_margin,
    count(*) FILTER (fails) AS failed_symbols
FROM {_ACCOUNTS} LEFT JOIN (SELECT * FROM {_POSITION_MARGINS} WHERE symbol <> '') USING (login) GROUP BY login
"""

ACCOUNT_MARGIN_RATIO = f"""
WITH costed AS (
    SELECT request_id, login, margin, is_order,
        CASE WHEN NOT is_order THEN 0
            WHEN way = 1 AND ask IS NOT NULL THEN volume * margin_buy
            WHEN way = -1 AND bid IS NOT NULL THEN volume * margin_sell END AS added,
        (coalesce(margin, 0) + added) / equity AS ratio
    FROM {_ORDERS} LEFT JOIN {_ACCOUNTS} USING (login)
)
SELECT request_id, login, if(isfinite(ratio), ratio, NULL) AS lenient_ratio,
    if(margin >= 0 AND (NOT is_order OR added > 0), lenient_ratio, NULL) AS strict_ratio
FROM costed
"""

ORDER_FUNDS_CHECK = f"""
SELECT request_id, login, symbol, if(is_order, cost, 0) AS order_margin,
    if(isfinite(account.margin_free), account.margin_free - cost, NULL) AS margin_free_after,
    CASE WHEN NOT is_order THEN 'no_order' WHEN cost IS NULL THEN 'no_price'
        WHEN margin_free_after IS NULL THEN 'no_account'
        WHEN margin_free_after < 0 THEN 'no_money' ELSE 'ok' END AS verdict
FROM {_ORDERS} LEFT JOIN {CURRENT_RUNS} USING (login)
"""

SYMBOL_MARGIN_RATIO = f"""
SELECT request_id, login, symbol, if(fails IS NULL, 0, held) AS held_margin,
    if(is_order, cost, 0) AS order_margin, (held_margin + order_margin) / equity AS margin_ratio
FROM {_ORDERS} JOIN {_ACCOUNTS} USING (login) LEFT JOIN {_POSITION_MARGINS} USING (login, symbol)
"""

GROUP_MARGIN_RATIO = f"""
WITH totals AS (SELECT login, sum(held) AS total FROM {_POSITION_MARGINS} WHERE {IN_GROUP} GROUP BY login)
SELECT request_id, login, coalesce(total, 0) AS group_margin,
    (group_margin + if({IN_GROUP} AND cost > 0, cost, 0)) / equity AS add_ratio,
    if({IN_GROUP} AND cost > 0, group_margin - coalesce(held, 0) + cost, group_margin) / equity
        AS replace_ratio
FROM {_ORDERS} JOIN {_ACCOUNTS} USING (login)
LEFT JOIN totals USING (login) LEFT JOIN {_POSITION_MARGINS} USING (login, symbol)
"""

NORMALIZE_ORDER_VOLUMES = f"""
SELECT request_id, symbol, volume,
    CASE WHEN isfinite(volume) AND {positive_or_null("volume_step")} > 0 AND least(volume, cap) >= {positive_or_null("volume_min")}
        THEN round(least(volume_min + floor((least(volume, cap) - volume_min) / step + 1e-12) * step, cap), 10)
        ELSE 0 END AS normalized_volume
FROM {_ORDERS}
"""


def _minimum_volume_sql(side: str) -> str:
    return f"""CASE WHEN {side}_margin IS NULL OR volume_min > cap THEN NULL
        WHEN {side}_margin <= available_margin THEN volume_min ELSE 0 END AS {side}_volume"""


MINIMUM_MARGINS = f"""
SELECT login, symbol, currency AS account_currency, volume_min,
    {positive_or_null("volume_min")} * buy_lot AS buy_margin, {positive_or_null("volume_min")} * sell_lot AS sell_margin,
    margin_free * 0.8 AS available_margin, {_minimum_volume_sql("buy")}, {_minimum_volume_sql("sell")}
FROM {_ACCOUNT_SYMBOL_PAIRS}
"""


def _affordable_volume_sql(side: str, price: str) -> str:
    margin_per_lot = f"margin_{side}"
    affordable_volumes = f"[v FOR v IN {_candidate_volumes_sql(f'trade_margin / {margin_per_lot}')} IF v * {margin_per_lot} <= trade_margin]"
    return f"""CASE WHEN trade_margin = 0 THEN 0
        WHEN {positive_or_null("volume_min")} + {positive_or_null("step")} + {price} + {margin_per_lot} IS NULL THEN NULL
        WHEN {positive_or_null(margin_per_lot)} IS NULL THEN 0
        ELSE coalesce(list_max({affordable_volumes}), 0) END AS {side}_volume"""


MARGIN_AND_VOLUME = f"""
SELECT login, symbol, margin_free, available_margin, trade_margin,
    {_affordable_volume_sql("buy", "ask")}, {_affordable_volume_sql("sell", "bid")}
FROM (SELECT *, margin_free * 0.8 AS available_margin, available_margin * 0.5 AS trade_margin FROM {_ACCOUNT_SYMBOL_PAIRS})
"""

TIERED_VOLUME_BY_MARGIN = f"""
WITH priced AS MATERIALIZED (
    SELECT *, [t FOR t IN margin_tiers IF {positive_or_null("t.volume_from")} + {positive_or_null("t.surcharge")} > 0] AS tiers
    FROM {_ACCOUNT_SYMBOL_PAIRS} WHERE {positive_or_null("margin_free")} + {positive_or_null("volume_min")} + {positive_or_null("step")} + buy_lot > 0
), tried AS (
    SELECT *, margin_buy * (
        lots + coalesce(list_sum([t.surcharge * greatest(lots - t.volume_from, 0) FOR t IN tiers]), 0)
    ) AS need
    FROM (SELECT *, unnest([0.0] || {_candidate_volumes_sql("margin_free / margin_buy")}) AS lots FROM priced)
)
SELECT login, symbol, max(lots) AS volume, max(need) AS margin
FROM tried WHERE need <= margin_free + 1e-6 GROUP BY login, symbol
"""

ORDER_LIMITS = f"""
WITH checked AS (
    SELECT *, coalesce(sl_ratio, 0) AS sl, coalesce(tp_ratio, 0) AS tp,
        coalesce(nullif(digits, 0), 8) AS decimals,
        CASE WHEN NOT (sl >= 0 AND sl < 1 AND tp >= 0 AND tp < 1) THEN 'bad_ratio'
            WHEN way IS NULL THEN 'bad_side'
            WHEN if(way = 1, ask, bid) IS NULL THEN 'no_quote' END AS problem,
        if(problem IS NULL, if(way = 1, ask, bid), NULL) AS entry_price
    FROM {_ORDERS}
), priced AS (
    SELECT *, if(sl > 0, {_round_price_sql("entry_price * (1 - way * sl)", "decimals")}, NULL) AS stop_loss,
        if(tp > 0, {_round_price_sql("entry_price * (1 + way * tp)", "decimals")}, NULL) AS take_profit,
        if(trade_stops_level > 0 AND point > 0 AND NOT isnan(point), trade_stops_level * point, NULL) AS distance
    FROM checked
)
SELECT request_id,
    CASE WHEN problem IS NOT NULL THEN problem
        WHEN way * (entry_price - stop_loss) < distance OR way * (take_profit - entry_price) < distance
        THEN 'violation' ELSE 'ok' END AS status,
    entry_price, stop_loss, take_profit
FROM priced
"""

TRAILING_STOP_UPDATES = f"""
SELECT * FROM (
    SELECT ingest_seq, login, ticket, symbol, type, {positive_or_null("sl")} AS current_sl,
        {_round_price_sql("CASE type WHEN 0 THEN bid * 0.99 WHEN 1 THEN ask * 1.01 END", "digits")} AS new_sl
    FROM {POSITIONS} JOIN {_MARKET_STATE} USING (symbol) WHERE ticket > 0 AND digits >= 0
) WHERE new_sl IS NOT NULL AND (current_sl IS NULL OR if(type = 0, new_sl > current_sl, new_sl < current_sl))
"""

_WHEN_IOC = "WHEN filling_mode & 2 <> 0 OR trade_exemode IN (4, 5) THEN 'IOC'"
_WHEN_FOK = "WHEN filling_mode & 1 <> 0 OR trade_exemode IN (4, 5) THEN 'FOK'"
_WHEN_RETURN = "WHEN trade_exemode <> 3 THEN 'RETURN'"

CLOSE_POSITIONS_PREVIEW = f"""
SELECT ingest_seq, login, if(lots + price > 0, 'dry_run', 'failed') AS status, symbol,
    if(type = 0, 'SELL', 'BUY') AS order_side, coalesce(lots, 0) AS requested_volume, price AS request_price,
    if(ticket > 0, ticket, NULL) AS position_id, CASE {_WHEN_IOC} {_WHEN_FOK} {_WHEN_RETURN} ELSE 'IOC' END AS order_filling
FROM (
    SELECT *, {positive_or_null("volume")} AS lots, if(type = 0, bid, ask) AS price
    FROM {POSITIONS} LEFT JOIN {_MARKET_STATE} USING (symbol) WHERE {IN_GROUP}
)
"""

MARKET_ORDER_PREVIEW = f"""
SELECT request_id, login, if(reason IS NULL, 'dry_run', 'failed') AS status, reason, symbol,
    CASE way WHEN 1 THEN 'BUY' WHEN -1 THEN 'SELL' END AS order_side, normalized_volume AS requested_volume,
    entry_price AS request_price, stop_loss, take_profit, if(position_id > 0, position_id, NULL) AS position_id,
    magic, CASE {_WHEN_IOC} {_WHEN_FOK} {_WHEN_RETURN} ELSE 'IOC' END AS order_filling
FROM (
    SELECT *, CASE WHEN status <> 'ok' THEN status WHEN normalized_volume = 0 THEN 'no_volume' END AS reason
    FROM ({ORDER_LIMITS}) JOIN ({NORMALIZE_ORDER_VOLUMES}) USING (request_id)
) JOIN {_ORDERS} USING (request_id, symbol)
"""


def _sltp_changes_sql(positions: str, new_stop_loss: str) -> str:
    return f"""
    SELECT *, 'dry_run' AS status,
        json_merge_patch('{{}}', json_object('symbol', symbol, 'position', ticket, 'sl', sl, 'tp', tp))::VARCHAR
            AS request
    FROM (
        SELECT ingest_seq, login, ticket, symbol, if(type = 0, 'BUY', 'SELL') AS order_side,
            {positive_or_null(f"coalesce({new_stop_loss}, sl)")} AS sl, {positive_or_null("tp")} AS tp
        FROM {positions}
    )"""


SLTP_CHANGE_PREVIEW = _sltp_changes_sql(
    f"{POSITIONS} WHERE magic = 4100",
    "if(isfinite(profit) AND profit > 0, price_open, NULL)",
)

TRAILING_STOP_PREVIEW = _sltp_changes_sql(
    f"{POSITIONS} JOIN (SELECT ingest_seq, new_sl FROM ({TRAILING_STOP_UPDATES})) USING (ingest_seq)",
    "new_sl",
)

FILLING_MODES = f"""
SELECT symbol, CASE {_WHEN_IOC} {_WHEN_FOK} {_WHEN_RETURN} ELSE 'IOC' END AS standard_mode,
    CASE {_WHEN_FOK} {_WHEN_RETURN} {_WHEN_IOC} ELSE 'FOK' END AS fok_first_mode
FROM {METADATA}
"""


def _reply_integer_sql(field: str) -> str:
    text = f"(reply ->> '{field}')"
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS BIGINT), NULL)"


def _reply_number_sql(field: str) -> str:
    is_number = f"json_type(reply, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return positive_or_null(
        f"if({is_number}, try_cast(reply ->> '{field}' AS DOUBLE), NULL)"
    )


def _positive_or_null_sql(expr: str) -> str:
    return f"if({expr} > 0, {expr}, NULL)"


EXECUTION_RECEIPTS = f"""
WITH replies AS (
    SELECT *, if(json_valid(response) AND (NOT dry_run OR error IS NOT NULL), response, NULL) AS parsed,
        if(json_type(parsed) = 'OBJECT', parsed, NULL) AS reply, {_reply_integer_sql("retcode")} AS retcode
    FROM {REQUESTS}
)
SELECT request_id,
    CASE WHEN error IS NOT NULL THEN 'failed' WHEN dry_run THEN 'dry_run' WHEN reply IS NULL THEN 'failed'
        WHEN retcode IS NULL THEN 'malformed' WHEN retcode = 10010 THEN 'partial_fill'
        WHEN retcode = 10008 THEN 'placed' WHEN retcode = 10009 THEN 'filled' ELSE 'rejected' END AS status,
    retcode, coalesce({positive_or_null("volume")}, 0) AS requested_volume, {_reply_number_sql("volume")} AS filled_volume,
    {positive_or_null("price")} AS request_price, {_reply_number_sql("price")} AS filled_price,
    {_positive_or_null_sql(_reply_integer_sql("order"))} AS order_ticket,
    {_positive_or_null_sql(_reply_integer_sql("deal"))} AS deal_ticket,
    coalesce({_positive_or_null_sql(_reply_integer_sql("position"))}, {_positive_or_null_sql("position_id")}) AS position_id,
    coalesce({_reply_integer_sql("magic")}, magic) AS magic,
    coalesce(error, if(json_type(reply, '$.comment') = 'VARCHAR', reply ->> 'comment', NULL)) AS comment
FROM replies
"""
