"""Tests for margin, order sizing, stop-loss/take-profit prices, order previews and execution receipts."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    make_dataset_df,
    frame,
    collect_sorted_tuples,
    values,
)
from tradelake import MissingDataError
from tradelake.datasets import ORDER_REQUESTS, POSITION_SNAPSHOTS, SYMBOLS, TICKS
from tradelake.operators import margin, orders, sizing
from tradelake.operators.quotes import market_state
from tradelake.operators.receipts import execution_receipts
from tradelake.operators.rejections import RejectionModel, with_rejection_label

INSTRUMENT = {
    **{
        "time": at(),
        "time_msc": 0,
        "bid": 99.0,
        "ask": 100.0,
        "digits": 2,
        "point": 0.01,
    },
    **{
        "volume_min": 0.1,
        "volume_max": 0.0,
        "volume_step": 0.1,
        "margin_buy": 100.0,
        "margin_sell": 200.0,
    },
}


def make_market_state(spark, **overrides_by_symbol: dict):
    rows = [
        {**INSTRUMENT, "symbol": symbol, **overrides}
        for symbol, overrides in overrides_by_symbol.items()
    ]
    return market_state(
        make_dataset_df(spark, TICKS, rows), make_dataset_df(spark, SYMBOLS, rows)
    )


def account(spark, **fields: float | None):
    schema = "login bigint, currency string, equity double, margin double, margin_free double"
    return frame(
        spark, schema, [{"login": 1, "equity": 1_000.0, "margin": 50.0, **fields}]
    )


def positions(spark, *specs: tuple, **shared):
    rows = [
        {"ticket": n, "symbol": s, "type": side, "volume": v, **shared}
        for n, (s, side, v) in enumerate(specs, 1)
    ]
    return make_dataset_df(spark, POSITION_SNAPSHOTS, rows).withColumn(
        "login", lit(1).cast("bigint")
    )


def make_order_requests(spark, *rows: dict):
    defaults = {
        "login": 1,
        "symbol": "A",
        "side": "buy",
        "volume": 0.25,
        "dry_run": False,
        "time": at(),
    }
    return make_dataset_df(
        spark,
        ORDER_REQUESTS,
        [{"request_id": n, **defaults, **row} for n, row in enumerate(rows)],
    )


def make_login_symbol_pairs(spark, *symbols: str):
    return frame(
        spark, "login bigint, symbol string", [(1, symbol) for symbol in symbols]
    )


def collect_by_request_id(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted_tuples(df, "request_id", *columns)]


def test_margin_sums_both_sides_and_skips_unpriced_symbols(spark):
    positions_df = positions(
        spark,
        ("A", 0, 0.1),
        ("A", 0, 0.2),
        ("A", 1, 0.1),
        ("A", 0, NAN),
        ("B", 0, 1),
        ("B", 1, 1),
    )
    market_df = make_market_state(spark, A={}, B={"bid": 0.0})
    watchlist_df = make_login_symbol_pairs(spark, "UNQUOTED")
    priced_df, skipped_df = margin.margin_by_symbol(
        positions_df, watchlist_df, market_df
    )
    assert_same_rows(priced_df.collect(), [(1, "A", 50.0), (1, "UNQUOTED", 0.0)])
    assert collect_sorted_tuples(skipped_df) == [(1, "B")]
    assert_same_rows(
        margin.account_margin(account(spark), positions_df, market_df).collect(),
        [(1, 50.0, None, 1)],
    )
    with pytest.raises(MissingDataError, match="1/B"):
        margin.margin_by_symbol(positions_df, watchlist_df, market_df, strict=True)


def test_account_margin_ratio(spark):
    requests_df = make_order_requests(
        spark,
        {},
        {"side": None},
        {"volume": NAN},
        {"side": " buy"},
        {"symbol": "FREE"},
        {"login": 2},
    )
    market_df = make_market_state(spark, A={}, FREE={"margin_buy": 0.0})
    ratios = collect_by_request_id(
        margin.account_margin_ratio(requests_df, account(spark), market_df),
        "lenient_ratio",
        "strict_ratio",
    )
    assert ratios == [
        (0.075, 0.075),
        (0.05, 0.05),
        (0.05, 0.05),
        (None, None),
        (0.05, None),
        (None, None),
    ]
    null_margin_df = margin.account_margin_ratio(
        requests_df, account(spark, margin=None), market_df
    )
    assert collect_by_request_id(null_margin_df, "lenient_ratio", "strict_ratio")[
        0
    ] == (0.025, None)


def test_check_funds_reports_failure_reason(spark):
    requests_df = make_order_requests(
        spark,
        {},
        {"side": "sell"},
        {"volume": 0.0},
        {"symbol": "UNQUOTED"},
        {"login": 2},
    )
    checked_df = margin.check_funds(
        requests_df, account(spark, margin_free=25.0), make_market_state(spark, A={})
    )
    expected = [
        ("ok", 0.0),
        ("no_money", -25.0),
        ("no_order", None),
        ("no_price", None),
        ("no_account", None),
    ]
    assert collect_by_request_id(checked_df, "verdict", "margin_free_after") == expected


def test_group_margin_ratio_adds_to_or_replaces_symbol_margin(spark):
    positions_df = positions(
        spark, ("A1", 0, 0.25), ("A2", 0, 0.35), ("A3", 0, 1.0), ("B", 0, 9.0)
    )
    requests_df = make_order_requests(
        spark,
        {"symbol": "A1", "volume": 0.15},
        {"symbol": "B"},
        {"symbol": "A1", "side": "flat"},
    )
    inputs = (
        account(spark),
        positions_df,
        make_market_state(spark, A1={}, A2={}, B={}),
    )
    ratios_df = margin.group_margin_ratio(requests_df, *inputs, "A*").select(
        "request_id", "add_ratio", "replace_ratio"
    )
    assert_same_rows(
        ratios_df.collect(), [(0, 0.075, 0.05), (1, 0.06, 0.06), (2, 0.06, 0.06)]
    )
    assert collect_by_request_id(
        margin.symbol_margin_ratio(requests_df, *inputs), "margin_ratio"
    ) == [(0.04,), (0.925,), (None,)]


@pytest.mark.parametrize(
    ("free", "changes", "volumes"),
    [
        (130.0, {}, (0.5, 0.2)),
        (75.0, {}, (0.3, 0.1)),
        (1e6, {"volume_max": 0.35}, (0.3, 0.3)),
        (INF, {"volume_max": 2.0}, (2.0, 2.0)),
        (INF, {}, (None, None)),
        (130.0, {"volume_min": 0.25, "volume_step": 0.0}, (0.5, 0.25)),
        (130.0, {"ask": NAN, "margin_sell": 0.0}, (None, 0.0)),
        (10.0, {}, (0.0, 0.0)),
        (-500.0, {"ask": None}, (0.0, 0.0)),
    ],
)
def test_size_orders(spark, free, changes, volumes):
    sized_df = sizing.size_orders(
        make_login_symbol_pairs(spark, "A"),
        account(spark, margin_free=free),
        make_market_state(spark, A=changes),
        0.5,
        0.2,
    )
    assert collect_sorted_tuples(sized_df, "buy_volume", "sell_volume") == [volumes]


def test_zero_unit_ratio_uses_minimum_lot(spark):
    inputs = (
        make_login_symbol_pairs(spark, "A"),
        account(spark, margin_free=15.0),
        make_market_state(spark, A={}),
    )
    assert collect_sorted_tuples(
        sizing.size_orders(*inputs, 0, 0), "buy_volume", "sell_volume"
    ) == [(0.1, 0.0)]
    assert collect_sorted_tuples(
        sizing.minimum_margins(*inputs), "buy_margin", "sell_margin"
    ) == [(10.0, 20.0)]
    for ratios in ((1.1, 0), (0.5, -0.1), (NAN, 0)):
        with pytest.raises(ValueError, match="between 0 and 1"):
            sizing.size_orders(*inputs, *ratios)


def test_tiered_sizing_matches_brute_force_search(spark):
    rng = random.Random(3)
    tiers = {
        f"S{n}": [
            (rng.randrange(1, 90) / 10, rng.choice([0.5, 1.0, 3.0, -1.0, NAN]))
            for _ in range(n % 5)
        ]
        for n in range(60)
    }

    def find_max_volume(symbol: str) -> float:
        def compute_margin(lots: float) -> float:
            return 100 * (
                lots
                + sum(
                    surcharge * max(lots - start, 0)
                    for start, surcharge in tiers[symbol]
                    if surcharge > 0
                )
            )

        return max(
            steps / 10
            for steps in range(200)
            if compute_margin(steps / 10) <= 1_000 + 1e-6
        )

    market_df = make_market_state(
        spark,
        **{
            symbol: {"margin_tiers": symbol_tiers or None}
            for symbol, symbol_tiers in tiers.items()
        },
    )
    sized_df = sizing.size_tiered_orders(
        make_login_symbol_pairs(spark, *tiers),
        account(spark, margin_free=1_000.0),
        market_df,
    )
    assert dict(collect_sorted_tuples(sized_df, "symbol", "volume")) == {
        symbol: find_max_volume(symbol) for symbol in tiers
    }


def test_order_limits(spark):
    cases = [
        (
            {"side": "Long", "sl_ratio": 0.02, "tp_ratio": 0.03},
            ("ok", 100.0, 98.0, 103.0),
        ),
        (
            {"side": "SELL", "sl_ratio": 0.02, "tp_ratio": 0.03},
            ("ok", 99.0, 100.98, 96.03),
        ),
        ({"sl_ratio": 0.0}, ("ok", 100.0, None, None)),
        ({"sl_ratio": 0.01}, ("ok", 100.0, 99.0, None)),
        ({"tp_ratio": 0.0099}, ("violation", 100.0, None, 100.99)),
        ({"symbol": "WHOLE", "sl_ratio": 0.00123}, ("ok", 100.0, 99.877, None)),
        ({"symbol": "NO_POINT", "tp_ratio": 0.0099}, ("ok", 100.0, None, 100.99)),
        ({"tp_ratio": NAN, "side": "flat"}, ("bad_ratio", None, None, None)),
        ({"side": None, "symbol": "UNQUOTED"}, ("bad_side", None, None, None)),
        ({"symbol": "UNQUOTED"}, ("no_quote", None, None, None)),
    ]
    stops_rule = {"trade_stops_level": 100}
    market_df = make_market_state(
        spark, A=stops_rule, WHOLE={"digits": 0}, NO_POINT={**stops_rule, "point": NAN}
    )
    limits_df = orders.with_order_limits(
        make_order_requests(spark, *[request for request, _ in cases]), market_df
    )
    assert collect_by_request_id(
        limits_df, "status", "entry_price", "stop_loss", "take_profit"
    ) == [expected for _, expected in cases]


@pytest.mark.parametrize(
    ("stop", "moved"),
    [
        (0.0, [(1, 98.01), (2, 101.0)]),
        (98.0, [(1, 98.01)]),
        (98.01, []),
        (101.0, []),
        (102.0, [(2, 101.0)]),
    ],
)
def test_trailing_stop_only_tightens(spark, stop, moved):
    positions_df = positions(
        spark,
        ("A", 0, 1),
        ("A", 1, 1),
        ("A", 5, 1),
        ("VAGUE", 0, 1),
        ("UNQUOTED", 0, 1),
        sl=stop,
    )
    updates_df = orders.trailing_stops(
        positions_df, make_market_state(spark, A={}, VAGUE={"digits": None}), 0.01
    )
    assert (
        collect_sorted_tuples(
            orders.preview_level_changes(updates_df, col("new_sl")), "ticket", "sl"
        )
        == moved
    )


def test_level_changes_preserve_other_level_and_omit_unset_levels(spark):
    positions_df = positions(spark, ("A", 0, 1), sl=0.0, tp=120.0)
    assert json.loads(orders.preview_level_changes(positions_df).first().request) == {
        "symbol": "A",
        "position": 1,
        "tp": 120,
    }
    assert collect_sorted_tuples(
        orders.preview_level_changes(positions_df, stop_loss=90), "sl", "tp"
    ) == [(90.0, 120.0)]


def test_market_order_preview_rounds_volume_and_sets_price_and_stop_loss(spark):
    requests_df = make_order_requests(
        spark,
        {"sl_ratio": 0.02, "magic": 7},
        {"volume": 0.05},
        {"side": "flat"},
        {"tp_ratio": 0.001},
    )
    market_df = make_market_state(spark, A={"trade_stops_level": 100})
    valid, *failed = sorted(
        orders.preview_market_orders(
            requests_df, market_df, "fok", time_mode="DAY"
        ).collect()
    )
    order = {
        "symbol": "A",
        "side": "BUY",
        "volume": 0.2,
        "price": 100,
        "sl": 98,
        "magic": 7,
    }
    assert (valid.status, json.loads(valid.request)) == (
        "dry_run",
        {**order, "filling": "FOK", "time": "DAY"},
    )
    assert [row.reason for row in failed if row.status == "failed"] == [
        "no_volume",
        "bad_side",
        "violation",
    ]
    with pytest.raises(ValueError, match="unknown time mode"):
        orders.preview_market_orders(requests_df, market_df, time_mode="SOON")


def test_failed_close_preview_does_not_affect_other_positions(spark):
    positions_df = positions(spark, ("A", 0, 0.5), ("UNQUOTED", 1, 1), ("A", 1, 1))
    market_df = make_market_state(spark, A={"filling_mode": 1})
    closes = sorted(
        orders.preview_closes(
            positions_df, market_df, tickets=[1, 2], deviation=5
        ).collect()
    )
    assert [(row.status, row.order_side) for row in closes] == [
        ("dry_run", "SELL"),
        ("failed", "BUY"),
    ]
    request = {"symbol": "A", "side": "SELL", "volume": 0.5, "price": 99, "position": 1}
    assert json.loads(closes[0].request) == {
        **request,
        "filling": "FOK",
        "deviation": 5,
    }
    assert (
        values(
            orders.preview_closes(positions_df, market_df, "A", filling_mode="return"),
            "order_filling",
        )
        == ["RETURN"] * 2
    )
    with pytest.raises(ValueError, match="by symbol, group or ticket"):
        orders.preview_closes(positions_df, market_df, magic=7)


def test_prepare_trades_matches_reference_implementation(spark):
    overrides = {
        "A": {},
        "CAPPED": {"volume_max": 0.25},
        "COSTLY": {"margin_buy": 1e9},
        "NO_BID": {"bid": NAN},
    }
    positions_df = positions(
        spark,
        ("A", 0, 0.1),
        ("CAPPED", 1, 0.1),
        ("COSTLY", 0, 1),
        ("COSTLY", 1, 1),
        ("", 0, 1),
    )
    open_sides = {"A": "long", "CAPPED": "short"}

    def compute_expected(symbol: str, side: str) -> tuple:
        instrument = {**INSTRUMENT, **overrides[symbol]}
        direction, price_key, margin_key = (
            (1, "ask", "margin_buy") if side == "long" else (-1, "bid", "margin_sell")
        )
        if math.isnan(instrument[price_key]):
            return symbol, side, open_sides.get(symbol), None, "no_quote", None, None
        allowed_volumes = [
            steps / 10
            for steps in range(100)
            if steps / 10 <= (instrument["volume_max"] or INF)
        ]
        volume = max(
            lots
            for lots in allowed_volumes
            if lots * instrument[margin_key] <= 130 * 0.8 * 0.5
        )
        levels = [
            round(instrument[price_key] * (1 + direction * ratio), 2)
            for ratio in (-0.01, 0.02)
        ]
        return (
            symbol,
            side,
            open_sides.get(symbol),
            volume,
            "ok" if volume else "no_volume",
            *levels,
        )

    inputs = (
        account(spark, margin_free=130.0),
        positions_df,
        make_market_state(spark, **overrides),
    )
    prepared_df = orders.prepare_trades(
        make_login_symbol_pairs(spark, "A", "NO_BID"),
        *inputs,
        0.5,
        0.2,
        sl_ratio=0.01,
        tp_ratio=0.02,
    )
    actual = collect_sorted_tuples(
        prepared_df,
        "symbol",
        "side",
        "open_side",
        "volume",
        "status",
        "stop_loss",
        "take_profit",
    )
    assert actual == [
        compute_expected(symbol, side)
        for symbol in overrides
        for side in ("long", "short")
    ]


def test_receipt_statuses(spark):
    # Synthetic broker responses, including truncated and malformed ones.
    cases = [
        ({"response": '{"retcode":10008}'}, "placed"),
        ({"response": '{"retcode":" +10009 "}'}, "filled"),
        ({"response": '{"retcode":10010}'}, "partial_fill"),
        ({"response": '{"retcode":10019}'}, "rejected"),
        ({"response": '{"retcode":true}'}, "malformed"),
        ({"response": '{"retcode":10009,"deal":'}, "failed"),
        ({"response": None}, "failed"),
        ({"response": '{"retcode":10009}', "error": ""}, "failed"),
        ({"response": '{"retcode":10009}', "dry_run": True}, "dry_run"),
    ]
    receipts_df = execution_receipts(
        make_order_requests(spark, *[request for request, _ in cases])
    )
    assert collect_by_request_id(receipts_df, "status") == [
        (status,) for _, status in cases
    ]
    assert collect_by_request_id(receipts_df, "retcode")[-2:] == [(10009,), (None,)]


def test_fill_details_come_only_from_broker_response(spark):
    response = json.dumps(
        {
            "retcode": 10009,
            "order": -1,
            "deal": "7",
            "position": 0,
            "magic": 0,
            "volume": "1",
        }
    )
    requests_df = make_order_requests(
        spark, {"response": response, "magic": 42, "position_id": 5, "price": 2}
    )
    receipt = execution_receipts(requests_df).first()
    assert (
        receipt.order_ticket,
        receipt.deal_ticket,
        receipt.position_id,
        receipt.magic,
    ) == (None, 7, 5, 0)
    assert (receipt.filled_volume, receipt.filled_price, receipt.request_price) == (
        None,
        None,
        2.0,
    )
    assert (
        json.loads(receipt.request)["volume"] == 0.25 and receipt.response == response
    )


def test_rejection_model_identifies_rejection_cause(spark):
    rows = [
        {"volume": v, "response": json.dumps({"retcode": code})}
        for v, code in [(0.2, 10009), (0.25, 10014)] * 20
    ]
    labeled_df = with_rejection_label(make_order_requests(spark, *rows))
    symbols_df = make_dataset_df(spark, SYMBOLS, [{**INSTRUMENT, "symbol": "A"}])
    model = RejectionModel.fit(labeled_df, symbols_df)
    assert max(model.weights, key=model.weights.get) == "volume_rule=off step"
    unseen_df = make_order_requests(
        spark,
        {"volume": 0.35, "magic": 123},
        {"volume": 0.3},
        {"volume": NAN, "symbol": "NEW"},
    )
    (off_step_prob,), (on_step_prob,), (unknown_prob,) = collect_by_request_id(
        model.score(unseen_df, symbols_df, ["request_id"]), "probability"
    )
    assert off_step_prob > 0.8 and on_step_prob < 0.2 and 0 < unknown_prob < 1


@pytest.mark.parametrize(
    ("condition", "probability"), [("false", 1 / 2), ("NOT rejected", 1 / 4)]
)
def test_empty_or_single_class_training_data_falls_back_to_base_rate(
    spark, condition, probability
):
    labeled_df = with_rejection_label(
        make_order_requests(spark, *[{"response": '{"retcode":10009}'}] * 2)
    )
    symbols_df = make_dataset_df(spark, SYMBOLS, [])
    scored_df = RejectionModel.fit(labeled_df.filter(condition), symbols_df).score(
        labeled_df, symbols_df, []
    )
    assert values(scored_df, "probability") == pytest.approx([probability] * 2)
