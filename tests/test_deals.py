import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_dataset_df,
    frame,
    collect_sorted_tuples,
    values,
)
from tradelake import SchemaError
from tradelake.datasets import HISTORY_DEALS
from tradelake.operators import deals

SCHEMA = "ticket int, position_id int, symbol string, type int, entry int, volume double, price double, profit double"
LEDGER = [
    (1, 100, "EURUSD", 0, 0, 1.0, 1.10, 0),
    (2, 100, "EURUSD", 0, 0, 3.0, 1.20, 0),
    (3, 100, "EURUSD", 1, 1, 4.0, 1.50, 10),
    (4, 0, "", 2, 0, 0.0, 0.00, 5),
    (5, 200, "EURUSD", 0, 0, 2.0, 2.00, 0),
    (6, 200, "EURUSD", 1, 3, 2.0, 2.20, 0),
    (7, 300, "GBPUSD", 0, 0, 5.0, 1.30, 0),
    (8, 300, "GBPUSD", 2, 2, 1.0, 1.40, -1),
    (9, 400, "GBPUSD", 1, 0, 3.0, 1.10, 0),
    (10, 400, "GBPUSD", 0, 2, 1.0, 2.00, -2),
    (11, 400, "GBPUSD", 0, 1, 3.0, 1.40, 12),
    (12, 500, "GBPUSD", 1, 1, None, 1.00, None),
    (13, None, None, 1, 1, 1.0, 1.00, 99),
    (14, 600, "EURUSD", None, 1, 1.0, 1.00, 99),
]


@pytest.fixture
def ledger(spark):
    df = frame(spark, SCHEMA, LEDGER)
    return df.withColumn("time", df.ticket)


def test_positions_require_closing_trade_but_not_opening_trade(ledger):
    assert_same_rows(
        deals.reconstruct_positions(ledger).collect(),
        [
            (100, "EURUSD", 1, 3, 0, 4.0, 4.0, 0.0, 1.175, 1.5, 10.0, 0, 3),
            (200, "EURUSD", 5, 6, 0, 2.0, 2.0, 0.0, 2.0, 2.2, 0.0, 0, 2),
            (400, "GBPUSD", 9, 11, 1, 3.0, 4.0, 1.0, 1.1, 1.55, 10.0, 1, 3),
            (500, "GBPUSD", None, 12, None, 0.0, None, 0.0, None, None, None, 0, 1),
        ],
    )
    with pytest.raises(SchemaError, match="entry"):
        deals.reconstruct_positions(ledger.drop("entry"))


def test_deal_with_null_type_is_account_event_but_not_cash_event(ledger):
    assert values(deals.cash_events(ledger), "ticket") == [4, 8]
    assert values(deals.trade_history(ledger, ["OTHER"]), "ticket") == [4, 8, 14]
    assert values(
        deals.trade_history(ledger, "EURUSD", include_account_events=False), "ticket"
    ) == [1, 2, 3, 5, 6, 14]


def test_missing_symbol_identifies_account_events_without_type_column(ledger):
    assert values(deals.trade_history(ledger.drop("type"), ["OTHER"]), "ticket") == [
        4,
        13,
    ]
    assert deals.trade_history(ledger.drop("type", "symbol"), ["OTHER"]).count() == len(
        LEDGER
    )


def test_zero_profit_counts_as_loss_and_null_profit_as_neither_win_nor_loss(ledger):
    assert_same_rows(
        deals.trade_stats(ledger).collect(),
        [
            ("EURUSD", 2, 1, 1, 10.0, 5.0, 10.0, 0.0, 50.0),
            ("GBPUSD", 3, 1, 1, 10.0, 5.0, 12.0, -2.0, 100 / 3),
        ],
    )


def test_trade_stats_counts_all_trades_without_entry_column(ledger):
    assert values(deals.trade_stats(ledger.drop("entry")), "total_deals") == [5, 5]


def test_pnl_ranking_breaks_ties_by_symbol_and_sorts_nulls_last(spark):
    profits = [("b", 0.1), ("b", 0.2), ("a", 0.3), ("Z", 0.3), ("A", None), ("c", -5.0)]
    closing_deals_df = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [{"symbol": s, "profit": p, "type": 0, "entry": 1} for s, p in profits],
    )
    assert [
        symbol
        for _, symbol in collect_sorted_tuples(
            deals.pnl_ranking(closing_deals_df), "pnl_rank", "symbol"
        )
    ] == list("ZabcA")


def test_daily_pnl_excludes_cash_flows_from_running_total(spark):
    rows = [
        {
            "time": at(hours=23),
            "type": 1,
            "entry": 1,
            "profit": 10.0,
            "commission": -0.5,
            "swap": NAN,
        },
        {"time": at(hours=23), "type": 0, "entry": 0, "profit": 77.0, "fee": -0.25},
        {"time": at(days=3), "type": 2, "profit": 1_000.0},
        {"time": None, "type": 2, "profit": 1.0},
        {"time": at(days=4), "type": None, "profit": 1.0},
    ]
    daily_pnl_df = deals.daily_account_pnl(
        make_dataset_df(spark, HISTORY_DEALS, rows)
    ).drop("login")
    assert collect_sorted_tuples(daily_pnl_df) == [
        (at().date(), 1_000, -75, 0, 925),
        (at(days=3).date(), 0, 0, 100_000, 925),
    ]
