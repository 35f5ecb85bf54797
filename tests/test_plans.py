"""Test every plan on the sample feeds against its reference SQL, or its expected properties if it has no SQL."""

from __future__ import annotations

import importlib
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, Row

from tests.support import (
    NO_BROADCASTS,
    UNSCALABLE_OPERATORS,
    assert_matches_sql,
    assert_same_rows,
    column_types,
    physical_plan,
    recording_writes,
    run_sql,
    settings,
    collect_sorted_tuples,
)
from tradelake.plans import accounts, common_sql, loading_sql, trading
from tradelake.plans.index import Plan, discover_plans
from tradelake.plans.trading_sql import EXECUTION_RECEIPTS

STATEMENTS = {
    name: getattr(importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None)
    for name, plan in discover_plans().items()
}


class Result(NamedTuple):
    frame: DataFrame
    rows: list[Row]


@pytest.fixture(scope="module")
def written_plans(spark):
    with recording_writes(spark) as plans:
        yield plans


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, written_plans):
    """Run the plans named in the selected tests concurrently. Broadcast joins are disabled for the ``odd`` feed."""

    def run_plan(plan: Plan) -> Result:
        session = spark.newSession()
        with settings(session, NO_BROADCASTS if data_dir.endswith("odd") else {}):
            df = plan(session, data_dir)
            return Result(df, df.collect())

    test_names = " ".join(
        test.name
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        # Submit in reverse order: the plans that write data are listed last and take the longest.
        futures = {
            name: pool.submit(run_plan, plan)
            for name, plan in reversed(discover_plans().items())
            if name in test_names
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if statement]
)
def test_plan_matches_reference_sql(result_of, data_dir, name):
    df, rows = result_of(name)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert df.dtypes == column_types(expected)
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_has_no_cartesian_joins_or_row_wise_python_udfs(
    result_of, written_plans, name
):
    assert not UNSCALABLE_OPERATORS.search(physical_plan(result_of(name).frame))
    while written_plans:
        assert not UNSCALABLE_OPERATORS.search(written_plans.pop())


def test_every_plan_without_sql_has_dedicated_test():
    for name in (name for name, statement in STATEMENTS.items() if statement is None):
        assert any(
            test_name.startswith(f"test_{name}_") for test_name in globals()
        ), name


def test_update_history_logs_exact_counts_and_duration(result_of, data_dir):
    log_df = result_of("update_history").frame
    assert_matches_sql(
        log_df.drop("duration_seconds"), data_dir, loading_sql.UPDATE_HISTORY_COUNTS
    )
    assert all(row.duration_seconds > 0 for row in log_df.collect())


def test_spread_quantiles_rank_error_is_within_half_a_percent(result_of, data_dir):
    bid = common_sql.positive_or_null("bid")
    ask = common_sql.positive_or_null("ask")
    ratios_sql = f"SELECT symbol, ({ask} - {bid}) / ((ask + bid) / 2) AS ratio FROM {common_sql.TICKS}"
    statement = f"SELECT symbol, list(ratio ORDER BY ratio) FROM ({ratios_sql}) WHERE ratio NOT NULL GROUP BY 1"
    sorted_ratios = dict(run_sql(data_dir, statement).fetchall())
    estimates = result_of("spread_quantiles").rows
    assert {row.symbol: row.tick_count for row in estimates} == {
        symbol: len(sorted_ratios[symbol]) for symbol in sorted_ratios
    }
    for row in estimates:
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * row.tick_count), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * row.tick_count) + 1, row.tick_count
            )
            assert (
                sorted_ratios[row.symbol][min_rank - 1]
                <= estimate
                <= sorted_ratios[row.symbol][max_rank - 1]
            )


def test_daily_activity_estimates_are_within_five_percent(result_of, data_dir):
    statement = f"SELECT time::DATE, login, position_id FROM {common_sql.DEALS} WHERE type IN (0, 1)"
    trades_by_day = defaultdict(list)
    for day, login, position_id in run_sql(
        data_dir, f"{statement} AND time IS NOT NULL"
    ).fetchall():
        trades_by_day[day].append((login, position_id))
    estimates = sorted(result_of("daily_activity_estimates").rows)
    assert {row.deal_date: row.deal_count for row in estimates} == {
        day: len(trades_by_day[day]) for day in trades_by_day
    }
    seen_logins = set()
    for row in estimates:
        logins, position_ids = map(set, zip(*trades_by_day[row.deal_date], strict=True))
        seen_logins |= logins
        exact_counts = (len(logins), len(position_ids - {None, 0}), len(seen_logins))
        assert (row.accounts, row.positions, row.accounts_to_date) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_order_rejection_model_meets_auc_threshold_on_holdout_set(result_of, data_dir):
    predictions = result_of("order_rejection_model").rows
    labels_sql = f"""
        SELECT request_id, status = 'rejected' FROM ({EXECUTION_RECEIPTS})
        WHERE status IN ('rejected', 'placed', 'filled', 'partial_fill')
            AND request_id IN (SELECT request_id FROM order_requests WHERE time >= '2025-03-12')"""
    assert_same_rows(
        [row[:2] for row in predictions], run_sql(data_dir, labels_sql).fetchall()
    )
    assert all(0 < row.probability < 1 for row in predictions)
    rejected_scores, accepted_scores = (
        [row.probability for row in predictions if row.rejected is label]
        for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in rejected_scores
        for neg in accepted_scores
    )
    assert concordant_pairs / (len(rejected_scores) * len(accepted_scores)) >= 0.75


def test_prepare_trades_is_consistent_with_individual_reports(
    result_of, spark, data_dir
):
    orders = result_of("prepare_trades").rows
    orders_by_key = {(row.login, row.symbol, row.side): row for row in orders}
    assert len(orders_by_key) == len(orders)
    for sizing in trading.margin_and_volume(spark, data_dir).collect():
        assert (
            orders_by_key[sizing.login, sizing.symbol, "long"].volume
            == sizing.buy_volume
        )
        assert (
            orders_by_key[sizing.login, sizing.symbol, "short"].volume
            == sizing.sell_volume
        )
    for login, symbol, side in collect_sorted_tuples(
        accounts.position_side(spark, data_dir, None), "login", "symbol", "side"
    ):
        assert orders_by_key[login, symbol, "long"].open_side == side
    valid_orders = [row for row in orders if row.status == "ok"]
    assert valid_orders
    for row in valid_orders:
        low, high = (
            (row.stop_loss, row.take_profit)
            if row.side == "long"
            else (row.take_profit, row.stop_loss)
        )
        assert row.volume > 0 and low < row.entry_price < high
