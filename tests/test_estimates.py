"""Sketch-based estimates are exact on small inputs, so they must match a plain Python reference."""

import math
import random

from tests.support import INF, NAN, at, make_dataset_df, collect_sorted_tuples
from tradelake.datasets import HISTORY_DEALS, TICKS
from tradelake.operators.deals import daily_activity
from tradelake.operators.quotes import spread_quantiles


def random_rows(count: int, **choices) -> list[dict]:
    rng = random.Random(count)
    return [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(count)
    ]


def test_spread_quantiles_match_exact_quantiles_of_valid_quotes(spark):
    prices = [*map(float, range(90, 110)), 0.0, -1.0, NAN, INF, None]
    ticks = [
        *random_rows(500, symbol=["A", "A", "a"], bid=prices, ask=prices),
        {"symbol": "UNQUOTED"},
    ]

    def compute_expected_row(symbol: str) -> tuple:
        quotes = [
            (tick["bid"], tick["ask"]) for tick in ticks if tick["symbol"] == symbol
        ]
        valid_quotes = [
            quote
            for quote in quotes
            if all(price and 0 < price < INF for price in quote)
        ]
        ratios = sorted((ask - bid) / ((ask + bid) / 2) for bid, ask in valid_quotes)
        return (
            symbol,
            len(ratios),
            *[
                ratios[math.ceil(quantile * len(ratios)) - 1]
                for quantile in (0.5, 0.95, 0.99)
            ],
        )

    assert collect_sorted_tuples(
        spread_quantiles(make_dataset_df(spark, TICKS, ticks))
    ) == [compute_expected_row("A"), compute_expected_row("a")]


def test_daily_activity_matches_exact_distinct_counts(spark):
    times = [at(), at(hours=23), at(days=1), at(days=5), None]
    deals = random_rows(
        120,
        login=range(40),
        position_id=[None, *range(30)],
        type=[0, 1, 2, None],
        time=times,
    )
    deals.append({"login": 1, "position_id": None, "type": 0, "time": at(days=9)})
    trades = [deal for deal in deals if deal["type"] in (0, 1) and deal["time"]]
    expected, cumulative_logins = [], set()
    for day in sorted({deal["time"].date() for deal in trades}):
        daily_trades = [deal for deal in trades if deal["time"].date() == day]
        logins, positions = (
            {deal[column] for deal in daily_trades}
            for column in ("login", "position_id")
        )
        cumulative_logins |= logins
        expected.append(
            (
                day,
                len(daily_trades),
                len(logins),
                len(positions - {None, 0}),
                len(cumulative_logins),
            )
        )
    assert (
        collect_sorted_tuples(
            daily_activity(make_dataset_df(spark, HISTORY_DEALS, deals))
        )
        == expected
    )
