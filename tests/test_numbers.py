import random

import pytest
from pyspark.sql.functions import lit

from tests.support import INF, NAN, evaluate_column
from tradelake.functions.numbers import (
    to_cents,
    finite_or_null,
    floor_div,
    is_positive,
    try_parse_int,
    round_price,
    finite_positive_or_null,
)

EDGE_CASE_DOUBLES = [(1.5,), (0.0,), (-1.0,), (NAN,), (INF,), (-INF,), (None,)]


def test_finite_positive_or_null_keeps_only_finite_positive_values(spark):
    assert (
        evaluate_column(
            spark, "x double", EDGE_CASE_DOUBLES, finite_positive_or_null("x")
        )
        == [1.5] + [None] * 6
    )


def test_finite_or_null_keeps_zero_and_negative_values(spark):
    assert (
        evaluate_column(spark, "x double", EDGE_CASE_DOUBLES, finite_or_null("x"))
        == [1.5, 0.0, -1.0] + [None] * 4
    )


def test_is_positive_returns_false_for_nan(spark):
    expected = [True, False, False, False, True, False, None]
    assert (
        evaluate_column(spark, "x double", EDGE_CASE_DOUBLES, is_positive("x"))
        == expected
    )


def test_floor_div_matches_python_across_bigint_range(spark):
    numbers = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    assert evaluate_column(spark, "x bigint", zip(numbers), floor_div("x", 7)) == [
        number // 7 for number in numbers
    ]


def test_try_parse_int_accepts_only_digits_with_optional_sign(spark):
    valid_cases = {"16385": 16385, "+16385": 16385, " -7 ": -7, "007": 7}
    invalid_inputs = ["1.5", "1e3", "true", "", "+", "1 2", "٣", "9" * 30, None]
    results = evaluate_column(
        spark, "x string", zip([*valid_cases, *invalid_inputs]), try_parse_int("x")
    )
    assert results == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_to_cents_rounds_half_away_from_zero_and_treats_invalid_amounts_as_zero(spark):
    amounts = [0.125, -0.125, 19.99, None, NAN, INF, 1e300]
    assert evaluate_column(spark, "x double", zip(amounts), to_cents("x")) == [
        13,
        -13,
        1999,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("price", "digits", "expected"),
    [
        (2.675, 2, 2.67),
        (0.125, 2, 0.12),
        (0.375, 2, 0.38),
        (2.5, 0, 2.0),
        (250.0, -2, 200.0),
        (1e300, 8, 1e300),
    ],
)
def test_round_price_rounds_exact_binary_value_half_to_even(
    spark, price, digits, expected
):
    assert evaluate_column(
        spark, "x double", [(price,)], round_price("x", lit(digits))
    ) == [expected]


def test_round_price_matches_python_on_near_ties(spark):
    rng = random.Random(1)
    cases = [(1.2345, 400), (1.2345, -400)]
    for digits in range(-3, 12):
        cases += [
            ((rng.randrange(10**6) + 0.5) / 10**digits, digits) for _ in range(300)
        ]
        cases += [(rng.uniform(0, 1e5) * 0.99, digits) for _ in range(100)]
    results = evaluate_column(
        spark, "x double, digits int", cases, round_price("x", "digits")
    )
    assert results == [round(price, digits) for price, digits in cases]
