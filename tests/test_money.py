"""Tests for monetary arithmetic, compared with exact fractions."""

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions import money

MAX_AMOUNT = Decimal("99999999999999.9999")


def round_to_cents(value: Fraction) -> Fraction:
    rounded = Fraction(math.floor(abs(value) * 100 + Fraction(1, 2)), 100)
    return rounded if value >= 0 else -rounded


def evaluate_expressions(spark, cases, *expressions, amount_digits=18):
    dtypes = [
        pa.decimal128(amount_digits, 4),
        pa.decimal128(12, 3),
        pa.decimal128(7, 4),
    ]
    columns = [
        pa.array(map(Decimal, values), dtype)
        for values, dtype in zip(zip(*cases), dtypes)
    ]
    table = pa.table(columns, names=["amount", "quantity", "rate"])
    return [
        tuple(row)
        for row in spark.createDataFrame(table).select(*expressions).collect()
    ]


def split():
    amount, rate = F.col("amount"), F.col("rate")
    net = money.net_amount(amount, rate)
    vat = money.vat_amount(amount, rate)
    return money.gross_amount(amount), net, vat


@pytest.mark.parametrize(
    ("amount", "rate", "expected"),
    [
        ("110", "10", ("110", "100", "10")),
        ("9.99", "20", ("9.99", "8.33", "1.67")),
        ("-9.99", "20", ("-9.99", "-8.33", "-1.67")),
        ("10", "5.5", ("10", "9.48", "0.52")),
        ("10", "0", ("10", "10", "0")),
        ("0.004", "10", ("0", "0", "0")),
    ],
)
def test_known_vat_splits(spark, amount, rate, expected):
    assert evaluate_expressions(spark, [(amount, "1", rate)], *split()) == [
        tuple(map(Decimal, expected))
    ]


AMOUNTS = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=4) | st.decimals(
    -20, 20, places=2
)
QUANTITIES = st.decimals("-999999999.999", "999999999.999", places=3) | st.integers(
    -2, 8
)
RATES = st.decimals(0, "99.9999", places=4) | st.sampled_from(["5.5", "10", "20"])


@settings(max_examples=25, deadline=None, database=None)
@given(cases=st.lists(st.tuples(AMOUNTS, QUANTITIES, RATES), min_size=40, max_size=80))
@example(
    cases=[
        (MAX_AMOUNT, "0.001", "99.9999"),
        (-MAX_AMOUNT, "-0.001", "0"),
        ("2.01", "2", "20"),
    ]
)
def test_line_amounts_match_exact_fractions(spark, cases):
    price = money.unit_price(F.col("amount"), F.col("quantity"))
    for case, actual in zip(cases, evaluate_expressions(spark, cases, *split(), price)):
        amount, quantity, rate = map(Fraction, case)
        net = amount / (1 + rate / 100)
        expected_price = round_to_cents(amount / quantity) if quantity else None
        assert actual == (
            round_to_cents(amount),
            round_to_cents(net),
            round_to_cents(amount - net),
            expected_price,
        )


def test_vat_on_total_avoids_double_rounding(spark):
    rate, denominator = Decimal("5.5001"), 1_055_001
    modulus = 100 * denominator
    # Totals whose VAT is a few billionths above or below a half-cent rounding boundary.
    near_ties = [
        sign
        * Decimal((modulus // 2 + offset) * pow(55_001, -1, modulus) % modulus)
        / 10_000
        for offset in (-3, -1, 0, 1, 3)
        for sign in (1, -1)
    ]
    totals = [*near_ties, Decimal("9" * 22)]
    vat = money.vat_on_total(F.col("amount"), F.col("rate"))

    actual = evaluate_expressions(
        spark, [(total, "1", rate) for total in totals], vat, amount_digits=28
    )

    assert actual == [
        (round_to_cents(Fraction(total) * 55_001 / denominator),) for total in totals
    ]
