"""Tests that compare monetary arithmetic with Python's Decimal."""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerfold.functions.money import to_decimal, exact_sum, round_amount
from tests.support import collect_rows

MAX_AMOUNT = 999999999999999.9

amounts = st.one_of(
    st.floats(-MAX_AMOUNT, MAX_AMOUNT),
    st.builds(
        lambda unscaled, scale: unscaled / 10**scale,
        st.integers(-(10**15) + 1, 10**15 - 1),
        st.integers(0, 6),
    ),
)


def round_to_four_places(amount):
    return Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(amounts, st.integers(-3, 1000)), min_size=30, max_size=100))
@example(
    [
        (amount, 1)
        for amount in (
            0.00005,
            -0.00005,
            0.00004,
            1.00005,
            -2.67495,
            99999999999.9999,
            1e11,
            -0.0,
        )
    ]
)
def test_amounts_are_rounded_to_four_decimal_places(spark, weighted_amounts):
    df = spark.createDataFrame(
        pa.table(list(zip(*weighted_amounts)), names=["amount", "copies"])
    )
    for amount, as_decimal, as_double in df.select(
        "amount", to_decimal("amount"), round_amount("amount")
    ).collect():
        assert as_decimal == round_to_four_places(amount)
        assert as_double == float(round_to_four_places(amount))
    expected_total = sum(
        round_to_four_places(amount) * weight for amount, weight in weighted_amounts
    )
    assert df.agg(exact_sum("amount", "copies")).first()[0] == expected_total


def test_offsetting_entries_sum_to_zero(spark):
    df = spark.sql("VALUES 0.1d, 0.2d, -0.3d AS entries(amount)")
    assert collect_rows(df.agg(exact_sum("amount"))) == [(0,)]


def test_exact_sum_can_exceed_64_bits_and_is_independent_of_partitioning(spark):
    for num_partitions in (1, 7):
        df = spark.range(0, 50_000, 1, num_partitions).selectExpr(
            f"IF(id % 2 = 0, {MAX_AMOUNT}d, 0.001d) AS amount"
        )
        assert df.agg(exact_sum("amount")).first()[0] == 25_000 * (
            Decimal(repr(MAX_AMOUNT)) + Decimal("0.001")
        )
