"""Compare Spark column expressions with the equivalent Python results."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pqrmill.functions import text
from pqrmill.functions.numbers import format_fixed_point, deterministic_sum


def apply(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_formats_like_python(spark, values, decimals):
    formatted = apply(
        spark, lambda value: format_fixed_point(value, decimals), values, "double"
    )
    assert formatted == [f"{value:.{decimals}f}" for value in values]


@pytest.mark.parametrize("decimals", [3, 4])
def test_fixed_point_rounds_near_ties_by_exact_binary_value(spark, decimals):
    ties = [(10 * n + 5) / 10 ** (decimals + 1) for n in range(-12_000, 12_000)]
    edge_cases = [-0.0, 5e-324, 0.0625, 0.03125, 2.0**52 - 0.5, 2.0**63, -1e23, 1.7e308]
    assert_formats_like_python(spark, ties + edge_cases, decimals)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_fixed_point_formats_any_finite_double(spark, values):
    assert_formats_like_python(spark, values, 4)


def test_fixed_point_formats_null_and_non_finite_values_as_nan(spark):
    values = [None, math.nan, math.inf, -math.inf]
    assert (
        apply(spark, lambda value: format_fixed_point(value, 3), values, "double")
        == ["nan"] * 4
    )


def test_deterministic_sum_is_independent_of_row_order(spark):
    values = [(random.Random(seed).uniform(-1e6, 1e6),) for seed in range(500)]
    df = spark.createDataFrame(values, "value double")
    sums = {
        df.repartition(n).agg(deterministic_sum(F.col("value"))).first()[0]
        for n in (1, 3, 7)
    }
    assert list(sums) == [pytest.approx(math.fsum(value for (value,) in values))]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.as_integer,
            {"+07": 7, "-3": -3} | dict.fromkeys(["1.0", "7\n", "٣", "9" * 19]),
        ),
        (
            text.as_decimal,
            {"1.": 1, "-.5e1": -5} | dict.fromkeys([".", "1.5d", "nan", "1e999"]),
        ),
        (text.split_tokens, {" 1\t 1 ; a ;b ... :": ["1", "1", "a", ";b"], ";": []}),
        (text.quoted_parts, {'a "b" "" "c': ["b", ""], '"a\nb" "c\r"': [" "]}),
        (text.clean_label, {"--Si (core) #1!": "Si_core_1", "é_": "", None: None}),
        (
            lambda path: text.replace_extension(path, "pqr"),
            {"./r.1/a": "./r.1/a.pqr", "a.b.c": "a.b.pqr"},
        ),
        (lambda name: text.pad(name, -3), {"𝒳": "𝒳  ", "long": "long", "": "   "}),
    ],
)
def test_text_functions(spark, function, expected):
    assert apply(spark, function, expected) == list(expected.values())
