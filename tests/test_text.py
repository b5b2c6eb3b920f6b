"""Tests for parsing source strings into integers and prices."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.frames import project
from changefold.functions.text import price, text_literal, parse_whole_number
from tests import model
from tests.odd_data import INVALID_NUMBERS, INVALID_PRICES
from tests.support import frame


def evaluate(spark, texts, sql_expr):
    df = frame(spark, [(text,) for text in texts], "text STRING")
    return dict(project(df, "text", value=sql_expr).collect())


def test_prices_are_rounded_to_two_decimals_before_range_check(spark):
    expected = {
        "1.005": "1.01",
        "1.004" + "9" * 60: "1.00",
        "-0.004": "0.00",
        "99999999.994": "99999999.99",
        " +410E-2 ": "4.10",
        "0" * 60 + "5.": "5.00",
        "0." + "0" * 59 + "7e60": "7.00",
    }
    assert evaluate(spark, expected, price("text")) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_extreme_exponents_do_not_raise_or_hang(spark):
    zeros = ["0e99", "1e-999999999", "-3e-" + "9" * 30]
    too_large = ["1e2147483647", "1e" + "9" * 30]
    values = evaluate(spark, zeros + too_large, price("text"))
    assert values == {**dict.fromkeys(zeros, Decimal(0)), **dict.fromkeys(too_large)}


def test_malformed_text_parses_to_null(spark):
    assert set(
        evaluate(spark, [*INVALID_PRICES, "", None], price("text")).values()
    ) == {None}
    numbers = evaluate(
        spark, [*INVALID_NUMBERS, "", None], parse_whole_number("text", "BIGINT")
    )
    assert set(numbers.values()) == {None}


def test_integer_parsing_respects_type_bounds(spark):
    texts = ["0" * 30 + "7", "2147483647", "2147483648", "9223372036854775807"]
    for integer_type, bits in (("INT", 32), ("BIGINT", 64)):
        values = evaluate(spark, texts, parse_whole_number("text", integer_type))
        assert values == {text: model.number(text, bits) for text in texts}


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("00159.e+- ", max_size=12), min_size=60, max_size=120))
def test_price_parsing_matches_reference_model(spark, texts):
    assert evaluate(spark, texts, price("text")) == {
        text: model.price(text) for text in texts
    }


def test_text_literals_round_trip_special_characters(spark):
    texts = ["", "B1", "it's", "back\\", "${env:HOME}", "a\nb", "台灯🧺", "--"]
    assert list(spark.range(1).selectExpr(*map(text_literal, texts)).first()) == texts
