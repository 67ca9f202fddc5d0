from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from swapmill.functions import amounts, ids, times
from swapmill.functions.columns import create_literal_df, create_empty_df
from swapmill.functions.documents import with_json_object
from tests.rows import utc_ts, collect_dicts

MAX_DECIMAL_38 = 10**38 - 1
HEX_DIGITS = "aB" * 20


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``cases`` to its value."""
    input_df = create_literal_df(spark, [(value,) for value in cases], f"x {data_type}")
    results = [
        row["y"] for row in collect_dicts(input_df.select(expression.alias("y")))
    ]
    assert dict(zip(cases, results)) == cases


def test_parse_address_requires_exactly_40_hex_digits(spark):
    valid_cases = dict.fromkeys(
        [HEX_DIGITS, "0x" + HEX_DIGITS, "\\x" + HEX_DIGITS], b"\xab" * 20
    )
    invalid_inputs = [
        None,
        "",
        HEX_DIGITS[1:],
        HEX_DIGITS + "a",
        HEX_DIGITS + "\n",
        " " + HEX_DIGITS,
        "0X" + HEX_DIGITS,
        "g" * 40,
    ]
    assert_expression_results(
        spark,
        "string",
        ids.parse_address("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_address_enforces_required_prefix(spark):
    cases = {
        HEX_DIGITS: None,
        "\\x" + HEX_DIGITS: None,
        "0x" + HEX_DIGITS: b"\xab" * 20,
    }
    assert_expression_results(
        spark, "string", ids.parse_address("x", ids.REQUIRED_0X), cases
    )


def test_from_hex_does_not_pad_odd_length_input(spark):
    cases = {"0xAb01": b"\xab\x01", "\\xff": b"\xff", "": b"", "abc": None, "zz": None}
    assert_expression_results(spark, "string", ids.from_hex("x"), cases)


def test_hex_formatting_and_normalization(spark):
    assert_expression_results(
        spark, "binary", ids.to_hex("x"), {b"\xab\x01": "ab01", None: None}
    )
    assert_expression_results(
        spark,
        "string",
        ids.normalize_hex("x"),
        {"0XAB": "ab", "\\xAb": "ab", "a0x": "a0x"},
    )
    assert_expression_results(
        spark,
        "string",
        ids.to_prefixed_hex("x"),
        {"ab": "0xab", "0xab": "0xab", "\\xab": "0xab"},
    )


def test_last_byte_is_unsigned(spark):
    assert_expression_results(
        spark,
        "binary",
        ids.last_byte("x"),
        {b"\x01\xff": 255, b"\x80": 128, b"\x00": 0, b"": 0},
    )


def test_parse_amount_does_not_trim_or_round(spark):
    valid_cases = {"-5": -5, "007": 7, "-0": 0, str(MAX_DECIMAL_38): MAX_DECIMAL_38}
    invalid_inputs = ["", " 1", "1 ", "1\n", "+1", "1.0", "1e3", "-", "9" * 39, None]
    assert_expression_results(
        spark,
        "string",
        amounts.parse_amount("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_abs_and_negate_preserve_38_digit_precision(spark):
    low = Decimal(-MAX_DECIMAL_38)
    high = Decimal(MAX_DECIMAL_38)
    assert_expression_results(
        spark, "decimal(38,0)", amounts.exact_abs("x"), {low: high, high: high}
    )
    assert_expression_results(
        spark, "decimal(38,0)", amounts.negate("x"), {low: high, high: low}
    )


def test_percent_rounds_half_up(spark):
    cases = {
        16: Decimal("6.3"),
        3: Decimal("33.3"),
        1: Decimal(100),
        0: None,
        10**15: 0,
    }
    assert_expression_results(spark, "bigint", amounts.percent("1L", "x"), cases)


def test_utc_date_and_hour_ignore_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    end_of_day = utc_ts("05 23:59:59.999999")
    assert_expression_results(
        spark, "timestamp", times.utc_date("x"), {end_of_day: date(2024, 1, 5)}
    )
    assert_expression_results(
        spark, "timestamp", times.utc_hour("x"), {end_of_day: utc_ts("05 23:00")}
    )


def test_hours_between_is_fractional_and_signed(spark):
    cases = {utc_ts("05 10:30"): 1.5, utc_ts("05 12:15"): -0.25}
    assert_expression_results(
        spark, "timestamp", times.hours_between("x", F.lit(utc_ts("05 12:00"))), cases
    )


@pytest.mark.parametrize(
    "text",
    [
        *(
            None,
            "",
            "null",
            "[{}]",
            "7",
            '""',
            '{"n":1',
            '{"n":1}}',
            '{"n":1} x',
            "{'n':1}",
            '{"n":1,}',
        ),
        *(
            '{"n":5},"x":1',
            '{"n":5},"value":{"n":9}',
            '{"n":5},{"n":6}',
            '{"n":5}]}',
            '{"n":5}],"x":[1',
        ),
        *('{"n":[1]},{"n":6}', '{"n":{"n":1}', '{"n":5},{"complete":true}]}'),
    ],
)
def test_input_other_than_single_json_object_parses_to_null(spark, text):
    parsed_df = with_json_object(
        create_literal_df(spark, [(text,)], "x string"), "y", "x", "n bigint"
    )
    assert collect_dicts(parsed_df) == [{"x": text, "y": None}]


def test_invalid_json_bigint_values_parse_to_null(spark):
    cases = {
        "7": 7,
        '"7"': None,
        "7.0": None,
        "1e3": None,
        str(2**63): None,
        "null": None,
    }
    input_df = create_literal_df(
        spark, [(f'{{"n":{n},"s":"kept"}}',) for n in cases], "x string"
    )
    parsed_rows = collect_dicts(
        with_json_object(input_df, "y", "x", "n bigint, s string")
    )
    assert [row["y"] for row in parsed_rows] == [
        {"n": n, "s": "kept"} for n in cases.values()
    ]


def test_create_empty_df_preserves_schema(spark):
    empty_df = create_empty_df(spark, "a binary, b struct<c int>")
    assert (empty_df.dtypes, empty_df.count()) == (
        [("a", "binary"), ("b", "struct<c:int>")],
        0,
    )
