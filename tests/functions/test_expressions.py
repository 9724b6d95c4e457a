"""Edge-case tests for the column expressions."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallymill.functions import numeric, text, times
from tallymill.functions.hashing import repeated_md5
from tallymill.session import overridden
from tests.support import table


def evaluate_expression(
    spark, expression, cases: dict, data_type: str = "STRING"
) -> dict:
    df = table(spark, f"given {data_type}", [(value,) for value in cases])
    return dict(df.select("given", expression(F.col("given"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_accepts_only_in_range_ascii_digits_with_optional_sign(spark, ansi):
    valid = {"7": 7, "007": 7, "+7": 7, "-7": -7, "2147483647": 2**31 - 1}
    invalid = [
        "",
        "-",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e3",
        "0x1",
        "4+",
        "٧",
        "2147483648",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    with overridden(spark, "spark.sql.ansi.enabled", ansi):
        assert evaluate_expression(spark, numeric.to_integer, cases) == cases


def test_is_finite_rejects_null_nan_and_infinity(spark):
    cases = {
        "-1.5": True,
        "NaN": False,
        "Infinity": False,
        "-Infinity": False,
        None: False,
    }
    assert (
        evaluate_expression(
            spark, lambda col: numeric.is_finite(col.cast("float")), cases
        )
        == cases
    )


def test_split_fields_keeps_empty_fields_and_treats_separator_as_literal(spark):
    cases = {"": [""], "a|b": ["a", "b"], "|a||": ["", "a", "", ""], None: None}
    assert (
        evaluate_expression(spark, lambda line: text.split_fields(line, "|"), cases)
        == cases
    )


def test_field_ends_at_next_separator(spark):
    cases = {
        "a b c d e": "c",
        "a b c": "c",
        "a b ": "",
        "a  b": "b",
        "a b": None,
        "a\tb\tc": None,
    }
    assert (
        evaluate_expression(spark, lambda line: text.field(line, " ", 2), cases)
        == cases
    )


def test_capture_groups_are_returned_verbatim(spark):
    cases = {
        r"$1\x=é rest": [r"$1\x", "é"],
        "k=": ["k", ""],
        "no pair": ["", ""],
        "": ["", ""],
    }
    pattern = r"(\S+)=(\S*)"
    assert (
        evaluate_expression(
            spark, lambda line: text.capture_groups(line, pattern, 2), cases
        )
        == cases
    )


def test_line_count_splits_only_on_line_feeds_and_carriage_returns(spark):
    texts = [
        "",
        "a",
        "a\n",
        "\n",
        "a\n\nb",
        "a\r\nb\r\n",
        "a\rb",
        "\n\r",
        "\r\r\n",
        "a\x0b\u2028b",
    ]
    cases = {value: len(value.encode().splitlines()) for value in texts} | {None: 0}
    assert evaluate_expression(spark, text.line_count, cases) == cases


def test_parse_date_requires_valid_zero_padded_dates(spark):
    invalid = [
        "02/30/2018",
        "13/01/2018",
        "1/2/2018",
        "2018-01-02",
        "01/02/2018 ",
        "01/02/+9999999",
    ]
    cases = {"02/29/2016": date(2016, 2, 29)} | dict.fromkeys(
        [*invalid, "01/01/0000", "", None]
    )
    assert (
        evaluate_expression(
            spark, lambda col: times.parse_date(col, "MM/dd/yyyy"), cases
        )
        == cases
    )


def test_parse_timestamp_ntz_handles_twelve_hour_times(spark):
    invalid = [
        "00:30:00 AM",
        "13:00:00 PM",
        "01:60:00 AM",
        "01:00:60 AM",
        "01:00:00",
        "1:00:00 AM",
    ]
    cases = {
        "01/02/2018 12:05:06 AM": datetime(2018, 1, 2, 0, 5, 6),
        "01/02/2018 12:05:06 PM": datetime(2018, 1, 2, 12, 5, 6),
        "01/02/2018 11:59:59 PM": datetime(2018, 1, 2, 23, 59, 59),
    } | {f"01/02/2018 {time_of_day}": None for time_of_day in invalid}
    timestamp_format = "MM/dd/yyyy hh:mm:ss a"
    assert (
        evaluate_expression(
            spark, lambda col: times.parse_timestamp_ntz(col, timestamp_format), cases
        )
        == cases
    )


def test_parse_timestamp_ntz_preserves_times_in_dst_gap(spark):
    cases = {
        "10/Mar/2024:02:30:00": datetime(2024, 3, 10, 2, 30),
        "31/Dec/9999:23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "10/Mar/2024:24:00:00": None,
        "10/Mrz/2024:02:30:00": None,
    }
    timestamp_format = "dd/MMM/yyyy:HH:mm:ss"
    assert (
        evaluate_expression(
            spark, lambda col: times.parse_timestamp_ntz(col, timestamp_format), cases
        )
        == cases
    )


def test_parse_date_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="may only use"):
        times.parse_date(F.lit("1/2/18"), "M/d/yy")


def test_repeated_md5_chains_hex_digests(spark):
    digests = ["añb"]
    for _ in range(300):
        digests.append(hashlib.md5(digests[-1].encode()).hexdigest())
    cases = {count: digests[count] for count in (0, 1, 3, 300)}
    assert (
        evaluate_expression(
            spark, lambda count: repeated_md5(F.lit("añb"), count), cases, "INT"
        )
        == cases
    )
