from __future__ import annotations

import csv
import hmac
import io
import math
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df
from tundish.functions import clock, delimited, hashing, parsing, rates, special


def evaluate_expression(spark, expression, values, dtype="string") -> list:
    df = create_df(spark, f"x {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_try_parse_date_requires_valid_year_month_and_day(spark):
    valid = [
        "2025-03-04",
        "2025/03/04",
        "2025-3-4",
        " 2025-03-04 ",
        "2025-3-04T1",
        "2025-3/4 x",
    ]
    invalid = [
        "2025",
        "2025-03",
        "2025-02-30",
        "25-03-04",
        "2025-03-044",
        "2025-03-04x",
        "",
    ]
    invalid += [
        "\t2025-03-04",
        "2025-03-04\n",
        "+2025-03-04",
        "0000-01-01",
        "２025-03-04",
        None,
    ]
    parsed_dates = evaluate_expression(
        spark, parsing.try_parse_date("x"), valid + invalid
    )
    assert parsed_dates == [date(2025, 3, 4)] * len(valid) + [None] * len(invalid)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_boolean_parsing_is_strict_regardless_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expression = parsing.parse_boolean_strict("x")
    actual = evaluate_expression(spark, expression, ["True", "yes", "0", "F", None])
    assert actual == [True, True, False, False, None]
    with pytest.raises(Exception, match="x is not a boolean: maybe"):
        evaluate_expression(spark, expression, ["true", "maybe"])


def test_extract_query_parameter_uses_first_exact_name_match(spark):
    cases = {
        "/?tag=a%20b&tag=c": "a%20b",
        "/?x=1&tag=a=b#tag=c": "a=b",
        "/?tags=a&my_tag=b&tag=c": "c",
        "/?tag=&tag=c": None,
        "/?tag&tag=c": None,
        "/#?tag=a": None,
        "/&tag=a": None,
        "/?next=/?tag=a": None,
        "/?" + "x=1&" * 50_000 + "tag=far": "far",
    }
    assert evaluate_expression(
        spark, parsing.extract_query_parameter("x", "tag"), cases
    ) == list(cases.values())


def test_rounding_detects_ties_on_scaled_double(spark):
    values = [2300 / 4000, 0.125, -0.125, 0.375]
    assert evaluate_expression(
        spark, rates.round_half_up("x", 2), values, "double"
    ) == [0.57, 0.13, -0.13, 0.38]
    rounded_half_even = evaluate_expression(
        spark, rates.round_half_even("x", 2), values, "double"
    )
    assert rounded_half_even == [0.57, 0.12, -0.12, 0.38]


def test_normal_tail_agrees_with_erfc(spark):
    values = [n / 16 for n in range(-160, 161)] + [1e-9, 2.999999]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in values]
    actual = evaluate_expression(
        spark, special.two_sided_normal_tail("x"), values, "double"
    )
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize("base", [1e-6, 0.09, 7.5, 4096.0])
def test_log_rising_factorial_agrees_with_lgamma(spark, base):
    counts = [0, 1, 2, 19, 20, 21, 1000, 10**12]
    expected = [math.lgamma(base + count) - math.lgamma(base) for count in counts]
    actual = evaluate_expression(
        spark, special.log_rising_factorial(F.lit(base), "x"), counts, "bigint"
    )
    assert actual == pytest.approx(expected, rel=1e-11)


# Dummy secrets for testing only.
@pytest.mark.parametrize("secret", ["short", "longer than one block " * 5])
def test_hmac_agrees_with_standard_library(spark, secret):
    messages = ["", "v1", "é😀"]
    expected = [
        hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()
        for text in messages
    ]
    assert evaluate_expression(
        spark, hashing.hmac_sha256("x", secret), [*messages, None]
    ) == [*expected, None]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    timestamps = [dst_gap_timestamp, dst_gap_timestamp + timedelta(hours=1)]

    def evaluate(expression) -> list:
        return evaluate_expression(spark, expression, timestamps, "timestamp_ntz")

    assert evaluate(clock.hour_start("x")) == [
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 3),
    ]
    midnight = F.col("x").cast("date").cast("timestamp_ntz")
    assert evaluate(clock.seconds_between(midnight, "x")) == [9000.25, 12600.25]
    first_bucket, second_bucket = evaluate(
        clock.time_bucket("x", timedelta(minutes=30))
    )
    assert second_bucket - first_bucket == 2


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.sampled_from(",;\t|"),
    st.lists(st.lists(st.text('a ,;\t|"\\é'), min_size=1), min_size=10, max_size=20),
)
def test_split_fields_round_trips_csv_writer_output(spark, delimiter, rows):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    fields = delimited.split_fields("x", F.lit(delimiter))
    assert evaluate_expression(spark, fields, buffer.getvalue().splitlines()) == rows
