"""Tests for exact arithmetic, date and time functions, and string formatting."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.functions.documents import fingerprint, list_as_json, normalize_email
from tallyhouse.functions.numbers import exact_mean, cast_or_fail, to_money
from tallyhouse.functions.time import (
    elapsed_hours,
    elapsed_seconds,
    utc_date,
    utc_hour,
    utc_week,
)
from tallyhouse.model import MonthRange
from tests.results import rows
from tests.shop import at


def round_to_cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(params=["ansi", "lenient"])
def evaluate(request, frame, configure):
    """Evaluate an expression over column ``x`` for each value, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param == "ansi"})

    def evaluate_expression(expression, data_type: str, values: list) -> list:
        indexed_df = frame(f"n int, x {data_type}", list(enumerate(values)))
        return [
            value
            for _, value in rows(indexed_df.select("n", expression.alias("value")))
        ]

    return evaluate_expression


def test_to_money_rounds_decimal_rather_than_binary_representation(evaluate):
    rng = random.Random(1)
    ties = [f"{rng.randrange(10 ** (n % 10))}.{n % 100:02}5" for n in range(3_000)]
    price_strings = [
        "1.005",
        "2.675",
        "-0.125",
        "0.004999",
        "1e-9",
        "9999999999.994",
        *ties,
    ]
    actual = evaluate(
        to_money(F.col("x")), "double", [float(text) for text in price_strings]
    )
    assert actual == [round_to_cents(Decimal(text)) for text in price_strings]


def test_to_money_returns_null_for_invalid_prices(evaluate):
    prices = [float("nan"), float("inf"), 9999999999.995, -1e300, None]
    assert evaluate(to_money(F.col("x")), "double", prices) == [None] * 5


def test_elapsed_seconds_truncates_toward_zero_after_subtracting(evaluate):
    start = at("2024-01-03 00:00:00.9")
    end_times = [
        start + timedelta(seconds=seconds)
        for seconds in (0.2, 5.999, -0.999, -1.5, 3e9)
    ]
    actual = evaluate(elapsed_seconds(F.lit(start), "x"), "timestamp", end_times)
    assert actual == [0, 5, 0, -1, 3_000_000_000]


def test_elapsed_hours_rounds_half_away_from_zero(evaluate):
    start = at("2024-01-01")
    boundaries_us = (
        seconds * 10**6 for seconds in (0, 18, 54, 450, 3_600, 2_000_000_034)
    )
    durations_us = [
        sign * (boundary + offset)
        for boundary in boundaries_us
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    end_times = [start + timedelta(microseconds=duration) for duration in durations_us]
    actual = evaluate(elapsed_hours(F.lit(start), "x"), "timestamp", end_times)
    assert actual == [
        round_to_cents(Decimal(duration) / 3_600_000_000) for duration in durations_us
    ]


def test_exact_mean_avoids_double_rounding(evaluate):
    cases = [(50, 10_001), (1, 8), (-1, 8), (5 * 10**10, 10**13 + 1), (2**62, 2**31)]
    aggregates = [{"total": Decimal(total), "count": count} for total, count in cases]
    mean = exact_mean(F.col("x.total"), F.col("x.count"))
    actual = evaluate(mean, "struct<total: decimal(22,2), count: bigint>", aggregates)
    assert actual == [round_to_cents(Decimal(total) / count) for total, count in cases]


def test_cast_or_fail_raises_on_overflow(evaluate):
    assert evaluate(cast_or_fail(F.col("x"), "int"), "bigint", [2**31 - 1]) == [
        2**31 - 1
    ]
    with pytest.raises(PySparkException, match="2147483648 does not fit int"):
        evaluate(cast_or_fail(F.col("x"), "int"), "bigint", [2**31])


def test_date_hour_and_week_truncation_uses_utc(evaluate):
    timestamps = [
        at("2024-01-07 23:59:59.999999"),
        at("2024-01-08"),
        at("1969-12-31 23:59:59.5"),
    ]
    assert evaluate(
        F.struct(utc_date("x"), utc_hour("x"), utc_week("x")), "timestamp", timestamps
    ) == [
        (date(2024, 1, 7), at("2024-01-07 23:00"), date(2024, 1, 1)),
        (date(2024, 1, 8), at("2024-01-08 00:00"), date(2024, 1, 8)),
        (date(1969, 12, 31), at("1969-12-31 23:00"), date(1969, 12, 29)),
    ]


def test_list_as_json_preserves_special_characters(evaluate):
    edge_cases = ['"q"', "a\\b", "\t\n\x00\x7f", "", None, "😀", " "]
    actual = evaluate(
        list_as_json("x"), "array<string>", [None, [], ["/кот"], edge_cases]
    )
    assert actual[:3] == ["[]", "[]", '["/кот"]']
    assert json.loads(actual[3]) == edge_cases and "😀" in actual[3]


def test_normalize_email_only_trims_spaces_and_lowercases_ascii(evaluate):
    emails = [" Ann@Shop.TEST ", "\tÄİ@shop.test", "  ", None]
    actual = evaluate(normalize_email("x"), "string", emails)
    assert actual == ["ann@shop.test", "\tÄİ@shop.test", None, None]


def test_fingerprint_distinguishes_values_differing_only_in_nulls(frame):
    arrays = [
        None,
        [],
        [None],
        [{"a": None}],
        [{"a": "x"}, None],
        [None, {"a": "x"}],
        [{"a": ""}],
    ]
    df = frame("x array<struct<a: string>>", [(array,) for array in arrays * 2])
    fingerprints_df = df.select(fingerprint(F.col("x"), df.schema["x"].dataType))
    assert len(set(rows(fingerprints_df))) == len(arrays)


def test_month_range_spans_year_boundary():
    month_range = MonthRange.parse("2023-12..2024-02")
    assert month_range.months() == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    assert month_range.last_day == date(2024, 2, 29)
    assert str(month_range.spanning(MonthRange.parse("2024-05"))) == "2023-12..2024-05"
    with pytest.raises(ValueError):
        MonthRange.parse("2024-02..2024-01")
