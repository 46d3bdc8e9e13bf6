"""Tests comparing column expressions with Python's string, date and number handling."""

from __future__ import annotations

import random
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, settings
from tillwise.functions import dates, money, text


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        result for _, result in sorted(collect_rows(df.select("place", expression)))
    ]


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = (
        "\x1c\x1d\x1e\x1f"  # Python treats these as whitespace; Unicode doesn't.
    )
    whitespace = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    padded = [f"{char}a{char}b{char}" for char in whitespace]
    assert evaluate(spark, text.strip("value"), padded) == [
        f"a{char}b" for char in whitespace
    ]
    unchanged = ["\N{ZERO WIDTH SPACE}a", "\x1fa", "", None]
    assert evaluate(spark, text.strip("value"), unchanged) == unchanged


def test_title_case_matches_python(spark):
    names = [
        "o'brel-vek",
        "ÉLVA  öng",
        "яРА ли",
        "a1b_c",
        "x😀y",
        "mc\tdor\nvek",
        "",
        "ab " * 9000,
    ]
    names += ["O'Brel-Vek", "Яра Ли", "McÖst", "Ana dor", "Ana\n", "Ab " * 9000 + "Ab"]
    assert evaluate(spark, text.title_case(F.col("value")), [*names, None]) == [
        *[name.title() for name in names],
        None,
    ]


def test_truncate_label_counts_code_points(spark):
    labels = evaluate(
        spark, text.truncate_label("value", 3), ["😀😀😀", "😀😀😀😀", None]
    )
    assert labels == ["😀😀😀", "😀😀😀...", None]


def test_legacy_dates_are_parsed_strictly(spark):
    valid_dates = [
        "2021-03-05",
        "2021-3-5",
        "05-mAR-2021",
        "5-Mar-2021",
        "MARCH 5, 2021",
        "3/05/2021",
    ]
    invalid_dates = [
        "31/12/2021",
        "2021-02-30",
        "Mar 05, 2021",
        "05-March-2021",
        "March 05,2021",
        "21-03-05",
        "0000-03-05",
        "2021-03-05 10:00",
        "٢٠٢١-03-05",
        "",
        None,
    ]
    parsed = evaluate(
        spark, dates.parse_legacy_date(F.col("value")), valid_dates + invalid_dates
    )
    assert parsed == [date(2021, 3, 5)] * len(valid_dates) + [None] * len(invalid_dates)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_utc_in_any_session_time_zone(spark, zone):
    timestamp = dates.parse_timestamp("value")
    # The first timestamp falls in New York's DST gap, and the second precedes the Unix epoch.
    df = spark.createDataFrame(
        [("2024-03-10 02:30:00",), ("1969-12-31 23:59:59",)], ["value"]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = collect_rows(
            df.select(timestamp, dates.utc_hour(timestamp), dates.utc_month(timestamp))
        )
    assert actual == [
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2), date(2024, 3, 1)),
        (
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(1969, 12, 31, 23),
            date(1969, 12, 1),
        ),
    ]


def test_amounts_are_exact_at_every_magnitude(spark):
    rng = random.Random(1)
    lines = [
        (3, 19.99, 0.15),
        (-(2**31), 9_999_999_999.99, 0.05),
        (1, 1160.35625, 0.33),
    ]
    lines += [
        (
            rng.randrange(-9, 99),
            rng.randrange(10**digits) / 100,
            rng.randrange(101) / 100,
        )
        for digits in range(1, 15)
        for _ in range(200)
    ]
    schema = "quantity int, unit_price double, discount double"
    df = spark.createDataFrame([*lines, (1, 1.0, None), (1, None, 0.0)], schema)
    amounts_df = df.select(
        money.to_decimal("unit_price"),
        money.gross_amount("unit_price"),
        money.line_revenue(),
    )
    decimals = [(q, Decimal(str(p)), Decimal(str(d))) for q, p, d in lines]
    expected = [(p, q * p, q * p * (1 - d)) for q, p, d in decimals]
    assert amounts_df.collect() == [*expected, (1, 1, None), (None, None, None)]
