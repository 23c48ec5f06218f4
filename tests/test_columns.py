"""Column helpers: exact rounding of integer ratios and parsing of raw text."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from civitas.functions.columns import exact_ratio_round, parse_amount, parse_code, parse_month, parse_person_id


def _expected(n: int, d: int, places: int) -> Decimal:
    return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("places", [0, 2])
def test_exact_ratio_round_matches_decimal_half_up(spark, places):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**9)) for _ in range(1500)]
    # Exact halves at the rounding place, on both sides of zero, and a zero denominator.
    scale = 10**places
    pairs += [(k * 2 * 10 + 10, 2 * scale * 10) for k in range(-50, 50)]
    pairs += [(23 * 100, 160), (-23 * 100, 160), (1, 3), (2, 3), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", exact_ratio_round("n", "d", places).alias("r")).collect()
    for row in got:
        if row["d"] == 0:
            assert row["r"] is None
        else:
            assert row["r"] == _expected(row["n"], row["d"], places), (row["n"], row["d"])


def test_raw_text_parsers(spark):
    # Made-up raw values, valid and invalid, for each parser.
    rows = [
        ("2024-7-1", "0043", "000000000012", "600,00"),
        ("2024-02-30", "4O17", " ", "1.234,56"),
        ("24-1-1", "", "12a", "100000000,00"),
        ("2024-12-31", "2147483648", "99999999999999999999", "99999999,99"),
        ("2024-01-01 ", "+12", "-5", "600,005"),
    ]
    df = spark.createDataFrame(rows, "month string, code string, person string, amount string")
    got = df.select(
        parse_month("month").alias("m"),
        parse_code("code").alias("c"),
        parse_person_id("person").alias("p"),
        parse_amount("amount").alias("a"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 7, 1), 43, 12, Decimal("600.00")),
        (None, None, None, None),
        (None, None, None, None),
        (dt.date(2024, 12, 31), None, None, Decimal("99999999.99")),
        (None, None, None, None),
    ]
