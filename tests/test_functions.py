"""Scalar vectors for the column expressions, checked through Spark."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import ids, money, periods, search


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


AMOUNTS = [
    ("1.000,00", "1000.00"),
    ("-1.234,56", "-1234.56"),
    (" 12,5 ", "12.50"),
    ("1000.50", "100050.00"),
    ("1e3", "1000.00"),
    ("1,005", "1.01"),
    ("-1,005", "-1.01"),
    ("-", "0.00"),
    ("ND", "0.00"),
    ("R$ 1,00", "0.00"),
    ("1,2,3", "0.00"),
    (None, "0.00"),
    ("", "0.00"),
    ("inf", "0.00"),
    ("NaN", "0.00"),
    ("1_000", "0.00"),
    ("10000000000000000", "0.00"),
    ("9999999999999999,99", "9999999999999999.99"),
    ("+7,1", "7.10"),
    ("0e0", "0.00"),
    ("\t3,00\n", "3.00"),
]


def test_parse_brl_amount(spark):
    got = _one_col(spark, [a for a, _ in AMOUNTS], lambda c: money.parse_brl_amount("v"))
    assert got == [Decimal(e) for _, e in AMOUNTS]


def test_clean_registration_id(spark):
    vals = ["123456.0", "12.345-6", " 005711 ", "41-A7", "100007-A", "", None]
    want = ["123456", "12", "005711", "417", "100007", "", ""]
    assert _one_col(spark, vals, ids.clean_registration_id) == want


VALID = ["11222333000181", "11.222.333/0001-81", "11.444.777/0001-61", "12345678000195"]
INVALID = [
    "11222333000182",
    "11222333000191",
    "00000000000000",
    "191",
    "N/A",
    "",
    None,
    "00571100000104",
    "112223330001811",
]


def test_cnpj_validity(spark):
    got = _one_col(spark, VALID + INVALID, lambda c: ids.cnpj_is_valid("v"))
    assert got == [True] * len(VALID) + [False] * len(INVALID)


def _brute_force_check(d: str) -> bool:
    # Brute-force check-digit rule written independently of the Spark expression.
    if len(d) != 14 or not d.isdigit() or len(set(d)) == 1:
        return False
    def dv(digits, weights):
        r = sum(int(a) * w for a, w in zip(digits, weights)) % 11
        return 0 if r < 2 else 11 - r
    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    w2 = [6] + w1
    return dv(d[:12], w1) == int(d[12]) and dv(d[:13], w2) == int(d[13])


def test_cnpj_changing_a_check_digit_invalidates(spark):
    import random

    rng = random.Random(7)
    vals = []
    for _ in range(300):
        base = "".join(rng.choice("0123456789") for _ in range(12))
        w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
        r = sum(int(a) * w for a, w in zip(base, w1)) % 11
        d13 = 0 if r < 2 else 11 - r
        w2 = [6] + w1
        r2 = sum(int(a) * w for a, w in zip(base + str(d13), w2)) % 11
        d14 = 0 if r2 < 2 else 11 - r2
        good = base + str(d13) + str(d14)
        vals += [good, good[:12] + str((d13 + 1) % 10) + str(d14), good[:13] + str((d14 + 3) % 10)]
    got = _one_col(spark, vals, lambda c: ids.cnpj_is_valid("v"))
    assert got == [_brute_force_check(v) for v in vals]


def test_cnpj_digits(spark):
    assert _one_col(spark, ["11.444.777/0001-61", "N/A", None], ids.cnpj_digits) == [
        "11444777000161",
        "",
        "",
    ]


def test_period_from_folder(spark):
    folders = ["1T2025", "3t2024", "2025_1T", "extratos", "1T99999999999"]
    q = _one_col(spark, folders, periods.quarter_from_folder)
    y = _one_col(spark, folders, periods.year_from_folder)
    assert q == ["1T", "3T", "2025_1T", "EXT", "1T"]
    assert y == [2025, 2024, None, None, None]


def test_quarter_start_date(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("3T", 2025), ("1T", 2020), ("5T", 2025), ("EXT", None), ("2T", None)], "q string, y int"
    )
    got = [r[0] for r in df.select(periods.quarter_start_date("q", "y")).collect()]
    assert got == [dt.date(2025, 7, 1), dt.date(2020, 1, 1), None, None, None]


def test_search_semantics(spark):
    names = ["ALFA SAÚDE", "BETA ODONTO", "50% OFF", "A_B", "back\\slash", None]
    df = spark.createDataFrame([(n,) for n in names], "legal_name string")

    def hits(q):
        return sorted(
            r[0] or "<null>" for r in df.where(search.contains_term("legal_name", q)).collect()
        )

    assert hits("alfa") == ["ALFA SAÚDE"]
    assert hits("saúde") == []
    assert hits("SAÚDE") == ["ALFA SAÚDE"]
    assert hits("%") == sorted(["ALFA SAÚDE", "BETA ODONTO", "50% OFF", "A_B", "back\\slash"])
    assert hits("a_b") == ["A_B"]
    assert hits("\\") == ["back\\slash"]
    assert hits("k\\s") == ["back\\slash"]
    assert len(hits(None)) == 6 and len(hits("")) == 6


@pytest.mark.parametrize(
    "values, mean, sd",
    [
        (["1000.00", "800.00", "1200.00"], "1000.00", "200.00"),
        (["100.00", "300.00", "50.00", "150.00"], "150.00", "108.01"),
        (["0.01", "0.02"], "0.02", "0.01"),
        (["-0.01", "-0.02"], "-0.02", "0.01"),
        (["5.00"], "5.00", "0.00"),
    ],
)
def test_mean_and_stddev(spark, values, mean, sd):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.col("v").cast("decimal(18,2)").alias("v")
    )
    row = df.agg(money.mean_money("v").alias("m"), money.stddev_money("v").alias("s")).first()
    assert row["m"] == Decimal(mean)
    assert row["s"] == Decimal(sd)
