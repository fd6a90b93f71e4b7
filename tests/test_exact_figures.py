"""Figures that must stay exact, complete listings, and text that exports must not change."""

from __future__ import annotations

from decimal import Decimal as D
from decimal import localcontext
from statistics import pvariance

import pytest

from ledgerlake.functions import money
from ledgerlake.operators import enrich, search


def _deviation(values: list[D]) -> D:
    with localcontext() as c:
        c.prec = 80
        return (pvariance(values) * len(values) / (len(values) - 1)).sqrt().quantize(D("0.01"), "ROUND_HALF_UP")


@pytest.mark.parametrize(
    "values",
    [
        ["0.05"] + ["0.00"] * 99,
        ["-3.10", "4.15", "4.15"],
        ["9999999999999999.99", "-9999999999999999.99", "0.01"],
        ["9999999999999999.99"] * 50 + ["9999999999999999.98"],
    ],
)
def test_deviation_is_exact_at_any_magnitude(spark, values):
    df = spark.createDataFrame([(D(v),) for v in values], "v decimal(18,2)")
    assert df.agg(money.stddev_money("v").alias("s")).first()["s"] == _deviation([D(v) for v in values])


def test_rejected_summary_sets_rejections_beside_the_quarter(spark):
    rows = [(2025, "1T", "1.00", True, True), (2025, "1T", "2.00", False, True), (2025, "1T", "-4.00", False, False)]
    rows += [(None, "1T", "8.00", False, False), (2025, "2T", "9.00", True, True)]
    df = spark.createDataFrame(
        [(y, q, D(a), v, m) for y, q, a, v, m in rows], "year int, quarter string, amount decimal(18,2), cnpj_valid boolean, matched boolean"
    )
    assert {tuple(r) for r in enrich.rejected_summary(df).collect()} == {
        (2025, "1T", "invalid_cnpj", 1, D("2.00"), 3, D("-1.00")),
        (2025, "1T", "no_registry", 1, D("-4.00"), 3, D("-1.00")),
        (None, "1T", "no_registry", 1, D("8.00"), 1, D("8.00")),
    }


def _serving(spark):
    return spark.createDataFrame(
        [("1", "11", "Alfa", "SP", D("1.00"), "C"), ("1", "11", "Alfa", "SP", D("2.00"), "C"), ("2", "22", "Beta", "RJ", D("5.00"), "C")],
        "reg_id string, cnpj string, legal_name string, state string, total decimal(18,2), category string",
    )


def test_list_totals_count_matches_over_all_pages(spark):
    requests = spark.createDataFrame(
        [(1, "list", None, None, None, None, None), (2, "list", "alf", None, 9, 5, "asc"), (3, "list", "x", "uf", 1, 5, None)]
        + [(4, "list", "a", "cidade", 1, 5, None), (5, "list", "a", None, 0, 5, None), (6, "detail", None, None, None, None, None)],
        "request_id long, endpoint string, q string, field string, page int, page_size int, sort string",
    )
    got = {tuple(r) for r in search.list_request_totals(_serving(spark), requests).collect()}
    assert got == {(1, 1, 10, 2, None), (2, 9, 5, 1, "asc"), (3, 1, 5, 0, None)}


def test_pages_far_down_are_found(spark, monkeypatch):
    monkeypatch.setattr(search, "SHALLOW", 0)
    page = search.list_operators(_serving(spark), page=2, limit=1, sort="desc").collect()
    assert [(r["position"], r["cnpj"]) for r in page] == [(2, "11")]
    assert search.list_operators(_serving(spark), page=2**31 - 1, limit=100).collect() == []
