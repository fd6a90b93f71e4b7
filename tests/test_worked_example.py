"""Four small ledger files and a registry, with every figure worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from ledgerlake.plans import expense, search

# Made-up operators: the third has a wrong tax id, the first is listed twice, the fourth lacks its attributes.
REGISTRY = [
    ("100001", "11222333000181", "ALFA SAÚDE", "Medicina de Grupo", "SP"),
    ("100001", "11222333000181", "ALFA DUPLICADA", "Medicina de Grupo", "RJ"),
    ("100002", "11.444.777/0001-61", "BETA ODONTO", "Odontologia de Grupo", "RJ"),
    ("100003", "11222333000182", "GAMA INVALIDA", "Cooperativa", "MG"),
    ("100004", "12345678000195", None, None, None),
]
FILES = {
    "1T2025/a.csv": [
        ("100001", "41", "1.000,00"), ("100001", "411", "-200,00"), ("100001", "31", "9.999,00"), ("100002", "41", "100,00"),
        ("100003", "41", "500,00"), ("100004", "41", "ND"), ("999999", "41", "700,00"),
    ],
    "2T2025/a.CSV": [("100001.0", "41", "1.000,00"), ("100002", "41", "300,00")],
    "3T2025/a.csv": [("100001", "41", "1.200,00"), ("100002", "41", "50,00")],
    "3T2025/b.csv": [("100002", "41", "150,00")],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("example"))
    spark.createDataFrame([(i, *r) for i, r in enumerate(REGISTRY)], "row_no long, reg_id string, cnpj string, legal_name string, category string, state string").write.parquet(
        f"{root}/operator_registry.parquet"
    )
    lines = [(f, f.split("/")[0], i, *line, datetime(2026, 1, 1)) for f, rows in FILES.items() for i, line in enumerate(rows)]
    spark.createDataFrame(
        lines, "source_file string, folder string, line_no long, reg_id string, account string, amount_text string, landed_at timestamp"
    ).write.parquet(f"{root}/ledger_lines.parquet")
    return root


def _rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_counts_and_serving_rows(spark, tables):
    assert _rows(expense.etl_counts(spark, tables), "registry_rows", "validated_rows", "duplicates_removed") == [(4, 8, 1)]
    served = {}
    for reg_id, quarter, total in _rows(expense.dedup_quarters(spark, tables), "reg_id", "quarter", "total"):
        served.setdefault(reg_id, {})[quarter] = total
    assert served == {"100001": {"1T": D(800), "2T": D(1000), "3T": D(1200)}, "100002": {"1T": D(100), "2T": D(300), "3T": D(50)}, "100004": {"1T": D(0)}}


def test_searches(spark, tables):
    names = lambda df: {r["legal_name"] for r in df.collect()}
    assert names(search.search_by_name(spark, tables, "alfa")) == {"ALFA SAÚDE"} and not names(search.search_by_name(spark, tables, "saúde"))
    assert names(search.search_by_cnpj(spark, tables, "11444777")) == {"BETA ODONTO"}
    assert _rows(search.operator_detail(spark, tables, "11.444.777/0001-61"), "total") == [(D(450),)]
    assert search.operator_detail(spark, tables, "11444777000161").count() == 0
