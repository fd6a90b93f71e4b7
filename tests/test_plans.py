"""Physical-plan checks: pruning, pushed filters, broadcast joins, no Python over rows."""

import re

import pytest

from ledgerlake.operators import ledger as L
from ledgerlake.plans import common as C
from ledgerlake.plans import search

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_ledger_scan_is_pruned_and_filtered(spark, sf_small):
    plan = _plan(C.totals(spark, sf_small))
    scan = re.search(r"FileScan parquet [^\n]*ledger_lines[^\n]*", plan).group(0)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in read_schema.split(",")) == sorted(
        ["source_file", "folder", "line_no", "reg_id", "account", "amount_text"]
    )
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scan).group(1)
    assert "StringStartsWith(account,4)" in pushed
    assert "StringEndsWith(source_file,.csv)" in pushed


def test_line_copies_are_removed_on_the_whole_line_key(spark, sf_small):
    plan = _plan(C.totals(spark, sf_small))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    # A hot operator or file still spreads: the first shuffle hashes line_no too.
    assert any("line_no" in k and "source_file" in k for k in keys)


def test_verified_broadcast_only_within_the_bound(spark):
    from ledgerlake.operators.joins import join_checked

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 50).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = _plan(join_checked(big, small, "k", "inner", verify=True, max_rows=100))
        beyond = _plan(join_checked(big, small, "k", "inner", verify=True, max_rows=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (search.search_by_name, {"q": "saude"}), (search.search_by_cnpj, {"q": "1122"}), (search.search_by_state, {"q": "SP"}),
        (search.search_by_registration, {"q": "10"}), (search.count_operators, {"q": "saude"}), (search.list_operators, {"q": "saude"}),
        (search.operator_detail, {"cnpj": "x"}), (search.operator_history, {"cnpj": "x"}),
    ],
)
def test_lookups_drop_other_operators_lines_before_aggregating(spark, sf_small, job, wanted):
    plan = _plan(job(spark, sf_small, **wanted))
    # Plans are printed from the result down to the scans.
    assert "LeftSemi" in plan and plan.rindex("HashAggregate") < plan.rindex("LeftSemi") < plan.rindex("ledger_lines")


@pytest.mark.parametrize("job", [L.period_files, L.registration_ids])
def test_copies_are_sought_among_a_bounded_number_of_lines(spark, monkeypatch, job):
    monkeypatch.setattr(L, "LINES_PER_TASK", 10)
    rows = [("a/1T2024.csv", "1T2024", n % 50, str(n % 50)) for n in range(60)]
    found = job(spark.createDataFrame(rows, "source_file string, folder string, line_no long, reg_id string"))
    # One shuffle on the line key into 1 + 60 / 10 tasks, and no search for copies before it.
    before, dealt, after = found._jdf.queryExecution().executedPlan().toString().partition("REPARTITION_BY_NUM")
    assert dealt and re.search(r"hashpartitioning\(source_file#\d+, line_no#\d+L, 7\), $", before) and "HashAggregate" not in after
    assert sum(r["lines"] for r in found.collect()) == 50 if "lines" in found.columns else found.count() == 50
