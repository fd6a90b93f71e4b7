"""Analyses agree with their reference SQL, and with small tables worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest
from ledgerlake.operators import as_of as T
from ledgerlake.operators import corrections as K
from ledgerlake.operators import ledger as L
from ledgerlake.operators import similar_names as M


SERVING = "reg_id string, legal_name string, category string, state string, year int, quarter string, total decimal(18,2), cnpj string, source_file string"


def test_a_later_file_with_a_lower_path_replaces_the_amount(spark):
    at = lambda day: datetime(2026, 1, day, tzinfo=timezone.utc)
    files = spark.createDataFrame([("b", at(3)), ("b", at(2)), ("a", at(5)), ("c", at(7)), ("d", at(4))], "source_file string, landed_at timestamp")
    rows = [(r, "N", "C", "SP", 2025, q, D(t), "c", f) for r, q, t, f in (("1", "1T", 10, "b"), ("1", "1T", 7, "a"), ("1", "1T", 99, "c"), ("2", "2T", 5, "d"))]
    asked = spark.createDataFrame(
        [(day, at(day), "detail", "c") for day in range(1, 9)] + [(20, at(9), "detail", None), (21, at(9), "list", "c")],
        "request_id long, requested_at timestamp, endpoint string, cnpj string",
    )
    got = {r["request_id"]: (r["total_then"], r["total_now"], r["changed"]) for r in T.requests_as_of(asked, T.total_timelines(spark.createDataFrame(rows, SERVING), files)).collect()}
    then = {1: None, 2: None, 3: D(10), 4: D(15), 5: D(12), 6: D(12), 7: D(12), 8: D(12)}
    assert got == {i: (t, D(12), t != D(12)) for i, t in then.items()} | {20: (None, None, False)}


def test_only_direct_children_count(spark):
    # Made-up accounts: 4 and 41 are parents, 4111 hangs below 41 although 411 is missing.
    lines = [("4", "100"), ("41", "60"), ("4111", "50"), ("42", "40"), ("", "7"), (None, "7")]
    ledger = spark.createDataFrame(
        [("1T2025/a.csv", "1T2025", i, "1", a, t) for i, (a, t) in enumerate(lines)],
        "source_file string, folder string, line_no long, reg_id string, account string, amount_text string",
    )
    got = [(r["account"], r["amount"], r["children_amount"], r["children"]) for r in L.account_mismatches(ledger).collect()]
    assert got == [("41", D(60), D(50), 1)]


def test_only_the_time_before_a_correction_is_stale(spark):
    at = lambda day: datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
    files = spark.createDataFrame([("a", at(0)), ("b", at(40)), ("c", at(45)), ("d", at(46))], "source_file string, landed_at timestamp")
    rows = [("1", "N", "C", "SP", None, "1T", D(t), "x", f) for t, f in ((10, "a"), (12, "b"), (12, "c"), (9, "d"))]
    asked = spark.createDataFrame(
        [(day, at(day), "history", "x") for day in (0, 9, 10, 16, 39, 40, 46)] + [(100, at(39), "list", "x"), (101, at(39), "detail", None)],
        "request_id long, requested_at timestamp, endpoint string, cnpj string",
    )
    got = {r["request_id"]: (r["quarters"], r["change"]) for r in K.stale_answers(asked, K.corrections(spark.createDataFrame(rows, SERVING), files)).collect()}
    assert got == {10: (1, D(2)), 16: (1, D(-1)), 39: (1, D(-1)), 40: (1, D(-3))}


def test_names_meet_whatever_their_spelling(spark):
    # Made-up companies; the first eight digits of a tax id are the company.
    rows = [
        ("1", "Saúde Única S/A", "11111111000100"), ("2", "SAUDE UNICA S.A.", "22222222000100"), ("3", "SAUDE UNICA SA", "11111111000200"),
        ("4", "OUTRA", "33333333000100"), ("5", "Outra.", "33333333000200"), ("6", "SAUDE UNICA S A", "123"), ("7", None, "44444444000100"), ("8", "--", "44444444000100"),
    ]
    names = M.company_names(spark.createDataFrame(rows, "reg_id string, legal_name string, cnpj_digits string"))
    got = {(r["reg_id"], r["companies"], r["other_reg_id"], r["similarity"]) for r in M.similar_companies(names, 60).collect()}
    assert got == {("1", 2, "2", 100), ("1", 2, "3", 75)}
    assert M.similar_companies(names.where("false")).count() == 0


def test_crowded_names_are_told_apart_by_further_letter_groups(spark):
    # Made-up names: few words and many numbers, so that every letter group is shared by many.
    texts = [f"{a} {b} {n}" for a in ("VALE", "ORBE", "LUZ") for b in ("SAUDE", "PLANOS DE SAUDE COOPERATIVA") for n in range(100, 120)] + ["A", "AA", "AAA", "AAAA"]
    groups = {t: {f" {t} "[i : i + 3] for i in range(len(t))} for t in texts}
    share = lambda a, b: 100 * len(groups[a] & groups[b]) // len(groups[a] | groups[b])
    names = spark.createDataFrame([(t,) for t in texts], "name string")
    for least in (50, 80):
        expected = sorted((a, b, share(a, b)) for a in texts for b in texts if a < b and share(a, b) >= least)
        for most in (3, 30, 1000):
            assert sorted(map(tuple, M.similar_names(names, least, most).collect())) == expected
