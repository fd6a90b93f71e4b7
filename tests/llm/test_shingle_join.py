"""The set-similarity join against comparing every pair, on texts made up here."""

from __future__ import annotations

import random
import sys

import numpy as np
import pytest

from ledgerlake.llm import shingle_join
from ledgerlake.llm.hot_joins import join_spread

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ban", "dor", "sel", "vit", "nap")]


def _texts() -> list[str | None]:
    """Groups of near copies, a passage that many texts share, and texts of few words."""
    rng = random.Random(8)
    passage = rng.choices(WORDS, k=40)
    out: list[str | None] = [None, "", " \t", "one", "One", "two words", "a b c d", "a b c d e", "é a b c d"]
    for i in range(30):
        words = rng.choices(WORDS, k=rng.choice((5, 6, 12, 60, 200)))
        out.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            changed = list(words)
            for _ in range(1 + len(words) // 60):
                changed[rng.randrange(len(words))] = rng.choice(WORDS).upper()
            out.append(" ".join(changed))
        out.append(" ".join(passage + rng.choices(WORDS, k=i)))
    return out + out[10:15] * 4


def _expected(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if group[i] < group[j] and a and 100 * len(a & b) >= percent * len(a | b):
                    group[j], changed = group[i], True
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1_000_000, 300])  # with small blocks, keys are searched one by one
def test_join_equals_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, n int, component string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similarity_join(docs).collect()}
    assert got == _expected(texts, 80)


def test_repeated_rows_and_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in shingle_join.similarity_join(docs).collect()]
    assert sorted(got, key=str) == [(1, 1), (1, 1), (2, 1), (None, None)]
    assert shingle_join.similarity_join(docs.where("false")).count() == 0


def test_lists_find_what_counting_finds():
    rng = np.random.default_rng(2)
    sets = {i: np.unique(rng.integers(0, 60, rng.integers(1, 50)).astype(np.uint64)) for i in range(60)}
    lists = shingle_join.Lists(sets)
    for wanted in sets.values():
        for least in (1, 5, len(wanted)):
            counts = {i: len(np.intersect1d(s, wanted)) for i, s in sets.items()}
            assert dict(lists.occurring(wanted, least)) == {i: n for i, n in counts.items() if n >= least}


def test_join_with_hot_keys_equals_a_plain_join(spark):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else 1 if i % 2 else i) for i in range(4_000)], "x long, k long")
    table = rows.where("k is not null").groupBy("k").count().selectExpr("k", "count as n", "k * 2 as twice").where("k % 3 <> 0")
    got = sorted(join_spread(rows, table, "k", 4_000).collect(), key=str)
    assert got == sorted(rows.join(table.drop("n"), "k", "left").select("x", "k", "twice").collect(), key=str)


@pytest.mark.parametrize("lookup", [0, 10**9])  # long lists are always looked up, or always counted
def test_long_lists_give_the_same_either_way(monkeypatch, lookup):
    monkeypatch.setattr(shingle_join, "LOOKUP", lookup)
    test_lists_find_what_counting_finds()


def test_frequent_shingles_are_not_walked_through_one_by_one():
    """Documents that share a passage but are not similar, as in pages of one template: calls must not grow with their lists."""
    rng, calls = np.random.default_rng(3), []
    passage = np.arange(100, dtype=np.uint64)
    sets = {i: np.concatenate([passage, np.sort(rng.integers(1_000, 2**40, 200)).astype(np.uint64)]) for i in range(300)}
    lists = shingle_join.Lists(sets)
    sys.setprofile(lambda frame, event, _: calls.append(event))
    try:
        found = lists.occurring(sets[7], 90)
    finally:
        sys.setprofile(None)
    assert dict(found) == {i: 300 if i == 7 else 100 for i in sets} and len(calls) < 300
