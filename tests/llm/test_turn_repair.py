"""Conversation repair against trying every sequence of edits, on conversations made up here."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from ledgerlake.llm.turn_repair import cheapest_edits, repair_report

SOUND = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _tried(symbols: str) -> tuple[int, str]:
    """Least cost and letters, by keeping the best way into every state after each turn."""

    def inserted(best):
        for _, ((state, role), after) in itertools.product(range(4), SOUND.items()):
            if role != "s" and state in best:
                cost, letters = best[state]
                best[after] = min(best.get(after, (99_999, "")), (cost + 3, letters + "I"))
        return best

    best = {0: (0, "")}
    for symbol in symbols:
        after = {}
        for state, (cost, letters) in inserted(best).items():
            ways = [(state, 4, "D")]
            if symbol != "x":
                ways += [(to, 3 * symbol.isupper() + 3 * (role != symbol.lower()), "RK"[role == symbol.lower()]) for (at, role), to in SOUND.items() if at == state]
                ways = [w for w in ways if not (w[2] == "R" and w[0] == 1)]  # no turn becomes a system turn
            for to, more, letter in ways:
                after[to] = min(after.get(to, (99_999, "")), (cost + more, letters + letter))
        best = after
    best = inserted(best)
    return min(best[state] for state in (0, 3) if state in best)


def test_edits_are_the_cheapest_and_come_first_in_the_alphabet():
    rng = random.Random(1)
    every = ["".join(s) for n in range(5) for s in itertools.product("suaoxUA", repeat=n)]
    long = ["".join(rng.choice("suaoxSUAO") * rng.choice((1, 2, 3, 9, 40)) for _ in range(6)) for _ in range(150)]
    for symbols in every + long:
        runs = [(symbol, len(list(same))) for symbol, same in itertools.groupby(symbols)]
        assert cheapest_edits(runs) == _tried(symbols), symbols


def test_a_run_of_a_million_turns_is_unrolled():
    cost, audit = cheapest_edits([("u", 1_000_001)])
    assert len(audit) >= 1_000_001 and cost == 3 * 1_000_001 // 2 + 2


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "cut of"), (2, 5, "user", " \t"),
        (3, None, None, None), (3, 7, "tool", "Done!"),
        (None, 1, "system", "Be kind."),
    ]  # made-up turns, some of them damaged
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    return {r["conv_id"]: r.asDict() for r in repair_report(turns).collect()}


@pytest.mark.parametrize(
    ("conv_id", "numbers", "audit", "repaired"),
    [
        (1, (0, 0, 0, 0, 0, 0), "KK", "user:Hi.\nassistant:Yes?"),
        (2, (2, 1, 1, 1, 1, 11), "KDKD", "user:Hi.\nassistant:cut of"),
        (3, (0, 1, 0, 0, 1, 8), "DD", ""),
        (None, (0, 0, 0, 0, 0, 4), "D", ""),
    ],
)
def test_report_names_faults_edits_and_result(report, conv_id, numbers, audit, repaired):
    got = report[conv_id]
    assert tuple(got[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")) == numbers
    assert (got["audit"], got["repaired_sha256"]) == (audit, hashlib.sha256(repaired.encode()).hexdigest())


def test_no_turns_give_no_report(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
