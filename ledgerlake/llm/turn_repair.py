"""Repair of damaged conversations at the lowest cost, with an audit of every edit.

A sound conversation is an optional system turn and then user and assistant turns
in pairs, or nothing. Each turn is kept, given another role or deleted, and empty
turns may be inserted. What an edit costs depends only on the turn's role and
fault, so a conversation is reduced to a string of such symbols.

The cheapest way from one state of the conversation to another across a turn is a
small min-plus matrix. Equal symbols in a row form a run, and the matrix of a run
is put together from powers of two that are computed once. Going backwards over
the runs gives the cost of every state at their borders; going forwards then
spells out the edits, halving each run in the same way.

The plan needs one character for each turn. Texts are only streamed past it, so a
conversation of any length can be repaired by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
UNFINISHED = 3  # extra cost of a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}

# States are what came last: nothing, a system, a user or an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
PAIRED = ("u", "u", "a", "u")  # the role that an inserted or changed turn gets
SOUND_ENDS = (0, 3)

# Symbols: the role's initial (o: another role), upper case if truncated; x must be deleted.
MUST_DELETE = "x"
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
CACHED = 10  # longer runs than two to this power are put together from remembered halves

Costs = tuple[float, ...]


def row_edits(symbol: str, state: int) -> Iterator[tuple[str, float, int]]:
    """The ways to deal with a turn: edit, cost and next state, in order of the edits' letters."""
    yield DELETE, COSTS[DELETE], state
    if symbol != MUST_DELETE:
        stays = UNFINISHED * symbol.isupper()
        if symbol.lower() in FOLLOWS[state]:
            yield KEEP, COSTS[KEEP] + stays, FOLLOWS[state][symbol.lower()]
        yield REROLE, COSTS[REROLE] + stays, FOLLOWS[state][PAIRED[state]]


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least cost between any two states over two to the power of ``k`` turns of one symbol."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(a + row[j] for a, row in zip(costs, half)) for j in range(4)) for costs in half)
    matrix = []
    for start in range(4):
        costs, state, inserted = [float("inf")] * 4, start, 0
        for _ in range(3):  # after two insertions the states repeat
            for _, cost, after in row_edits(symbol, state):
                costs[after] = min(costs[after], inserted + cost)
            state, inserted = FOLLOWS[state][PAIRED[state]], inserted + COSTS[INSERT]
        matrix.append(tuple(costs))
    return tuple(matrix)


def before(symbol: str, k: int, after: Costs) -> Costs:
    """Costs to the end for each state before the turns, from those after them."""
    return tuple(min(a + b for a, b in zip(costs, after)) for costs in power(symbol, k))


def _turn(symbol: str, state: int, after: Costs) -> tuple[str, int]:
    """The first of the cheapest edits for one turn, with insertions before it."""
    left, letters = before(symbol, 0, after), ""
    while True:
        ways = [(edit, cost + after[to], to) for edit, cost, to in row_edits(symbol, state)]
        inserted = FOLLOWS[state][PAIRED[state]]
        ways.append((INSERT, COSTS[INSERT] + left[inserted], inserted))
        edit, _, to = min(w for w in ways if w[1] == left[state])
        letters, state = letters + edit, to
        if edit != INSERT:
            return letters, state


def _unrolled(symbol: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    """Edits of two to the power of ``k`` turns of one symbol, and the state they lead to."""
    if not k:
        return _turn(symbol, state, after)
    least = min(after)
    spell = _remembered if k <= CACHED + 1 else _unrolled
    after = tuple(c - least for c in after)
    first, state = spell(symbol, k - 1, state, before(symbol, k - 1, after))
    second, state = spell(symbol, k - 1, state, after)
    return first + second, state


@lru_cache(maxsize=4096)
def _remembered(symbol: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    return _unrolled(symbol, k, state, after)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost of repairing a conversation given as runs (symbol, length), and its edits.

    Of equally cheap ways, the one whose letters come first in the alphabet.
    """
    after = []
    for state in range(4):
        cost = 0
        while state not in SOUND_ENDS:
            state, cost = FOLLOWS[state][PAIRED[state]], cost + COSTS[INSERT]
        after.append(cost)
    costs, steps = tuple(after), []
    for symbol, n in reversed(runs):
        for k in range(n.bit_length()):
            if n >> k & 1:
                steps.append((symbol, k, costs))
                costs = before(symbol, k, costs)
    state, letters = 0, []
    for symbol, k, later in reversed(steps):
        part, state = _unrolled(symbol, k, state, later)
        letters.append(part)
    while state not in SOUND_ENDS:
        state = FOLLOWS[state][PAIRED[state]]
        letters.append(INSERT)
    return int(costs[0]), "".join(letters)


PLAN = {
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
}
FAULTS = ("blank", "duplicate", "truncated")
REPAIRED = {"conv_id": pa.int64(), "position": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in columns.items())


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan for each conversation, whose turns follow each other."""
    now, runs, last, first, distinct = None, [], None, None, 0

    def closed() -> list[dict]:
        if now is None:
            return []
        now["gaps"] = last - first + 1 - distinct if distinct else 0
        now["cost"], now["audit"] = cheapest_edits([(s, n) for s, n in runs])
        return [now]

    for batch in batches:
        done, rows = [], zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")))
        for conv_id, turn, initial, fault in rows:
            if now is None or conv_id != now["conv_id"]:
                done += closed()
                now, runs, last, first, distinct, role = dict.fromkeys(PLAN, 0) | {"conv_id": conv_id}, [], None, None, 0, None
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if role is not None:
                now["illegal"] += role + initial not in ("su", "ua", "au")
            role = initial
            symbol = initial if initial in ("s", "u", "a") else "o"
            if fault:
                now[fault] += 1
                symbol = symbol.upper() if fault == "truncated" else MUST_DELETE
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
        yield pa.RecordBatch.from_pylist(done, pa.schema(PLAN))
    yield pa.RecordBatch.from_pylist(closed(), pa.schema(PLAN))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's plan, which stands before its turns."""
    audit, at, state, conversation = "", 0, 0, None

    def inserted() -> Iterator[dict]:
        nonlocal at, state
        while at < len(audit) and audit[at] == INSERT:
            yield {"conv_id": conversation, "position": at, "edit": INSERT, "role": ROLES[PAIRED[state]], "text": ""}
            at, state = at + 1, FOLLOWS[state][PAIRED[state]]

    for batch in batches:
        out = []
        for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
            if not is_turn:
                out += inserted()
                audit, at, state, conversation = text, 0, 0, conv_id
                continue
            out += inserted()
            edit = audit[at]
            if edit == DELETE:
                role = text = None
            else:
                role = ROLES[PAIRED[state]] if edit == REROLE else role
                state = FOLLOWS[state][role[:1]]
            out.append({"conv_id": conv_id, "position": at, "edit": edit, "role": role, "text": text})
            at += 1
        yield pa.RecordBatch.from_pylist(out, pa.schema(REPAIRED))
    yield pa.RecordBatch.from_pylist(list(inserted()), pa.schema(REPAIRED))


def _cells(turns: DataFrame) -> DataFrame:
    filled = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in turns (conv_id, turn, role, text).

    Returns conv_id; gaps, the turn numbers missing between the first and the last;
    blank, duplicate and truncated, how many turns have that as their first fault (no
    text; role and text seen before; no sentence end); illegal, the neighbours whose
    roles may not follow each other; cost, and audit, a letter for each edit. Turns of
    one number are taken by role and text, those without a number first. Null roles
    and texts count as one space; turns without a conversation form one of their own.
    An empty table gives an empty result, and other columns are ignored.
    """
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(F.length(bare) == 0, "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )
    # Windows and plans all work on whole conversations, so their turns are shuffled once.
    ordered = (
        _cells(turns).repartition("conv_id").withColumn("copy", F.row_number().over(copies)).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    )
    return ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault")).mapInArrow(_plans, _ddl(PLAN))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Carry out ``plans`` (see ``plan_repairs``) on the same turns.

    Returns a row for each edit: conv_id, position, edit and the turn's role and text
    after it, null if it was deleted. The edits of a conversation follow each other in
    one partition, in order.
    """
    plan = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = plan.union(_cells(turns).select("conv_id", F.lit(True), "turn", "role", "text"))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.mapInArrow(_edited, _ddl(REPAIRED))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"repaired": pa.int64(), "repaired_sha256": pa.string()})
    started, now, digest, filled = False, None, hashlib.sha256(), False
    for batch in batches:
        done = []
        for conv_id, rows in groupby(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))), lambda r: r[0]):
            if not started or conv_id != now:
                done += [{"repaired": now, "repaired_sha256": digest.hexdigest()}] * started
                started, now, digest, filled = True, conv_id, hashlib.sha256(), False
            for _, role, text in rows:
                if role is not None:
                    digest.update(("\n" * filled + f"{role}:{text}").encode())
                    filled = True
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist([{"repaired": now, "repaired_sha256": digest.hexdigest()}] * started, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of every conversation and repaired_sha256, the digest of its repaired lines ``role:text``."""
    plans = stored(plan_repairs(turns), "repairs")
    digests = repaired_turns(turns, plans).mapInArrow(_digests, "repaired long, repaired_sha256 string")
    return plans.join(digests, F.expr("conv_id <=> repaired")).drop("repaired")
