"""Search, counting and paging checked against a brute-force Python version."""

import re
from collections import defaultdict

import pytest

from ledgerlake.operators import reports as P
from ledgerlake.operators import search as Q
from ledgerlake.plans import common as C

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FOLD = str.maketrans(UPPER, UPPER.lower())


def like_contains(text, term):
    # LIKE '%term%': '%' any run, '_' one character, everything else literal.
    if text is None:
        return False
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.translate(FOLD))
    return re.search(pattern, text.translate(FOLD), re.DOTALL) is not None


def brute_filter(rows, q, field):
    field = field or "razao"
    if q is None or q == "":
        return rows
    if field == "cnpj":
        term = q.translate(str.maketrans("", "", "./-"))
        if term == "":
            return rows
        return [r for r in rows if like_contains(r["cnpj"].translate(str.maketrans("", "", "./-")), term)]
    col = {"razao": "legal_name", "geral": "legal_name", "uf": "state", "registro": "reg_id"}[field]
    return [r for r in rows if like_contains(r[col], q)]


def brute_groups(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["cnpj"]].append(r)
    out = []
    for cnpj, rs in groups.items():
        first = min(rs, key=lambda r: r["reg_id"])
        out.append((cnpj, first["reg_id"], first["legal_name"], first["state"], sum(r["total"] for r in rs)))
    return out


def brute_order(groups, sort):
    if sort == "desc":
        return sorted(groups, key=lambda g: (-g[4], g[0]))
    if sort == "asc":
        return sorted(groups, key=lambda g: (g[4], g[0]))
    return sorted(groups, key=lambda g: (g[2] is not None, (g[2] or "").encode(), g[0].encode()))


TERMS = [
    ("saude", "razao"),
    ("SAÚDE", "geral"),
    ("saúde", "razao"),
    ("%", "razao"),
    ("a_a", "razao"),
    ("\\", "razao"),
    ("  ", "razao"),
    ("10.000.0", "cnpj"),
    ("./-", "cnpj"),
    ("s", "uf"),
    ("Sp", "uf"),
    ("0001", "registro"),
    ("zzzz-nothing", "razao"),
    (None, None),
]


@pytest.fixture(scope="module")
def serving(spark, odd_dir):
    return C.serving_checkpointed(spark, odd_dir)


@pytest.fixture(scope="module")
def rows(serving):
    return [r.asDict() for r in serving.collect()]


@pytest.mark.parametrize("q, field", TERMS)
def test_search_and_count(serving, rows, q, field):
    got = sorted((r.reg_id, r.year or 0, r.quarter) for r in Q.search_rows(serving, q, field).collect())
    want = sorted((r["reg_id"], r["year"] or 0, r["quarter"]) for r in brute_filter(rows, q, field))
    assert got == want
    count = Q.count_operators(serving, q, field).first().operators
    assert count == len({r["cnpj"] for r in brute_filter(rows, q, field)})
    estimate = Q.approx_count_operators(serving, q, field).first().operators_estimate
    assert abs(estimate - count) <= 0.05 * count


@pytest.mark.parametrize("sort", [None, "desc", "asc", "DESC"])
def test_pages_concatenate_to_the_listing(serving, rows, sort):
    want = brute_order(brute_groups(rows), sort)
    listing = sorted(Q.operator_listing(serving, sort=sort).collect(), key=lambda r: r.position)
    assert [r.cnpj for r in listing] == [g[0] for g in want]
    assert [r.position for r in listing] == list(range(1, len(want) + 1))
    pages = []
    for page in range(1, len(want) // 7 + 3):
        pages += sorted(Q.list_operators(serving, page, 7, sort=sort).collect(), key=lambda r: r.position)
    assert [r.cnpj for r in pages] == [g[0] for g in want]


def test_invalid_paging_returns_nothing(serving):
    assert Q.list_operators(serving, 0, 10).count() == 0
    assert Q.list_operators(serving, 1, 101).count() == 0
    assert Q.list_operators(serving, 1, 0).count() == 0


def test_bulk_answers_equal_single_calls(spark, serving, rows):
    # Made-up request log covering wildcards, defaults and invalid paging.
    reqs = [
        (1, "list", "saude", "razao", 1, 5, "desc", None),
        (2, "list", None, None, None, None, None, None),
        (3, "list", "s", "uf", 2, 3, "asc", None),
        (4, "list", "%", "geral", 1, 100, "nome", None),
        (5, "list", "10.000", "cnpj", 1, 10, None, None),
        (6, "list", "x", "razao", 0, 10, None, None),
        (7, "list", "saude", "razao", 1, 5, "desc", None),
        (8, "list", "", "registro", 3, 2, "desc", None),
        (9, "detail", None, None, None, None, None, rows[0]["cnpj"]),
    ]
    df = spark.createDataFrame(
        reqs, "request_id long, endpoint string, q string, field string, page int, page_size int, sort string, cnpj string"
    )
    got = sorted(tuple(r) for r in Q.answer_list_requests(serving, df).collect())
    want = []
    for rid, ep, q, field, page, size, sort, _ in reqs:
        if ep != "list":
            continue
        page = 1 if page is None else page
        size = 10 if size is None else size
        if page < 1 or not 1 <= size <= 100:
            continue
        ordered = brute_order(brute_groups(brute_filter(rows, q, field)), sort)
        for pos in range((page - 1) * size + 1, min(page * size, len(ordered)) + 1):
            g = ordered[pos - 1]
            want.append((rid, pos, g[1], g[0], g[2], g[3], g[4]))
    assert got == sorted(want)
    invalid = sorted(tuple(r) for r in Q.invalid_list_requests(df).collect())
    assert invalid == [(6, "page")]


def test_dashboard_lists_follow_the_rankings(serving):
    summary = P.dashboard_summary(serving).first()
    tops = P.top_operators(serving).orderBy("rank").collect()
    assert [(t.legal_name, t.cnpj, t.total) for t in summary.top_operators] == [
        (t.legal_name, t.cnpj, t.total) for t in tops
    ]
    states = P.top_states(serving).orderBy("rank").collect()
    assert [(s.state, s.total) for s in summary.top_states] == [(s.state, s.total) for s in states]


def test_dashboard_on_empty_serving(spark, serving):
    summary = P.dashboard_summary(serving.limit(0)).first()
    assert summary.total == 0 and summary.mean == 0
    assert summary.top_operators == [] and summary.top_states == []


def test_page_far_beyond_the_listing_is_empty(serving):
    assert Q.list_operators(serving, 10**9, 100).count() == 0
    assert Q.list_operators(serving, 1000, 10).count() == 0
