"""Interactive queries over the serving table: search, listing, detail and history.

Single lookups filter first and then aggregate; pages are top-k plans
(``TakeOrderedAndProject``). Logged requests are answered in bulk as joins:
search terms are matched against the *distinct* searchable texts through an
n-gram equi-join (no cross product of terms and rows), each listing is
numbered with distributed positions, and every request picks its page by an
equi-join on (listing, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import money
from ledgerlake.operators.enrich import ENRICHED_CTE
from ledgerlake.functions.search import (
    ascii_fold,
    like_pattern_col,
    search_filter,
    strip_cnpj_punctuation,
)
from ledgerlake.operators.joins import join_checked
from ledgerlake.operators.ranking import number_rows
from ledgerlake.operators.reports import operator_totals

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 10
MAX_LIMIT = 100
# Rows before a page up to which it is cheapest to sort just those; later pages number the listing.
SHALLOW = 10_000

SEARCH_COLUMNS = ["reg_id", "year", "quarter", "cnpj", "legal_name", "state", "total"]
LISTING_COLUMNS = ["position", "reg_id", "cnpj", "legal_name", "state", "total"]

# Longest n-gram used to find candidate texts for a search term.
GRAM = 3


def search_rows(serving: DataFrame, q: str | None, field: str | None = None) -> DataFrame:
    """Serving rows whose searched field contains the term (LIKE rules)."""
    return serving.where(search_filter(q, field)).select(*SEARCH_COLUMNS)


def count_operators(serving: DataFrame, q: str | None, field: str | None = None) -> DataFrame:
    """Distinct non-null raw cnpj texts among the matching serving rows."""
    return serving.where(search_filter(q, field)).agg(
        F.count_distinct("cnpj").alias("operators")
    )


def approx_count_operators(
    serving: DataFrame, q: str | None, field: str | None = None, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of :func:`count_operators` (0 when nothing matches)."""
    return serving.where(search_filter(q, field)).agg(
        F.approx_count_distinct("cnpj", rsd).cast("double").alias("operators_estimate")
    )


def sort_mode(sort: str | None) -> str:
    """'desc' and 'asc' order by total; any other value orders by name."""
    return sort if sort in ("desc", "asc") else "name"


def _order(mode: str) -> list[Column]:
    if mode == "desc":
        return [F.desc("total"), F.asc("cnpj")]
    if mode == "asc":
        return [F.asc("total"), F.asc("cnpj")]
    return [F.asc_nulls_first("legal_name"), F.asc("cnpj")]


def valid_paging(page: int | None, limit: int | None) -> bool:
    p = DEFAULT_PAGE if page is None else page
    n = DEFAULT_LIMIT if limit is None else limit
    return p >= 1 and 1 <= n <= MAX_LIMIT


def list_operators(
    serving: DataFrame,
    page: int | None = DEFAULT_PAGE,
    limit: int | None = DEFAULT_LIMIT,
    q: str | None = None,
    field: str | None = None,
    sort: str | None = None,
) -> DataFrame:
    """One page of operators matching a search, totalled per raw cnpj and sorted.

    Invalid paging (page below 1, limit outside 1-100) returns no rows.
    """
    page = DEFAULT_PAGE if page is None else page
    limit = DEFAULT_LIMIT if limit is None else limit
    groups = operator_totals(serving.where(search_filter(q, field)))
    offset = (page - 1) * limit
    if not valid_paging(page, limit):
        return groups.where(F.lit(False)).select(
            F.lit(0).alias("position"), *LISTING_COLUMNS[1:]
        )
    if offset > SHALLOW:
        numbered = number_rows(groups, _order(sort_mode(sort))).where(F.col("position").between(offset + 1, offset + limit))
        return numbered.select(F.col("position").cast("int"), *LISTING_COLUMNS[1:]).orderBy("position")
    order = _order(sort_mode(sort))
    top = groups.orderBy(*order).offset(offset).limit(limit)
    # At most `limit` rows remain, so numbering them in one window is bounded.
    numbered = top.withColumn(
        "position", (F.lit(offset) + F.row_number().over(Window.orderBy(*order))).cast("int")
    )
    return numbered.select(*LISTING_COLUMNS)


def operator_listing(
    serving: DataFrame, q: str | None = None, field: str | None = None, sort: str | None = None
) -> DataFrame:
    """The full ordered listing with 1-based positions, numbered without one big task."""
    groups = operator_totals(serving.where(search_filter(q, field)))
    numbered = number_rows(groups, _order(sort_mode(sort)))
    return numbered.select(F.col("position").cast("int"), *LISTING_COLUMNS[1:])


def operator_detail(serving: DataFrame, cnpj: str) -> DataFrame:
    """One operator by exact raw cnpj text: attributes of the lowest reg_id, all-period total."""
    return operator_totals(serving.where(F.col("cnpj") == F.lit(cnpj))).select(
        "reg_id", "cnpj", "legal_name", "state", "category", "total"
    )


def operator_history(serving: DataFrame, cnpj: str) -> DataFrame:
    """One operator's expense per quarter, oldest first, by exact raw cnpj text."""
    return history_table(serving.where(F.col("cnpj") == F.lit(cnpj))).drop("cnpj").orderBy(
        F.asc_nulls_first("year"), "quarter", "period_label"
    )


def history_table(serving: DataFrame) -> DataFrame:
    """Expense per raw cnpj and quarter (registrations sharing a cnpj add up)."""
    return serving.groupBy("cnpj", "year", "quarter", "period_label").agg(
        money(F.sum("total")).alias("amount")
    )


# --- Logged requests -----------------------------------------------------------


def requested_paging() -> tuple[Column, Column, Column]:
    """Page and page size of a logged request with defaults applied, and whether they are valid."""
    page = F.coalesce(F.col("page"), F.lit(DEFAULT_PAGE)).cast("bigint")
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_LIMIT)).cast("bigint")
    return page, size, (page >= 1) & (size >= 1) & (size <= MAX_LIMIT)


def normalized_list_requests(requests: DataFrame) -> DataFrame:
    """List requests with defaults applied, validity, sort mode and search target."""
    lst = requests.where(F.col("endpoint") == "list")
    page, size, valid = requested_paging()
    field = F.coalesce(F.col("field"), F.lit("razao"))
    target = (
        F.when(field.isin("razao", "geral"), F.lit("name"))
        .when(field == "cnpj", F.lit("cnpj"))
        .when(field == "uf", F.lit("state"))
        .when(field == "registro", F.lit("reg"))
    )
    raw_term = F.when(target == "cnpj", strip_cnpj_punctuation("q")).otherwise(F.col("q"))
    has_term = target.isNotNull() & F.coalesce(raw_term != "", F.lit(False))
    mode = F.when(F.col("sort").isin("desc", "asc"), F.col("sort")).otherwise(F.lit("name"))
    return lst.select(
        "request_id",
        page.alias("page_n"),
        size.alias("size_n"),
        valid.alias("valid"),
        F.when(has_term, target).otherwise(F.lit("all")).alias("target"),
        F.when(has_term, ascii_fold(raw_term)).otherwise(F.lit("")).alias("term"),
        mode.alias("mode"),
    )


def invalid_list_requests(requests: DataFrame) -> DataFrame:
    """List requests with out-of-range paging, with the failing parameter."""
    norm = normalized_list_requests(requests)
    reason = F.when(F.col("page_n") < 1, F.lit("page")).otherwise(F.lit("page_size"))
    return norm.where(~F.col("valid")).select("request_id", reason.alias("reason"))


def _searchable_texts(serving: DataFrame) -> DataFrame:
    """Distinct (target, text) pairs the searches look in, with ASCII-folded text."""
    cols = {
        "name": F.col("legal_name"),
        "cnpj": strip_cnpj_punctuation("cnpj"),
        "state": F.col("state"),
        "reg": F.col("reg_id"),
    }
    parts = [
        serving.select(F.lit(t).alias("target"), c.alias("text")).where(F.col("text").isNotNull())
        for t, c in cols.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().withColumn("folded", ascii_fold("text"))


def _term_grams(specs: DataFrame) -> DataFrame:
    """For each (target, term): one literal n-gram that every match must contain.

    The gram is the start of the longest literal fragment between wildcards,
    at most GRAM characters; a term of wildcards only uses the empty gram.
    """
    frags = F.split(F.col("term"), "[%_]")
    longest = F.aggregate(
        frags,
        F.lit(""),
        lambda acc, x: F.when(F.char_length(x) > F.char_length(acc), x).otherwise(acc),
    )
    gram = F.substring(longest, 1, GRAM)
    return specs.select("target", "term", gram.alias("gram"), F.char_length(gram).alias("n"))


def _grams_of_length(folded: Column, length: Column, n: int) -> Column:
    """Array of (n, gram) structs for every length-n substring of ``folded``."""
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(length - (n - 1), F.lit(1))),
        lambda s: s + (n - 1) <= length,
    )
    return F.transform(
        starts, lambda s: F.struct(F.lit(n).alias("n"), F.substring(folded, s, n).alias("gram"))
    )


def _text_grams(texts: DataFrame) -> DataFrame:
    """Every distinct n-gram (n = 0..GRAM) of each folded searchable text."""
    folded = F.col("folded")
    length = F.char_length(folded)
    grams = [F.array(F.struct(F.lit(0).alias("n"), F.lit("").alias("gram")))]
    grams += [_grams_of_length(folded, length, n) for n in range(1, GRAM + 1)]
    exploded = texts.select(
        "target", "text", "folded", F.explode(F.array_distinct(F.concat(*grams))).alias("g")
    )
    return exploded.select("target", "text", "folded", "g.n", "g.gram")


def match_terms(serving: DataFrame, specs: DataFrame) -> DataFrame:
    """Pairs (target, term, text) where the text contains the term under LIKE rules.

    Candidates come from an equi-join on (target, n, gram); the LIKE test then
    confirms each candidate. Only distinct texts are matched, not rows.
    """
    grams = _term_grams(specs)
    texts = _text_grams(_searchable_texts(serving))
    cand = texts.join(grams, ["target", "n", "gram"], "inner")
    pattern = like_pattern_col(F.col("term"))
    confirmed = cand.where(F.like(F.col("folded"), pattern))
    return confirmed.select("target", "term", "text").distinct()


def _target_text(target: str) -> Column:
    return {
        "name": F.col("legal_name"),
        "cnpj": strip_cnpj_punctuation("cnpj"),
        "state": F.col("state"),
        "reg": F.col("reg_id"),
    }[target]


def _rows_per_spec(serving: DataFrame, specs: DataFrame) -> DataFrame:
    """Serving rows matching each requested (target, term); 'all' keeps every row."""
    # Quarters are summed first, so that each term repeats an operator once, not once per quarter.
    base = serving.groupBy("reg_id", "cnpj", "legal_name", "state").agg(F.sum("total").alias("total"))
    searched = specs.where(F.col("target") != "all")
    matched = match_terms(serving, searched)
    per_target = []
    for t in ("name", "cnpj", "state", "reg"):
        rows = base.withColumn("text", _target_text(t)).withColumn("target", F.lit(t))
        per_target.append(rows.join(matched.where(F.col("target") == t), ["target", "text"], "inner"))
    rows = per_target[0]
    for p in per_target[1:]:
        rows = rows.unionByName(p)
    everything = base.withColumns({"target": F.lit("all"), "term": F.lit("")}).join(
        specs.where(F.col("target") == "all").select("target", "term").distinct(),
        ["target", "term"],
        "left_semi",
    )
    return rows.drop("text").unionByName(everything)


LISTING_KEY = ["target", "term", "mode"]


def list_request_totals(serving: DataFrame, requests: DataFrame) -> DataFrame:
    """The paging record of every valid logged list request, with the number of matching tax ids.

    Requests for an unknown field have none.
    """
    known = requests.where("field is null or field in ('razao', 'geral', 'cnpj', 'uf', 'registro')")
    norm = normalized_list_requests(known).where("valid")
    specs = norm.select("target", "term").distinct()
    found = _rows_per_spec(serving, specs).groupBy("target", "term").agg(F.count_distinct("cnpj").alias("total"))
    sorts = requests.select("request_id", "sort")
    return (
        norm.join(found, ["target", "term"], "left")
        .join(sorts, "request_id")
        .select(
            "request_id",
            F.col("page_n").cast("int").alias("page"),
            F.col("size_n").cast("int").alias("page_size"),
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
            "sort",
        )
    )


def answer_list_requests(serving: DataFrame, requests: DataFrame) -> DataFrame:
    """Every valid logged list request answered with its page of operators.

    One row per (request_id, position); empty and invalid pages give none. A
    listing is one (target, term, sort mode); requests sharing it share its
    numbering, and each request expands only to the positions of its page.
    """
    norm = normalized_list_requests(requests).where("valid")
    listings = norm.select(*LISTING_KEY).distinct()
    specs = listings.select("target", "term").distinct()

    rows = _rows_per_spec(serving, specs)
    groups = rows.groupBy("target", "term", "cnpj").agg(
        money(F.sum("total")).alias("total"),
        F.min(F.struct("reg_id", "legal_name", "state")).alias("first"),
    ).select(
        "target",
        "term",
        "cnpj",
        "total",
        F.col("first.reg_id").alias("reg_id"),
        F.col("first.legal_name").alias("legal_name"),
        F.col("first.state").alias("state"),
    )
    per_listing = groups.join(listings, ["target", "term"], "inner")
    mode = F.col("mode")
    keyed = per_listing.withColumns(
        {
            "_k1": F.when(mode == "desc", -F.col("total")).when(mode == "asc", F.col("total")),
            "_k2null": (mode == "name") & F.col("legal_name").isNull(),
            "_k2": F.when(mode == "name", F.col("legal_name")),
        }
    )
    numbered = number_rows(
        keyed,
        [F.asc("_k1"), F.desc("_k2null"), F.asc("_k2"), F.asc("cnpj")],
        groups=LISTING_KEY,
    )
    sizes = numbered.groupBy(*LISTING_KEY).agg(F.count(F.lit(1)).alias("groups"))

    # Requests with the same listing and paging share one page: answer each
    # distinct page once, then hand it to its requests. A popular page is a
    # hot key, so the page answers are broadcast when their size allows it.
    page_key = [*LISTING_KEY, "page_n", "size_n"]
    pages = join_checked(norm.select(*page_key).distinct(), sizes, LISTING_KEY, "inner")
    first = (F.col("page_n") - 1) * F.col("size_n") + 1
    last = F.least(F.col("page_n") * F.col("size_n"), F.col("groups"))
    wanted = pages.where(first <= last).select(
        *page_key, F.explode(F.sequence(first, last)).alias("position")
    )
    page_rows = wanted.join(numbered, [*LISTING_KEY, "position"], "inner").select(
        *page_key, "position", "reg_id", "cnpj", "legal_name", "state", "total"
    )
    answered = join_checked(norm.select("request_id", *page_key), page_rows, page_key, "inner")
    return answered.select(
        "request_id",
        F.col("position").cast("int"),
        "reg_id",
        "cnpj",
        "legal_name",
        "state",
        "total",
    )


def answer_detail_requests(serving: DataFrame, requests: DataFrame) -> DataFrame:
    """Every logged detail request with the operator found by exact cnpj text, or not."""
    det = requests.where(F.col("endpoint") == "detail").select("request_id", "cnpj")
    details = operator_totals(serving).select(
        "cnpj", "reg_id", "legal_name", "state", "category", "total"
    )
    joined = join_checked(det, details, "cnpj", "left")
    return joined.select(
        "request_id",
        "cnpj",
        F.col("reg_id").isNotNull().alias("found"),
        "reg_id",
        "legal_name",
        "state",
        "category",
        "total",
    )


def answer_history_requests(serving: DataFrame, requests: DataFrame) -> DataFrame:
    """Every logged history request with the operator's quarterly series."""
    hist = requests.where(F.col("endpoint") == "history").select("request_id", "cnpj")
    return join_checked(hist, history_table(serving), "cnpj", "inner").select(
        "request_id", "year", "quarter", "period_label", "amount"
    )


def top_operator_cnpj(serving: DataFrame) -> DataFrame:
    """A one-row frame holding the raw cnpj with the largest all-period total."""
    return operator_totals(serving).orderBy(F.desc("total"), F.asc("cnpj")).limit(1).select("cnpj")


def detail_for(serving: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`operator_detail` for every cnpj in ``keys`` (a frame with a cnpj column)."""
    picked = join_checked(serving, keys.select("cnpj"), "cnpj", "left_semi")
    return operator_totals(picked).select("reg_id", "cnpj", "legal_name", "state", "category", "total")


def history_for(serving: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`operator_history` for every cnpj in ``keys``."""
    picked = join_checked(serving, keys.select("cnpj"), "cnpj", "left_semi")
    return history_table(picked).drop("cnpj").orderBy(F.asc_nulls_first("year"), "quarter")



# Reference SQL (DuckDB) over views ledger_lines, operator_registry and api_requests.

_UP = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOW = "abcdefghijklmnopqrstuvwxyz"


def _like_sql(text: str, term: str) -> str:
    return (
        f"translate({text}, '{_UP}', '{_LOW}') LIKE "
        f"'%' || replace({term}, '\\', '\\\\') || '%' ESCAPE '\\'"
    )


SEARCH_ALL_SQL = f"""WITH {ENRICHED_CTE}
SELECT reg_id, year, quarter, cnpj, legal_name, state, total FROM serving"""

COUNT_OPERATORS_ALL_SQL = f"""WITH {ENRICHED_CTE}
SELECT count(DISTINCT cnpj) AS operators FROM serving"""

_GROUPS_CTE = """
groups AS (
  SELECT cnpj, CAST(sum(total) AS DECIMAL(18,2)) AS total,
         arg_min(reg_id, reg_id) AS reg_id, arg_min(legal_name, reg_id) AS legal_name,
         arg_min(state, reg_id) AS state, arg_min(category, reg_id) AS category
  FROM serving GROUP BY cnpj
)"""

OPERATOR_LISTING_EXPORT_SQL = f"""WITH {ENRICHED_CTE}, {_GROUPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY legal_name COLLATE "C" NULLS FIRST, cnpj COLLATE "C")
            AS INTEGER) AS position, reg_id, cnpj, legal_name, state, total
FROM groups"""

LIST_OPERATORS_SQL = f"""WITH {ENRICHED_CTE}, {_GROUPS_CTE},
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY legal_name COLLATE "C" NULLS FIRST, cnpj COLLATE "C")
              AS INTEGER) AS position, reg_id, cnpj, legal_name, state, total
  FROM groups
)
SELECT * FROM numbered WHERE position BETWEEN 1 AND {DEFAULT_LIMIT}"""

_TOP_CNPJ = "(SELECT cnpj FROM groups ORDER BY total DESC, cnpj COLLATE \"C\" LIMIT 1)"

OPERATOR_DETAIL_TOP_SQL = f"""WITH {ENRICHED_CTE}, {_GROUPS_CTE}
SELECT reg_id, cnpj, legal_name, state, category, total FROM groups WHERE cnpj = {_TOP_CNPJ}"""

OPERATOR_HISTORY_TOP_SQL = f"""WITH {ENRICHED_CTE}, {_GROUPS_CTE}
SELECT year, quarter, period_label, CAST(sum(total) AS DECIMAL(18,2)) AS amount
FROM serving WHERE cnpj = {_TOP_CNPJ}
GROUP BY year, quarter, period_label"""

BATCH_DETAIL_REQUESTS_SQL = f"""WITH {ENRICHED_CTE}, {_GROUPS_CTE}
SELECT r.request_id, r.cnpj, g.reg_id IS NOT NULL AS found, g.reg_id, g.legal_name, g.state,
       g.category, g.total
FROM api_requests r LEFT JOIN groups g ON g.cnpj = r.cnpj
WHERE r.endpoint = 'detail'"""

BATCH_HISTORY_REQUESTS_SQL = f"""WITH {ENRICHED_CTE},
hist AS (
  SELECT cnpj, year, quarter, period_label, CAST(sum(total) AS DECIMAL(18,2)) AS amount
  FROM serving GROUP BY cnpj, year, quarter, period_label
)
SELECT r.request_id, h.year, h.quarter, h.period_label, h.amount
FROM api_requests r JOIN hist h ON h.cnpj = r.cnpj
WHERE r.endpoint = 'history'"""

_REQ_CTE = """
req AS (
  SELECT request_id,
         CAST(coalesce(page, 1) AS BIGINT) AS p, CAST(coalesce(page_size, 10) AS BIGINT) AS n,
         coalesce(field, 'razao') AS f, q,
         CASE WHEN sort IN ('desc', 'asc') THEN sort ELSE 'name' END AS mode
  FROM api_requests WHERE endpoint = 'list'
)"""

INVALID_REQUESTS_SQL = f"""WITH {_REQ_CTE}
SELECT request_id, CASE WHEN p < 1 THEN 'page' ELSE 'page_size' END AS reason
FROM req WHERE NOT (p >= 1 AND n BETWEEN 1 AND 100)"""

BATCH_LIST_REQUESTS_SQL = f"""WITH {ENRICHED_CTE}, {_REQ_CTE},
norm AS (
  SELECT request_id, p, n, mode,
         CASE WHEN f IN ('razao', 'geral') THEN 'name' WHEN f = 'cnpj' THEN 'cnpj'
              WHEN f = 'uf' THEN 'state' WHEN f = 'registro' THEN 'reg' END AS target,
         CASE WHEN f = 'cnpj' THEN translate(q, './-', '') ELSE q END AS raw_term
  FROM req WHERE p >= 1 AND n BETWEEN 1 AND 100
),
spec AS (
  SELECT request_id, p, n, mode,
         CASE WHEN target IS NOT NULL AND coalesce(raw_term, '') <> '' THEN target ELSE 'all' END
           AS target,
         CASE WHEN target IS NOT NULL AND coalesce(raw_term, '') <> ''
              THEN translate(raw_term, '{_UP}', '{_LOW}') ELSE '' END AS term
  FROM norm
),
listings AS (SELECT DISTINCT target, term, mode FROM spec),
matched AS (
  SELECT l.target, l.term, l.mode, s.reg_id, s.cnpj, s.legal_name, s.state, s.total
  FROM listings l JOIN serving s ON
       l.target = 'all'
    OR (l.target = 'name' AND coalesce({_like_sql('s.legal_name', 'l.term')}, false))
    OR (l.target = 'cnpj' AND coalesce({_like_sql("translate(s.cnpj, './-', '')", 'l.term')}, false))
    OR (l.target = 'state' AND coalesce({_like_sql('s.state', 'l.term')}, false))
    OR (l.target = 'reg' AND coalesce({_like_sql('s.reg_id', 'l.term')}, false))
),
groups AS (
  SELECT target, term, mode, cnpj, CAST(sum(total) AS DECIMAL(18,2)) AS total,
         arg_min(reg_id, reg_id) AS reg_id, arg_min(legal_name, reg_id) AS legal_name,
         arg_min(state, reg_id) AS state
  FROM matched GROUP BY target, term, mode, cnpj
),
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY target, term, mode
    ORDER BY CASE mode WHEN 'desc' THEN -total WHEN 'asc' THEN total END,
             CASE WHEN mode = 'name' THEN legal_name END COLLATE "C" NULLS FIRST,
             cnpj COLLATE "C") AS position
  FROM groups
)
SELECT s.request_id, CAST(g.position AS INTEGER) AS position, g.reg_id, g.cnpj, g.legal_name,
       g.state, g.total
FROM spec s JOIN numbered g USING (target, term, mode)
WHERE g.position BETWEEN (s.p - 1) * s.n + 1 AND s.p * s.n"""

REQUEST_RATES_SQL = """
SELECT date_trunc('hour', requested_at) AS hour, endpoint, count(*) AS requests,
       count(*) FILTER (endpoint = 'list' AND (page < 1 OR page_size NOT BETWEEN 1 AND 100)) AS invalid
FROM api_requests GROUP BY ALL
"""
