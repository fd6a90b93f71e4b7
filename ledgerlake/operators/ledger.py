"""Ledger-line jobs: distinct lines, cleaned cells, period files and per-file totals.

A ledger line is identified by ``(source_file, line_no)``; the landed table
may hold exact copies of a line, which count once. Every job filters and
projects before it removes copies, so the one shuffle on the line key moves
only the columns it needs, and the per-file aggregation runs map-side first so
that a hot operator or a huge file is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ids import clean_registration_id
from ledgerlake.functions.money import MONEY, WIDE_MONEY, parse_brl_amount
from ledgerlake.functions.periods import (
    is_period_folder,
    quarter_from_folder,
    quarter_start_date,
    year_from_folder,
)
from ledgerlake.operators.joins import join_checked

LINE_KEY = ["source_file", "line_no"]
EXPENSE_PREFIX = "4"
CSV_SUFFIXES = (".csv", ".CSV")
LINES_PER_TASK = 1_000_000  # lines among which one task looks for copies


def without_copies(lines: DataFrame) -> DataFrame:
    """Distinct rows of ledger lines, with a task for each ``LINES_PER_TASK`` of them.

    Copies are so rare that looking for them before the shuffle would only fill memory
    with nearly every line of an input split. Reads ``lines`` once more, to count them.
    """
    return lines.repartition(1 + lines.count() // LINES_PER_TASK, *LINE_KEY).distinct()


def distinct_lines(ledger: DataFrame, *cols: str) -> DataFrame:
    """One row per ledger line with the requested columns; copies count once.

    Copies of a line are identical in every column, so removing duplicates of
    the projected columns equals keeping one row per (source_file, line_no).
    """
    return without_copies(ledger.select(*LINE_KEY, *cols))


def is_expense_account(account="account", prefix: str = EXPENSE_PREFIX):
    """Accounts that book expenses start with '4'; the code is not trimmed.

    A null account gives null, which a filter treats as false; the plain
    prefix test is pushed down to the Parquet scan.
    """
    a = F.col(account) if isinstance(account, str) else account
    return a.startswith(prefix)


def is_csv_file(path="source_file"):
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(CSV_SUFFIXES[0]) | p.endswith(CSV_SUFFIXES[1])


def amounts(ledger: DataFrame) -> DataFrame:
    """Every line's closing balance parsed as money."""
    return distinct_lines(ledger, "amount_text").withColumn(
        "amount", parse_brl_amount("amount_text")
    )


def registration_ids(ledger: DataFrame) -> DataFrame:
    """Every line's raw registration id and its cleaned text form."""
    return distinct_lines(ledger, "reg_id").withColumn(
        "reg_clean", clean_registration_id("reg_id")
    )


def expense_lines(ledger: DataFrame, prefix: str = EXPENSE_PREFIX) -> DataFrame:
    """Lines whose account code starts with the expense prefix."""
    return distinct_lines(ledger.where(is_expense_account("account", prefix)), "account")


def period_files(ledger: DataFrame) -> DataFrame:
    """CSV files ('.csv' or '.CSV') in period folders, with their distinct line count."""
    files = ledger.where(is_csv_file("source_file") & is_period_folder("folder"))
    lines = without_copies(files.select(*LINE_KEY, "folder"))
    return lines.groupBy("source_file", "folder").agg(F.count("line_no").alias("lines"))


def file_periods(ledger: DataFrame) -> DataFrame:
    """Quarter and year of every file in a period folder, from the folder name."""
    files = ledger.where(is_period_folder("folder")).select("source_file", "folder").distinct()
    return files.select(
        "source_file",
        "folder",
        quarter_from_folder("folder").alias("quarter"),
        year_from_folder("folder").alias("year"),
    )


def quarter_starts(ledger: DataFrame) -> DataFrame:
    """First day of every (quarter, year) that period folders name."""
    pairs = file_periods(ledger).select("quarter", "year").distinct()
    return pairs.withColumn("ref_date", quarter_start_date("quarter", "year"))


def cleaned_expense_lines(ledger: DataFrame, prefix: str = EXPENSE_PREFIX, *carried: str) -> DataFrame:
    """Distinct expense lines of period CSV files with cleaned id, period and amount.

    Columns named in ``carried`` are kept as they are.

    The cheap filters run at the scan; copies are removed on the raw cells
    (copies are identical, so this keeps one row per line) and the regular
    expressions run after that shuffle, spread over all shuffle partitions
    whatever the layout of the input files.
    """
    kept = ledger.where(
        is_expense_account("account", prefix)
        & is_csv_file("source_file")
        & is_period_folder("folder")
    )
    lines = kept.select("source_file", "line_no", "reg_id", "folder", "amount_text", *carried).distinct()
    return lines.select(
        "source_file",
        "line_no",
        clean_registration_id("reg_id").alias("reg_id"),
        quarter_from_folder("folder").alias("quarter"),
        year_from_folder("folder").alias("year"),
        parse_brl_amount("amount_text").alias("amount"),
        *carried,
    )


def totals_from_lines(lines: DataFrame, kind: str = MONEY) -> DataFrame:
    """Sum cleaned line amounts per (source_file, reg_id, quarter, year)."""
    return lines.groupBy("source_file", "reg_id", "quarter", "year").agg(
        F.sum("amount").cast(kind).alias("amount")
    )


def quarterly_totals(ledger: DataFrame, prefix: str = EXPENSE_PREFIX, kind: str = MONEY) -> DataFrame:
    """Per-file expense totals per operator and quarter, before any registry join.

    Two files of one quarter give two rows; ids missing from the registry and
    the empty id are kept. A total beyond ``kind`` is an error.
    """
    return totals_from_lines(cleaned_expense_lines(ledger, prefix), kind)


def lines_of(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """The ledger lines of the registrations in ``entries`` (reg_id, cleaned).

    Few entries are sent to the scan, so that other operators' lines are dropped
    before anything is shuffled.
    """
    ids = entries.select(F.col("reg_id").alias("wanted"))
    return join_checked(ledger, ids, clean_registration_id("reg_id") == F.col("wanted"), "left_semi", verify=True)


def account_mismatches(ledger: DataFrame) -> DataFrame:
    """Parent accounts whose amount is not the sum of the accounts directly below them.

    Amounts are summed per file, operator, quarter, year and account. An account's
    parent is the longest other account of that group that it begins with. Every
    account is listed under each of its own beginnings; those under which the group
    books an amount are its ancestors, and the longest is its parent. So no account is
    compared with another, and no group is gathered.
    """
    group = ["source_file", "reg_id", "quarter", "year"]
    accounts = cleaned_expense_lines(ledger, "", "account").where("account <> ''").groupBy(*group, "account").agg(
        F.sum("amount").cast(WIDE_MONEY).alias("amount")
    )
    beginnings = accounts.withColumn("n", F.explode(F.sequence(F.lit(1), F.length("account"))))
    listed = beginnings.withColumns({"parent": F.expr("left(account, n)"), "own": F.col("n") == F.length("account")})
    booked = F.max(F.when(F.col("own"), F.col("amount"))).over(Window.partitionBy(*group, "parent"))
    ancestors = listed.withColumn("parent_amount", booked).where("not own and parent_amount is not null")
    nearest = ancestors.groupBy(*group, "account").agg(
        F.max("amount").alias("amount"), F.max(F.struct("n", "parent", "parent_amount")).alias("nearest")
    )
    return (
        nearest.groupBy(*group, F.col("nearest.parent").alias("account"), F.col("nearest.parent_amount").alias("amount"))
        .agg(F.sum("amount").cast(WIDE_MONEY).alias("children_amount"), F.count("*").alias("children"))
        .where("amount <> children_amount")
    )


def leaf_account_totals(ledger: DataFrame, prefix: str = EXPENSE_PREFIX) -> DataFrame:
    """Per-file totals beside the total of leaf accounts only.

    Ledgers book an amount on an account and again on its parents, whose codes
    are beginnings of its own. In code order, whatever begins with an account
    follows it directly, so looking at the next account tells whether it is a
    parent. Lines are summed per account first; the window then sees one row
    for each account of a file and operator.
    """
    group = ["source_file", "reg_id", "quarter", "year"]
    accounts = cleaned_expense_lines(ledger, prefix, "account").groupBy(*group, "account").agg(
        F.sum("amount").cast(WIDE_MONEY).alias("amount")
    )
    following = F.lead("account").over(Window.partitionBy(*group).orderBy("account"))
    is_leaf = ~F.coalesce(following.startswith(F.col("account")), F.lit(False))
    return accounts.withColumn("is_leaf", is_leaf).groupBy(*group).agg(
        F.sum("amount").cast(WIDE_MONEY).alias("amount"),
        F.sum(F.when(F.col("is_leaf"), F.col("amount"))).cast(WIDE_MONEY).alias("leaf_amount"),
    )


# Reference SQL (DuckDB) for the ledger jobs, over a view named ledger_lines.

CLEAN_AMOUNT_SQL_EXPR = (
    "CASE WHEN regexp_full_match(s_amt, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
    "THEN coalesce(TRY_CAST(s_amt AS DECIMAL(18,2)), 0) ELSE 0 END"
)
AMOUNT_TEXT_SQL_EXPR = (
    "regexp_replace(replace(replace(amount_text, '.', ''), ',', '.'), '^\\s+|\\s+$', '', 'g')"
)
CLEAN_REG_SQL_EXPR = "regexp_replace(split_part(coalesce({c}, ''), '.', 1), '[^0-9]', '', 'g')"
QUARTER_SQL_EXPR = "split_part(upper(folder), 'T', 1) || 'T'"
YEAR_SQL_EXPR = (
    "CASE WHEN regexp_full_match(split_part(upper(folder), 'T', 2), '[0-9]+') "
    "THEN TRY_CAST(split_part(upper(folder), 'T', 2) AS INTEGER) END"
)

CLEAN_AMOUNTS_SQL = f"""
SELECT source_file, line_no, amount_text,
       CAST({CLEAN_AMOUNT_SQL_EXPR} AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT source_file, line_no, amount_text,
             {AMOUNT_TEXT_SQL_EXPR} AS s_amt
      FROM ledger_lines)
"""

CLEAN_REGISTRATION_IDS_SQL = f"""
SELECT DISTINCT source_file, line_no, reg_id, {CLEAN_REG_SQL_EXPR.format(c='reg_id')} AS reg_clean
FROM ledger_lines
"""

FILTER_EXPENSE_ACCOUNTS_SQL = """
SELECT DISTINCT source_file, line_no, account
FROM ledger_lines
WHERE starts_with(account, '4')
"""

SCAN_PERIOD_FOLDERS_SQL = """
SELECT source_file, folder, count(DISTINCT line_no) AS lines
FROM ledger_lines
WHERE (suffix(source_file, '.csv') OR suffix(source_file, '.CSV'))
  AND (contains(folder, 'T') OR contains(folder, 't'))
GROUP BY source_file, folder
"""

PERIOD_FROM_PATH_SQL = f"""
SELECT source_file, folder, {QUARTER_SQL_EXPR} AS quarter, {YEAR_SQL_EXPR} AS year
FROM (SELECT DISTINCT source_file, folder FROM ledger_lines
      WHERE contains(folder, 'T') OR contains(folder, 't'))
"""

QUARTER_START_DATE_SQL = f"""
SELECT quarter, year,
       CASE WHEN quarter IN ('1T','2T','3T','4T') AND year BETWEEN 1 AND 9999
            THEN make_date(year, CAST(substr(quarter, 1, 1) AS INTEGER) * 3 - 2, 1) END AS ref_date
FROM (SELECT DISTINCT {QUARTER_SQL_EXPR} AS quarter, {YEAR_SQL_EXPR} AS year
      FROM ledger_lines WHERE contains(folder, 'T') OR contains(folder, 't'))
"""

# Per-file totals as a CTE body, reused by the SQL of the downstream jobs.
QUARTERLY_TOTALS_CTE = f"""
exp_lines AS (
  SELECT DISTINCT source_file, line_no,
         {CLEAN_REG_SQL_EXPR.format(c='reg_id')} AS reg_id,
         {QUARTER_SQL_EXPR} AS quarter, {YEAR_SQL_EXPR} AS year,
         {AMOUNT_TEXT_SQL_EXPR} AS s_amt
  FROM ledger_lines
  WHERE starts_with(account, '4')
    AND (suffix(source_file, '.csv') OR suffix(source_file, '.CSV'))
    AND (contains(folder, 'T') OR contains(folder, 't'))
),
quarterly_totals AS (
  SELECT source_file, reg_id, quarter, year,
         CAST(sum({CLEAN_AMOUNT_SQL_EXPR}) AS DECIMAL(18,2)) AS amount
  FROM exp_lines
  GROUP BY source_file, reg_id, quarter, year
)"""

# The reference SQL of the job itself does not limit sums to the money type.
QUARTERLY_TOTALS_SQL = f"WITH {QUARTERLY_TOTALS_CTE}\nSELECT * FROM quarterly_totals".replace("DECIMAL(18,2)) AS amount\n  FROM exp_lines", "DECIMAL(38,2)) AS amount\n  FROM exp_lines")

LEAF_ACCOUNT_TOTALS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT source_file, line_no, account,
         {CLEAN_REG_SQL_EXPR.format(c='reg_id')} AS reg_id,
         {QUARTER_SQL_EXPR} AS quarter, {YEAR_SQL_EXPR} AS year,
         {AMOUNT_TEXT_SQL_EXPR} AS s_amt
  FROM ledger_lines
  WHERE starts_with(account, '4')
    AND (suffix(source_file, '.csv') OR suffix(source_file, '.CSV'))
    AND (contains(folder, 'T') OR contains(folder, 't'))
),
parents AS (
  SELECT DISTINCT source_file, reg_id, quarter, year, left(account, n) AS account
  FROM (SELECT *, unnest(range(1, length(account))) AS n FROM lines)
)
SELECT l.source_file, l.reg_id, l.quarter, l.year,
       CAST(sum({CLEAN_AMOUNT_SQL_EXPR}) AS DECIMAL(38,2)) AS amount,
       CAST(sum({CLEAN_AMOUNT_SQL_EXPR}) FILTER (p.account IS NULL) AS DECIMAL(38,2)) AS leaf_amount
FROM lines l LEFT JOIN parents p
  ON l.source_file = p.source_file AND l.reg_id = p.reg_id AND l.quarter = p.quarter
     AND l.year IS NOT DISTINCT FROM p.year AND l.account = p.account
GROUP BY ALL
"""

ACCOUNT_MISMATCHES_SQL = f"""
WITH accounts AS (
  SELECT source_file, reg_id, quarter, year, account, sum({CLEAN_AMOUNT_SQL_EXPR}) AS amount
  FROM (
    SELECT DISTINCT source_file, line_no, account,
           {CLEAN_REG_SQL_EXPR.format(c='reg_id')} AS reg_id,
           {QUARTER_SQL_EXPR} AS quarter, {YEAR_SQL_EXPR} AS year,
           {AMOUNT_TEXT_SQL_EXPR} AS s_amt
    FROM ledger_lines
    WHERE account <> ''
      AND (suffix(source_file, '.csv') OR suffix(source_file, '.CSV'))
      AND (contains(folder, 'T') OR contains(folder, 't')))
  GROUP BY ALL
),
parents AS (
  SELECT c.source_file, c.reg_id, c.quarter, c.year, c.amount, max_by(p.account, length(p.account)) AS parent
  FROM accounts c JOIN accounts p
    ON p.source_file = c.source_file AND p.reg_id = c.reg_id AND p.quarter = c.quarter
       AND p.year IS NOT DISTINCT FROM c.year AND p.account <> c.account AND starts_with(c.account, p.account)
  GROUP BY c.source_file, c.reg_id, c.quarter, c.year, c.account, c.amount
)
SELECT a.source_file, a.reg_id, a.quarter, a.year, a.account, a.amount, sum(p.amount) AS children_amount, count(*) AS children
FROM parents p JOIN accounts a
  ON p.source_file = a.source_file AND p.reg_id = a.reg_id AND p.quarter = a.quarter
     AND p.year IS NOT DISTINCT FROM a.year AND p.parent = a.account
GROUP BY ALL
HAVING a.amount <> sum(p.amount)
"""
