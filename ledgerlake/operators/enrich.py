"""Enrichment, validation and the serving table.

Per-file totals are joined to the deduplicated registry after aggregation, so
the join sees one row per file, operator and quarter rather than one per
ledger line. The registry side is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import period_label
from ledgerlake.operators.joins import join_checked
from ledgerlake.operators.ledger import QUARTERLY_TOTALS_CTE
from ledgerlake.operators.registry import CNPJ_VALID_SQL_EXPR, REGISTRY_CTE

# Attribute defaults for totals whose registry value is null (or unmatched).
REGISTRY_DEFAULTS = {"legal_name": "DESCONHECIDA", "category": "ND", "state": "BR"}
# Placeholder for every attribute when there is no registry at all.
NO_REGISTRY = "N/A"

TOTAL_COLUMNS = ["source_file", "reg_id", "quarter", "year", "amount"]
ENRICHED_COLUMNS = TOTAL_COLUMNS + ["cnpj", "legal_name", "category", "state"]
SERVING_COLUMNS = [
    "reg_id",
    "quarter",
    "year",
    "period_label",
    "total",
    "cnpj",
    "legal_name",
    "category",
    "state",
    "cnpj_digits",
]


def served_entries(reg_table: DataFrame) -> DataFrame:
    """Registry entries whose operators can be served, with the attributes that serving rows show."""
    shown = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in REGISTRY_DEFAULTS.items()}
    return reg_table.where("cnpj_valid").withColumns(shown)


def enrich_with_registry(totals: DataFrame, reg_table: DataFrame) -> DataFrame:
    """Left-join totals to the registry on the cleaned id, with defaults for nulls.

    Keeps the registry's ``cnpj_digits`` and ``cnpj_valid`` and a ``matched``
    flag beside the output columns, for validation and quarantine.
    """
    reg = reg_table.select(
        "reg_id",
        "cnpj",
        "legal_name",
        "category",
        "state",
        "cnpj_digits",
        "cnpj_valid",
        F.lit(True).alias("matched"),
    )
    joined = join_checked(totals, reg, "reg_id", "left")
    return joined.select(
        *TOTAL_COLUMNS,
        "cnpj",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in REGISTRY_DEFAULTS.items()],
        F.coalesce("cnpj_digits", F.lit("")).alias("cnpj_digits"),
        F.coalesce("cnpj_valid", F.lit(False)).alias("cnpj_valid"),
        F.coalesce("matched", F.lit(False)).alias("matched"),
    )


def enrich_without_registry(totals: DataFrame) -> DataFrame:
    """Placeholder attributes for every total when the registry is missing or empty."""
    return totals.select(
        *TOTAL_COLUMNS,
        *[F.lit(NO_REGISTRY).alias(c) for c in ("cnpj", "legal_name", "category", "state")],
        F.lit("").alias("cnpj_digits"),
        F.lit(False).alias("cnpj_valid"),
        F.lit(False).alias("matched"),
    )


def enrich(totals: DataFrame, reg_table: DataFrame, registry_present: bool = True) -> DataFrame:
    """Registry enrichment, or placeholders when the registry has no rows.

    ``registry_present`` is whether the raw registry has any row; every raw
    row yields a deduplicated entry, so checking the raw table is enough and
    costs no aggregation.
    """
    if not registry_present:
        return enrich_without_registry(totals)
    return enrich_with_registry(totals, reg_table)


def valid_totals(enriched: DataFrame) -> DataFrame:
    """Enriched totals whose registry tax id passes the check-digit rule."""
    return enriched.where("cnpj_valid").select(*ENRICHED_COLUMNS, "cnpj_digits")


def rejected_totals(enriched: DataFrame) -> DataFrame:
    """Enriched totals that fail validation, with the reason."""
    reason = F.when(F.col("matched"), F.lit("invalid_cnpj")).otherwise(F.lit("no_registry"))
    return enriched.where(~F.col("cnpj_valid")).select(*ENRICHED_COLUMNS, reason.alias("reason"))


def rejected_summary(enriched: DataFrame) -> DataFrame:
    """Per quarter and reason: rejected rows and amount, beside the quarter's rows and amount in all."""
    reason = F.when(F.col("cnpj_valid"), None).when(F.col("matched"), "invalid_cnpj").otherwise("no_registry")
    groups = enriched.groupBy("year", "quarter", reason.alias("reason")).agg(
        F.count("*").alias("rows"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )
    # One row per quarter and reason is left, so the window is over a few rows each.
    quarter = Window.partitionBy("year", "quarter")
    return groups.withColumns(
        {"quarter_rows": F.sum("rows").over(quarter), "quarter_amount": F.sum("amount").over(quarter).cast("decimal(38,2)")}
    ).where("reason is not null").select("year", "quarter", "reason", "rows", "amount", "quarter_rows", "quarter_amount")


def serving_projection(valid: DataFrame) -> DataFrame:
    """Validated totals shaped for serving, before per-quarter deduplication."""
    return valid.select(
        "source_file",
        "reg_id",
        "quarter",
        "year",
        period_label("quarter", "year").alias("period_label"),
        F.col("amount").alias("total"),
        "cnpj",
        "legal_name",
        "category",
        "state",
        "cnpj_digits",
    )


def dedup_quarters(projected: DataFrame) -> DataFrame:
    """One row per (reg_id, year, quarter): the row of the lowest source_file.

    Rows of other files for that quarter are discarded, not added. Written as
    a ``min(struct(source_file, ...))`` aggregate so it combines map-side.
    """
    carried = [c for c in SERVING_COLUMNS if c not in ("reg_id", "quarter", "year")]
    first = projected.groupBy("reg_id", "year", "quarter").agg(
        F.min(F.struct("source_file", *carried)).alias("first")
    )
    return first.select(
        "reg_id",
        "quarter",
        "year",
        *[F.col(f"first.{c}").alias(c) for c in carried],
        F.col("first.source_file").alias("source_file"),
    )


def restated_quarters(projected: DataFrame, ledger: DataFrame) -> DataFrame:
    """Operator quarters that several files report: the served, the latest and the summed amount.

    ``projected`` is the serving projection. A file lands with the latest of its
    ``ledger`` lines; of files that landed together, the highest path is the latest.
    """
    landed = ledger.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    by_quarter = join_checked(projected, landed, "source_file", "left").groupBy("reg_id", "year", "quarter")
    found = by_quarter.agg(
        F.min("legal_name").alias("legal_name"),
        F.count("*").alias("files"),
        F.min(F.struct("source_file", "total")).alias("served"),
        F.max(F.struct("landed_at", "source_file", "total")).alias("latest"),
        F.sum("total").cast("decimal(38,2)").alias("all_total"),
    )
    return found.where("files > 1").select(
        "reg_id", "year", "quarter", "legal_name", "files",
        F.col("served.source_file").alias("served_file"),
        F.col("served.total").cast("decimal(38,2)").alias("served_total"),
        F.col("latest.source_file").alias("latest_file"),
        F.col("latest.total").cast("decimal(38,2)").alias("latest_total"),
        "all_total",
    )


# Reference SQL (DuckDB) over views ledger_lines and operator_registry.

ENRICHED_CTE = f"""{QUARTERLY_TOTALS_CTE},
{REGISTRY_CTE},
enriched AS (
  SELECT t.source_file, t.reg_id, t.quarter, t.year, t.amount, r.cnpj,
         coalesce(r.legal_name, 'DESCONHECIDA') AS legal_name,
         coalesce(r.category, 'ND') AS category,
         coalesce(r.state, 'BR') AS state,
         coalesce(r.cnpj_digits, '') AS cnpj_digits,
         coalesce(r.cnpj_valid, false) AS cnpj_valid,
         r.reg_id IS NOT NULL AS matched
  FROM quarterly_totals t LEFT JOIN registry r ON t.reg_id = r.reg_id
),
valid AS (
  SELECT source_file, reg_id, quarter, year, amount, cnpj, legal_name, category, state,
         cnpj_digits
  FROM enriched WHERE cnpj_valid
),
projected AS (
  SELECT source_file, reg_id, quarter, year,
         CASE WHEN year IS NOT NULL THEN quarter || '/' || CAST(year AS VARCHAR) END
           AS period_label,
         amount AS total, cnpj, legal_name, category, state, cnpj_digits
  FROM valid
),
serving AS (
  SELECT reg_id, quarter, year, period_label, total, cnpj, legal_name, category, state,
         cnpj_digits, source_file
  FROM projected
  QUALIFY row_number() OVER (PARTITION BY reg_id, year, quarter
                             ORDER BY source_file COLLATE "C") = 1
)"""

QUARTERLY_TOTALS_ONLY_SQL = f"WITH {QUARTERLY_TOTALS_CTE}\nSELECT * FROM quarterly_totals"

ENRICH_WITH_REGISTRY_SQL = f"""WITH {ENRICHED_CTE}
SELECT source_file, reg_id, quarter, year, amount, cnpj, legal_name, category, state
FROM enriched"""

ENRICH_WITHOUT_REGISTRY_SQL = f"""WITH {QUARTERLY_TOTALS_CTE}
SELECT source_file, reg_id, quarter, year, amount,
       'N/A' AS cnpj, 'N/A' AS legal_name, 'N/A' AS category, 'N/A' AS state
FROM quarterly_totals"""

FILTER_VALID_CNPJ_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM valid"

REJECTED_ROWS_SQL = f"""WITH {ENRICHED_CTE}
SELECT source_file, reg_id, quarter, year, amount, cnpj, legal_name, category, state,
       CASE WHEN matched THEN 'invalid_cnpj' ELSE 'no_registry' END AS reason
FROM enriched WHERE NOT cnpj_valid"""

SERVING_PROJECTION_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM projected"

DEDUP_QUARTERS_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM serving"

EXPENSE_ETL_SQL = f"""WITH {ENRICHED_CTE}
SELECT reg_id, quarter, year, period_label, total, cnpj, legal_name, category, state,
       cnpj_digits
FROM serving"""

ETL_COUNTS_SQL = f"""WITH {ENRICHED_CTE}
SELECT (SELECT count(*) FROM registry) AS registry_rows,
       (SELECT count(*) FROM valid) AS validated_rows,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM serving) AS duplicates_removed"""

RESTATED_QUARTERS_SQL = f"""WITH {ENRICHED_CTE},
landed AS (SELECT source_file, max(landed_at) AS landed_at FROM ledger_lines GROUP BY source_file),
ranked AS (
  SELECT p.*, count(*) OVER q AS files, CAST(sum(total) OVER q AS DECIMAL(38,2)) AS all_total,
         row_number() OVER (PARTITION BY reg_id, year, quarter ORDER BY source_file COLLATE "C") AS lowest,
         row_number() OVER (PARTITION BY reg_id, year, quarter
                            ORDER BY landed_at DESC NULLS LAST, source_file COLLATE "C" DESC) AS newest
  FROM projected p JOIN landed USING (source_file)
  WINDOW q AS (PARTITION BY reg_id, year, quarter)
)
SELECT s.reg_id, s.year, s.quarter, s.legal_name, s.files, s.source_file AS served_file,
       CAST(s.total AS DECIMAL(38,2)) AS served_total, n.source_file AS latest_file,
       CAST(n.total AS DECIMAL(38,2)) AS latest_total, s.all_total
FROM ranked s JOIN ranked n
  ON s.reg_id = n.reg_id AND s.quarter = n.quarter AND s.year IS NOT DISTINCT FROM n.year
WHERE s.lowest = 1 AND n.newest = 1 AND s.files > 1"""

SUGGEST_CNPJ_REPAIRS_SQL = f"""WITH {ENRICHED_CTE},
places AS (SELECT unnest(range(1, 15)) AS place),
digits AS (SELECT unnest(range(0, 10)) AS digit),
variants AS (
  SELECT reg_id, cnpj, legal_name, left(cnpj_digits, place - 1) || digit || substr(cnpj_digits, place + 1) AS d
  FROM registry, places, digits
  WHERE length(cnpj_digits) = 14 AND NOT cnpj_valid AND substr(cnpj_digits, place, 1) <> CAST(digit AS VARCHAR)
)
SELECT v.reg_id, d AS suggested, v.cnpj, v.legal_name,
       coalesce((SELECT sum(amount) FROM enriched e WHERE e.reg_id = v.reg_id AND NOT e.cnpj_valid), 0) AS rejected_amount,
       (SELECT min(r.reg_id) FROM registry r WHERE r.cnpj_digits = d) AS held_by
FROM variants v WHERE {CNPJ_VALID_SQL_EXPR}"""
