"""Runnable jobs of the quarterly expense pipeline, each over a folder of input tables.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``ledger_lines.parquet`` and ``operator_registry.parquet``; jobs that publish
side tables write them under the session's shared state folder
(``ledgerlake.session.job_dir``) unless ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session as S
from ledgerlake.functions.money import WIDE_MONEY
from ledgerlake.operators import enrich as E
from ledgerlake.operators import ledger as L
from ledgerlake.operators import registry as R
from ledgerlake.plans import common as C
from ledgerlake.sinks import publish as B


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line's closing balance parsed from Brazilian text into money."""
    return L.amounts(C.ledger(spark, tables_dir)).select(
        "source_file", "line_no", "amount_text", "amount"
    )


def clean_registration_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line's raw registration id and the cleaned text id used for joins."""
    return L.registration_ids(C.ledger(spark, tables_dir)).select(
        "source_file", "line_no", "reg_id", "reg_clean"
    )


def filter_expense_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines whose account code starts with 4 (expense accounts)."""
    return L.expense_lines(C.ledger(spark, tables_dir))


def scan_period_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files in period folders that the expense job reads, with their line counts."""
    return L.period_files(C.ledger(spark, tables_dir))


def period_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter and year of each ledger file, from its folder name."""
    return L.file_periods(C.ledger(spark, tables_dir))


def quarter_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First calendar day of every quarter that ledger folders name."""
    return L.quarter_starts(C.ledger(spark, tables_dir))


def quarterly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense per file, operator and quarter, before any registry join, however large."""
    return L.quarterly_totals(C.ledger(spark, tables_dir), kind=WIDE_MONEY)


def clean_cnpj(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digits-only tax id beside the original for every registry row."""
    return R.with_cnpj_digits(C.registry(spark, tables_dir)).select(
        "row_no", "cnpj", "cnpj_digits"
    )


def validate_cnpj(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-digit validity of every registry row's tax id."""
    return R.with_cnpj_validity(C.registry(spark, tables_dir)).select(
        "row_no", "cnpj", "cnpj_digits", "valid"
    )


def normalize_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with the cleaned registration id and the five registry fields."""
    return R.normalize_registry(C.registry(spark, tables_dir))


def dedup_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One registry entry per cleaned registration id: the first in file order."""
    return R.dedup_registry(R.normalize_registry(C.registry(spark, tables_dir)))


def lookup_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One registration id per tax id (matched on digits), the lowest in text order."""
    return R.lookup_registration(C.registry_table(spark, tables_dir))


def ingest_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the registry into the deduplicated registry table with tax-id validity."""
    out = out_dir or f"{S.job_dir(spark, 'registry', tables_dir)}"
    return B.write_version(C.registry_table(spark, tables_dir), out)


def enrich_with_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file quarterly totals with registry attributes and defaults."""
    return E.enrich_with_registry(
        C.totals(spark, tables_dir), C.registry_table(spark, tables_dir)
    ).select(*E.ENRICHED_COLUMNS)


def enrich_without_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file quarterly totals with placeholder attributes (no registry)."""
    return E.enrich_without_registry(C.totals(spark, tables_dir)).select(*E.ENRICHED_COLUMNS)


def filter_valid_cnpj(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched quarterly totals whose registry tax id is valid."""
    return C.validated(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine enriched totals that fail validation, with the reason."""
    out = out_dir or S.job_dir(spark, "quarantine", tables_dir)
    return B.write_version(E.rejected_totals(C.enriched(spark, tables_dir)), out)


def rejected_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount rejected per quarter and reason, to follow how well the registry covers the ledger."""
    return E.rejected_summary(C.enriched(spark, tables_dir))


def serving_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated totals renamed for serving, with the quarter/year label."""
    return E.serving_projection(C.validated(spark, tables_dir))


def dedup_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table: one row per operator and quarter from the lowest file path."""
    return C.serving(spark, tables_dir)


def etl_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry entries, validated rows and duplicates removed by the expense job."""
    return counts_of(C.registry_table(spark, tables_dir), C.validated(spark, tables_dir))


def counts_of(reg_table: DataFrame, valid: DataFrame) -> DataFrame:
    """One row of pipeline counts from the registry table and the validated totals."""
    served = E.dedup_quarters(E.serving_projection(valid))
    n = F.count(F.lit(1))
    parts = (
        reg_table.agg(n.alias("registry_rows"))
        .unionByName(valid.agg(n.alias("validated_rows")), allowMissingColumns=True)
        .unionByName(served.agg(n.alias("served_rows")), allowMissingColumns=True)
    )
    counts = parts.agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("registry_rows", "validated_rows", "served_rows")]
    )
    return counts.select(
        F.col("registry_rows").cast("bigint"),
        F.col("validated_rows").cast("bigint"),
        (F.col("validated_rows") - F.col("served_rows")).cast("bigint").alias("duplicates_removed"),
    )


def leaf_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file totals per operator and quarter, with and without parent accounts."""
    return L.leaf_account_totals(C.ledger(spark, tables_dir))


def restated_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator quarters that several files report, with the amount each choice of file gives."""
    return E.restated_quarters(E.serving_projection(C.validated(spark, tables_dir)), C.ledger(spark, tables_dir))
