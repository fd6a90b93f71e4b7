"""The expense pipeline's jobs agree with their reference SQL on the sample tables."""

import pytest

from ledgerlake.operators import enrich as E
from ledgerlake.operators import ledger as L
from ledgerlake.operators import registry as R
from ledgerlake.plans import expense as X

from .oracle import assert_same, duck

JOBS = [
    (X.clean_amounts, L.CLEAN_AMOUNTS_SQL),
    (X.clean_registration_ids, L.CLEAN_REGISTRATION_IDS_SQL),
    (X.filter_expense_accounts, L.FILTER_EXPENSE_ACCOUNTS_SQL),
    (X.scan_period_folders, L.SCAN_PERIOD_FOLDERS_SQL),
    (X.period_from_path, L.PERIOD_FROM_PATH_SQL),
    (X.quarter_start_date, L.QUARTER_START_DATE_SQL),
    (X.quarterly_totals, L.QUARTERLY_TOTALS_SQL),
    (X.clean_cnpj, R.CLEAN_CNPJ_SQL),
    (X.validate_cnpj, R.VALIDATE_CNPJ_SQL),
    (X.normalize_registry, R.NORMALIZE_REGISTRY_SQL),
    (X.dedup_registry, R.DEDUP_REGISTRY_SQL),
    (X.lookup_registration, R.LOOKUP_REGISTRATION_SQL),
    (X.enrich_with_registry, E.ENRICH_WITH_REGISTRY_SQL),
    (X.enrich_without_registry, E.ENRICH_WITHOUT_REGISTRY_SQL),
    (X.filter_valid_cnpj, E.FILTER_VALID_CNPJ_SQL),
    (X.serving_projection, E.SERVING_PROJECTION_SQL),
    (X.dedup_quarters, E.DEDUP_QUARTERS_SQL),
    (X.etl_counts, E.ETL_COUNTS_SQL),
    (X.leaf_account_totals, L.LEAF_ACCOUNT_TOTALS_SQL),
    (X.restated_quarters, E.RESTATED_QUARTERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_rows_partition_enriched(spark, data_root, scratch_dir, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    rejected = X.rejected_rows(spark, tables, out_dir=f"{scratch_dir}/quarantine")
    assert_same(rejected, con, E.REJECTED_ROWS_SQL)
    n_enriched = X.enrich_with_registry(spark, tables).count()
    assert rejected.count() + X.filter_valid_cnpj(spark, tables).count() == n_enriched


def test_ingest_registry_writes_table(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/registry"
    assert_same(X.ingest_registry(spark, sf_small, out_dir=out), duck(sf_small), R.INGEST_REGISTRY_SQL)
    from ledgerlake.sinks import publish as B

    assert B.read_published(spark, out).count() > 0


def test_hot_operator_and_repeated_lines(spark, sf_tiny, scratch_dir):
    """One operator and one file hold a third of all lines, many of them copied."""
    import shutil

    from pyspark.sql import functions as F

    tables = f"{scratch_dir}/hot"
    ledger = spark.read.parquet(f"{sf_tiny}/ledger_lines.parquet")
    n = ledger.count()
    # Made-up hot file: every ledger line re-keyed to one operator in one file,
    # half of them written three times.
    hot = ledger.select(
        F.lit("contabil/2025/1T2025/hot.csv").alias("source_file"),
        F.lit("1T2025").alias("folder"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        "ref_date",
        F.lit("100001").alias("reg_id"),
        F.lit("41").alias("account"),
        "description",
        "opening_text",
        "amount_text",
        "landed_at",
    ).limit(n // 2)
    copies = hot.where(F.col("line_no") % 2 == 0)
    hot_all = hot.unionByName(copies).unionByName(copies)
    ledger.unionByName(hot_all).write.parquet(f"{tables}/ledger_lines.parquet")
    shutil.copy(f"{sf_tiny}/operator_registry.parquet", f"{tables}/operator_registry.parquet")
    con = duck(tables)
    assert_same(X.quarterly_totals(spark, tables), con, L.QUARTERLY_TOTALS_SQL)
    assert_same(X.dedup_quarters(spark, tables), con, E.DEDUP_QUARTERS_SQL)
