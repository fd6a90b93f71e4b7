"""The whole run after each publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session as S
from ledgerlake.functions.money import WIDE_MONEY
from ledgerlake.operators import enrich as E
from ledgerlake.operators import registry as R
from ledgerlake.operators import reports as P
from ledgerlake.plans import collect
from ledgerlake.plans import common as C
from ledgerlake.plans.ingest import archive_totals, union_periods
from ledgerlake.sinks import exports as X
from ledgerlake.sinks import publish as B


def _registry_in_force(spark: SparkSession, tables_dir: str, editions: str) -> DataFrame:
    """The newest usable edition that any run has taken over, or else the registry table."""
    edition = B.read_published(spark, editions)
    return C.registry_table(spark, tables_dir) if edition is None else R.with_cnpj_validity(edition, "cnpj_valid")


def full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land new quarters, renew the registry and rebuild everything that is served; return the serving table.

    Quarters that earlier runs landed are served as well, so repeating a run changes
    nothing. A quarter that cannot be fetched is reported and tried again by the next
    run; an unusable registry edition leaves the one in force. An empty result leaves
    the previous serving table in place.
    """
    out = out_dir or S.job_dir(spark, "full_refresh", tables_dir)
    S.ensure_checkpoint_dir(spark)
    collect.load_published_quarters(spark, tables_dir, f"{out}/quarters")
    collect.refresh_registry(spark, tables_dir, f"{out}/registry")

    totals = union_periods(spark, tables_dir)
    fetched = collect.fetched_lines(spark, f"{out}/quarters")
    if fetched is not None:
        totals = totals.unionByName(archive_totals(fetched.withColumnRenamed("url", "archive_path")))
    entries = _registry_in_force(spark, tables_dir, f"{out}/registry").checkpoint()
    enriched = E.enrich(totals, entries, not entries.isEmpty()).checkpoint()

    B.write_version(E.rejected_totals(enriched), f"{out}/quarantine")
    valid = E.valid_totals(enriched)
    X.write_consolidated(valid, f"{out}/exports/consolidated")
    X.write_report(P.operator_state_report(valid).checkpoint(), f"{out}/exports/report")
    served = E.dedup_quarters(E.serving_projection(valid)).withColumn("total", F.col("total").cast(WIDE_MONEY))
    return B.replace_unless_empty(served, f"{out}/serving")[0]
