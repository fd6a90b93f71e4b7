"""Building blocks shared by the runnable jobs: inputs and the serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerlake import session as S
from ledgerlake.operators import enrich as E
from ledgerlake.operators import ledger as L
from ledgerlake.operators import registry as R


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_table(spark, tables_dir, S.LEDGER_LINES)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_table(spark, tables_dir, S.OPERATOR_REGISTRY)


def registry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.registry_table(registry(spark, tables_dir))


def totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.quarterly_totals(ledger(spark, tables_dir))


def registry_present(spark: SparkSession, tables_dir: str) -> bool:
    """Whether the registry has any row (reads at most one row)."""
    return not registry(spark, tables_dir).isEmpty()


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich(
        totals(spark, tables_dir),
        registry_table(spark, tables_dir),
        registry_present(spark, tables_dir),
    )


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.valid_totals(enriched(spark, tables_dir))


def serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table: one validated row per operator and quarter (with source_file)."""
    return E.dedup_quarters(E.serving_projection(validated(spark, tables_dir)))


def serving_of(spark: SparkSession, tables_dir: str, wanted: Column) -> DataFrame:
    """Serving rows of the operators that ``wanted`` selects by registry columns.

    The registry is searched first; of the ledger, only the lines of the operators
    found are aggregated.
    """
    S.ensure_checkpoint_dir(spark)
    entries = E.served_entries(registry_table(spark, tables_dir)).where(wanted).checkpoint()
    found = L.quarterly_totals(L.lines_of(ledger(spark, tables_dir), entries))
    return E.dedup_quarters(E.serving_projection(E.valid_totals(E.enrich_with_registry(found, entries))))


def serving_checkpointed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table written once to the shared checkpoint folder.

    For jobs that read the serving table several times: the ledger is scanned
    once, and lineage is cut so a lost executor does not recompute the ledger.
    """
    S.ensure_checkpoint_dir(spark)
    return serving(spark, tables_dir).checkpoint(eager=True)
