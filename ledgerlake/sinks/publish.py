"""Published tables that readers never see half-written.

A published table lives under ``<root>/v=<version>/``; a version becomes
visible only after its data is completely written, when a one-row commit
record is appended under ``<root>/_commits``. Readers take the highest
committed version. Writing a version again (a retried micro-batch, a rerun)
overwrites that version's folder before committing, so it is idempotent.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest committed version (optionally below ``below``), or None when there is none."""
    try:
        commits = spark.read.parquet(_commits(root))
    except AnalysisException:
        return None
    if below is not None:
        commits = commits.where(F.col("version") < below)
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The currently published table, or None."""
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def publish(
    df: DataFrame,
    root: str,
    version: int | None = None,
    partition_by: tuple[str, ...] = (),
) -> int:
    """Write ``df`` as a new version and commit it; returns the version number."""
    if version is None:
        version = _next_version(df.sparkSession, root)
    _write(df, root, version, partition_by)
    _commit(df.sparkSession, root, version)
    return version


def _next_version(spark: SparkSession, root: str) -> int:
    return max(int(time.time() * 1000), (latest_version(spark, root) or 0) + 1)


def _write(df: DataFrame, root: str, version: int, partition_by: tuple[str, ...]) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))


def _commit(spark: SparkSession, root: str, version: int) -> None:
    commit = spark.range(1).select(
        F.lit(version).cast("bigint").alias("version"),
        F.current_timestamp().alias("committed_at"),
    )
    commit.coalesce(1).write.mode("append").parquet(_commits(root))


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new committed version under ``root``; return that version.

    Earlier versions are left in place: a run never replaces what another
    run wrote.
    """
    v = publish(df, root, partition_by=partition_by)
    return df.sparkSession.read.parquet(version_path(root, v))


def fresh_path(spark: SparkSession, root: str) -> str:
    """A new version folder under ``root`` for outputs that are not Parquet tables."""
    return version_path(root, _next_version(spark, root))


def replace_unless_empty(
    df: DataFrame, root: str, partition_by: tuple[str, ...] = ()
) -> tuple[DataFrame, bool]:
    """Publish ``df`` unless it has no rows; returns the published table and whether it changed.

    The result is computed once: it is written as a new version, which becomes visible
    only if it has rows. Otherwise the previous version stays in place.
    """
    spark = df.sparkSession
    version = _next_version(spark, root)
    _write(df, root, version, partition_by)
    written = spark.read.schema(df.schema).parquet(version_path(root, version))
    if written.isEmpty():
        current = read_published(spark, root)
        return (current if current is not None else written), False
    _commit(spark, root, version)
    return written, True
