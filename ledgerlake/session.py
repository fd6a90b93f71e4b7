"""Session helpers: reading input tables and choosing where jobs keep state."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Input tables a job folder may hold.
LEDGER_LINES = "ledger_lines"
OPERATOR_REGISTRY = "operator_registry"
LANDED_ARCHIVES = "landed_archives"
LISTING_PAGES = "listing_pages"
PUBLISHED_FILES = "published_files"
API_REQUESTS = "api_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a folder laid out as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def state_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, checkpoints and streaming state.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise the
    session's warehouse folder. Both are expected to be on shared storage on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def worker_address(spark: SparkSession, folder: str) -> str:
    """The address under which Python workers find the folder that Spark itself would use.

    Without a scheme, that is a folder of the cluster's default file system, not of
    each worker's own disk. Hadoop's names for S3 become the one that Arrow knows.
    """
    scheme, colon, rest = folder.partition(":")
    if not colon or "/" in scheme:
        return worker_address(spark, spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/") + os.path.abspath(folder))
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return "s3:" + rest if scheme in ("s3a", "s3n") else folder


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Deterministic folder for one job over one input folder.

    A rerun over the same inputs lands in the same place, so incremental and
    streaming jobs resume instead of starting over.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_root(spark)}/ledgerlake/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared state folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{state_root(spark)}/ledgerlake/_checkpoints")
