"""Intermediate tables on shared storage.

Results that several later steps read are written once as Parquet, in a new
folder of each run below ``spark.checkpoint.dir``. That cuts the lineage: a
lost executor costs a re-read, not a recomputation, and every reader sees the
same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import state_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{state_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new shared folder and return the table read back."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
