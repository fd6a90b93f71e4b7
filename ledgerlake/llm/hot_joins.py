"""A left join that no single key can hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than one in so many of all rows; no more than so many keys can be.
SHARES = 1_000


def join_spread(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per ``key`` and n, the key's number of rows.

    ``total`` is the number of all rows. Rows with a hot key stay where they are, as
    the entries of at most ``SHARES`` keys are sent to them; rows without a key have no
    match and stay, too. Only the others are dealt out by key. n is dropped.
    """
    table = table.withColumn("_hot", F.col("n") * SHARES > total)
    hot = F.broadcast(table.where("_hot").drop("_hot", "n"))
    added = [f for f in table.schema if f.name not in (key, "n", "_hot")]
    others = rows.where(F.col(key).isNotNull()).join(hot.select(key), key, "left_anti")
    return (
        rows.join(hot, key)
        .unionByName(others.join(table.where("not _hot").drop("_hot", "n"), key, "left"))
        .unionByName(rows.where(F.col(key).isNull()).select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in added)))
        .select(*rows.columns, *(f.name for f in added))
    )
