"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns node and component (its smallest node).

    ``links`` has two columns of node ids of one type, in either order; links
    with a null end are ignored, and an empty table gives an empty result. Each
    round ties every node's larger neighbours to its smallest neighbour, then
    its smaller ones, until only stars around the smallest nodes are left.
    Rounds grow with the logarithm of a component's size, and links never
    outnumber those given.
    """
    a, b = links.columns
    now = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "links",
    )
    seen = None
    while (state := _state(now)) != seen:
        seen = state
        both = now.union(now.select("component", "node")).toDF("node", "near")
        low = both.groupBy("node").agg(F.min("near").alias("low"))
        larger = both.join(low, "node").where("near > node").select(
            F.col("near").alias("node"), F.least("node", "low").alias("near")
        )
        low = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(low, "node").where("near > low").select(F.col("near").alias("node"), "low")
        now = stored(smaller.union(low).distinct().toDF("node", "component"), "links")
    return now


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
