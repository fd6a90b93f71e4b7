"""Requests and invalid requests per hour and endpoint, from a stream of the request log.

Counts live in Spark's state store, one entry per hour and endpoint, so memory grows
with time and not with traffic. No request is dropped as late. After each micro-batch
the counts that changed are written under its id: a batch that is repeated after a
stop replaces what it wrote, and the newest count of an hour is the valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlake import session as S
from ledgerlake.operators.search import requested_paging
from ledgerlake.streaming.sources import stream_table


def hourly_rates(requests: DataFrame) -> DataFrame:
    """Requests per clock hour and endpoint; only list requests can be invalid."""
    invalid = (F.col("endpoint") == "list") & ~requested_paging()[2]
    counts = requests.groupBy(F.window("requested_at", "1 hour").alias("span"), "endpoint").agg(
        F.count("*").alias("requests"), F.count_if(F.coalesce(invalid, F.lit(False))).alias("invalid")
    )
    return counts.select(F.col("span.start").alias("hour"), "endpoint", "requests", "invalid")


def run(spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count every request logged so far; return the counts of all hours."""

    def write(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/rates/epoch={epoch}")

    query = (
        hourly_rates(stream_table(spark, tables_dir, S.API_REQUESTS, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        written = spark.read.parquet(f"{root}/rates")
    except AnalysisException:  # nothing has been logged yet
        return hourly_rates(S.read_table(spark, tables_dir, S.API_REQUESTS).limit(0))
    newest = written.groupBy("hour", "endpoint").agg(F.max(F.struct("epoch", "requests", "invalid")).alias("newest"))
    return newest.select("hour", "endpoint", "newest.requests", "newest.invalid")
