"""Answers of the search service that were soon overtaken by corrected figures.

An operator corrects a quarter when a later file reports another amount for it. Time
is cut into stretches as long as the time in question, so a correction can only
concern requests of its own stretch and of the one before: both sides meet on tax id
and stretch, never on tax id alone. A stretch's corrections are gathered first, so
requests are not multiplied by them, however often an operator is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import WIDE_MONEY
from ledgerlake.operators.enrich import ENRICHED_CTE
from ledgerlake.operators.joins import join_checked

# How long before a correction an answer counts as stale.
STALE_DAYS = 30
QUARTER = ["reg_id", "year", "quarter"]


def corrections(projected: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each time that a file reports another total for an operator's quarter than the file that landed before it.

    ``projected`` is the serving projection, before its quarters are deduplicated. A
    file lands with the latest of its ``ledger`` lines; of files that land together, the
    highest path is the latest.
    """
    landed = ledger.groupBy("source_file").agg(F.max("landed_at").alias("corrected_at"))
    in_order = Window.partitionBy(*QUARTER).orderBy("corrected_at", "source_file")
    files = join_checked(projected, landed, "source_file", "inner").withColumn("before", F.lag("total").over(in_order))
    return files.where("before != total").select("cnpj", *QUARTER, "corrected_at", "before", "total")


def stale_answers(requests: DataFrame, corrected: DataFrame, days: int = STALE_DAYS) -> DataFrame:
    """Detail and history requests answered in the ``days`` before a correction of the operator asked for.

    One row for each such request: its next correction, the number of quarters corrected
    in that time, and the sum of the changes. Requests without a tax id have none.
    """
    span = days * 86_400
    own = F.floor(F.unix_seconds("corrected_at") / span)
    correction = F.struct("corrected_at", *QUARTER, (F.col("total") - F.col("before")).cast(WIDE_MONEY).alias("change"))
    ahead = (
        corrected.select("cnpj", F.explode(F.array(own - 1, own)).alias("stretch"), correction.alias("correction"))
        .groupBy("cnpj", "stretch")
        .agg(F.collect_list("correction").alias("ahead"))
    )
    asked = requests.where("endpoint in ('detail', 'history')").select(
        "request_id", "requested_at", "endpoint", "cnpj", F.floor(F.unix_seconds("requested_at") / span).alias("stretch")
    )
    until = F.col("requested_at") + F.make_dt_interval(F.lit(days))
    soon = F.filter("ahead", lambda c: (c["corrected_at"] > F.col("requested_at")) & (c["corrected_at"] <= until))
    quarters = F.array_distinct(F.transform("soon", lambda c: F.struct(*(c[k].alias(k) for k in QUARTER))))
    change = F.aggregate("soon", F.lit(0).cast(WIDE_MONEY), lambda so_far, c: (so_far + c["change"]).cast(WIDE_MONEY))
    return join_checked(asked, ahead, ["cnpj", "stretch"], "inner").withColumn("soon", soon).where("size(soon) > 0").select(
        "request_id", "requested_at", "endpoint", "cnpj",
        F.array_min(F.transform("soon", lambda c: c["corrected_at"])).alias("corrected_at"),
        F.size(quarters).alias("quarters"), change.alias("change"),
    )


# Reference SQL (DuckDB) over views api_requests, ledger_lines and operator_registry.

STALE_ANSWERS_SQL = f"""
WITH {ENRICHED_CTE},
landed AS (SELECT source_file, max(landed_at) AS corrected_at FROM ledger_lines GROUP BY source_file),
files AS (
  SELECT p.*, l.corrected_at,
         lag(total) OVER (PARTITION BY reg_id, year, quarter ORDER BY l.corrected_at, source_file COLLATE "C") AS before
  FROM projected p JOIN landed l USING (source_file)
)
SELECT q.request_id, q.requested_at, q.endpoint, q.cnpj, min(f.corrected_at),
       count(DISTINCT (f.reg_id, f.year, f.quarter)), sum(f.total - f.before)
FROM api_requests q JOIN files f
  ON f.cnpj = q.cnpj AND f.before <> f.total
 AND f.corrected_at > q.requested_at AND f.corrected_at <= q.requested_at + INTERVAL {STALE_DAYS} DAY
WHERE q.endpoint IN ('detail', 'history')
GROUP BY q.request_id, q.requested_at, q.endpoint, q.cnpj
"""
