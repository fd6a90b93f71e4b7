"""Totals as they were known at a moment, from the landing times of the ledger files.

Of the files that report an operator's quarter, the one with the lowest path is
served. So a quarter's amount changes when a file with a lower path lands, and an
operator's total changes by the difference. These changes are few: one for each
file at most. They are summed up to a timeline for each tax id, which travels to the
requests; requests are never sorted or gathered by operator, however often one is
asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import WIDE_MONEY
from ledgerlake.operators.enrich import ENRICHED_CTE
from ledgerlake.operators.joins import join_checked


def total_timelines(projected: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each tax id (raw text) its totals over time: since (a landing time) and total, in order.

    ``projected`` is the serving projection, before its quarters are deduplicated. A
    file lands as a whole, at the latest landing time of its lines.
    """
    landed = ledger.groupBy("source_file").agg(F.max("landed_at").alias("since"))
    quarter = ["reg_id", "year", "quarter"]
    files = join_checked(projected, landed, "source_file", "inner").groupBy("cnpj", *quarter, "since").agg(
        F.min(F.struct("source_file", "total")).alias("file")
    )
    in_order = Window.partitionBy("cnpj", *quarter).orderBy("since")
    served = files.withColumn("served", F.min("file").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.coalesce(F.lag("served.total").over(in_order), F.lit(0))
    changes = served.select("cnpj", "since", (F.col("served.total") - before).alias("change")).groupBy("cnpj", "since").agg(
        F.sum("change").cast(WIDE_MONEY).alias("change")
    )
    so_far = F.sum("change").over(Window.partitionBy("cnpj").orderBy("since")).cast(WIDE_MONEY)
    return changes.select("cnpj", F.struct("since", so_far.alias("total")).alias("state")).groupBy("cnpj").agg(
        F.sort_array(F.collect_list("state")).alias("timeline")
    )


def requests_as_of(requests: DataFrame, timelines: DataFrame) -> DataFrame:
    """The total that each logged detail request could see, beside today's; null where nothing is found."""
    asked = requests.where("endpoint = 'detail'").select("request_id", "requested_at", "cnpj")
    known = F.filter("timeline", lambda s: s["since"] <= F.col("requested_at"))
    totals = join_checked(asked, timelines, "cnpj", "left").select(
        "request_id", "requested_at", "cnpj", F.try_element_at(known, F.lit(-1))["total"].alias("total_then"),
        F.try_element_at("timeline", F.lit(-1))["total"].alias("total_now"),
    )
    return totals.withColumn("changed", ~F.col("total_then").eqNullSafe(F.col("total_now")))


# Reference SQL (DuckDB) over views api_requests, ledger_lines and operator_registry.

REQUESTS_AS_OF_SQL = f"""
WITH {ENRICHED_CTE},
landed AS (SELECT source_file, max(landed_at) AS since FROM ledger_lines GROUP BY source_file),
asked AS (SELECT request_id, requested_at, cnpj FROM api_requests WHERE endpoint = 'detail'),
moments AS (SELECT request_id, cnpj, requested_at AS until, 'then' AS moment FROM asked
            UNION ALL SELECT request_id, cnpj, TIMESTAMP '9999-01-01', 'now' FROM asked),
seen AS (
  SELECT m.request_id, m.moment, min_by(v.amount, v.source_file) AS amount
  FROM moments m JOIN valid v ON v.cnpj = m.cnpj JOIN landed l ON l.source_file = v.source_file AND l.since <= m.until
  GROUP BY m.request_id, m.moment, v.reg_id, v.year, v.quarter
),
totals AS (SELECT request_id, sum(amount) FILTER (moment = 'then') AS total_then, sum(amount) FILTER (moment = 'now') AS total_now
           FROM seen GROUP BY request_id)
SELECT request_id, requested_at, cnpj, total_then, total_now, total_then IS DISTINCT FROM total_now AS changed
FROM asked LEFT JOIN totals USING (request_id)
"""
