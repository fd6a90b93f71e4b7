"""Continuous answering of logged list requests against a fixed serving table.

The request log is read as a stream; every micro-batch of list requests is
answered in bulk (see ``operators.search.answer_list_requests``) and written
under the micro-batch id, so restarts never duplicate an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ledgerlake import session as S
from ledgerlake.operators import search as Q
from ledgerlake.streaming.sources import stream_table

ANSWER_COLUMNS = ["request_id", "position", "reg_id", "cnpj", "legal_name", "state", "total"]


def run(
    spark: SparkSession,
    tables_dir: str,
    serving: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer every list request logged so far; return all answers."""

    def process(batch: DataFrame, epoch: int) -> None:
        Q.answer_list_requests(serving, batch).write.mode("overwrite").parquet(
            f"{root}/answers/epoch={epoch}"
        )
        Q.invalid_list_requests(batch).write.mode("overwrite").parquet(
            f"{root}/invalid_requests/epoch={epoch}"
        )

    requests = stream_table(spark, tables_dir, S.API_REQUESTS, max_files_per_trigger)
    query = (
        requests.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(f"{root}/answers").select(*ANSWER_COLUMNS)
    except AnalysisException:
        return Q.answer_list_requests(serving, S.read_table(spark, tables_dir, S.API_REQUESTS).limit(0))
