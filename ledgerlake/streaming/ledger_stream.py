"""Continuous maintenance of the serving table as ledger files land.

Ledger lines are read as a stream. Each micro-batch appends its cleaned
expense lines, partitioned by a hash bucket of the source file and by the
batch id. The files the batch touched are then re-totalled from every line
stored for their buckets, with copies removed, so a copy of a line counts
once whenever and in whatever order it arrives; nothing is dropped as late
and no per-line state is kept in memory. The serving rows of the quarters
those files belong to are rebuilt from the per-file totals and replace their
partitions of the serving table.

A micro-batch replayed after a restart rewrites its own (bucket, batch)
partitions and repeats the same rebuilds, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlake import session as S
from ledgerlake.functions.ids import clean_registration_id
from ledgerlake.functions.money import parse_brl_amount
from ledgerlake.functions.periods import is_period_folder, quarter_from_folder, year_from_folder
from ledgerlake.operators import enrich as E
from ledgerlake.operators import ledger as L
from ledgerlake.operators.joins import join_checked
from ledgerlake.operators.registry import registry_table
from ledgerlake.streaming.sources import stream_table

# Version of the layout of this job's state folder; a new layout starts from
# a fresh folder instead of resuming one it cannot read.
STATE_LAYOUT = 2
# Number of source-file buckets of the stored lines; a rebuild reads the
# buckets of the files a micro-batch touched.
FILE_BUCKETS = 1024
# Stand-in partition value for a null year; parsed years are never negative.
NULL_YEAR = -1
LINE_COLUMNS = ["source_file", "line_no", "reg_id", "quarter", "year", "amount"]

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("reg_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("period_label", T.StringType()),
        T.StructField("total", T.DecimalType(18, 2)),
        T.StructField("cnpj", T.StringType()),
        T.StructField("legal_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cnpj_digits", T.StringType()),
        T.StructField("year_key", T.IntegerType()),
        T.StructField("quarter", T.StringType()),
    ]
)


def _year_key():
    return F.coalesce(F.col("year"), F.lit(NULL_YEAR))


def _bucket():
    return F.pmod(F.xxhash64("source_file"), F.lit(FILE_BUCKETS)).cast("int")


def _cleaned(lines: DataFrame) -> DataFrame:
    kept = lines.where(
        L.is_expense_account("account") & L.is_csv_file("source_file") & is_period_folder("folder")
    )
    return kept.select(
        "source_file",
        "line_no",
        clean_registration_id("reg_id").alias("reg_id"),
        quarter_from_folder("folder").alias("quarter"),
        year_from_folder("folder").alias("year"),
        parse_brl_amount("amount_text").alias("amount"),
    )


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def run(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every ledger file landed so far, then return the serving table."""
    registry = S.read_table(spark, tables_dir, S.OPERATOR_REGISTRY)
    present = not registry.isEmpty()
    S.ensure_checkpoint_dir(spark)
    reg = registry_table(registry).checkpoint(eager=True)
    lines_path = f"{root}/lines"
    file_totals_path = f"{root}/file_totals"
    serving_path = f"{root}/serving"

    def merge(batch: DataFrame, epoch: int) -> None:
        new = batch.withColumns({"bucket": _bucket(), "epoch": F.lit(epoch).cast("bigint")})
        _overwrite_partitions(new, lines_path, "bucket", "epoch")
        # Read this batch back from what was written (pruned to its epoch),
        # rather than evaluating the micro-batch again.
        new = spark.read.parquet(lines_path).where(F.col("epoch") == epoch)
        buckets = new.select("bucket").distinct().checkpoint(eager=True)
        if buckets.isEmpty():
            return
        # Re-total every file of the touched buckets from all stored lines,
        # removing copies that arrived in any batch.
        stored = join_checked(spark.read.parquet(lines_path), buckets, "bucket", "left_semi", verify=True)
        distinct_lines = stored.select("bucket", *LINE_COLUMNS).distinct()
        totals = distinct_lines.groupBy("bucket", "source_file", "reg_id", "quarter", "year").agg(
            F.sum("amount").cast("decimal(18,2)").alias("amount")
        )
        _overwrite_partitions(totals, file_totals_path, "bucket")
        touched = (
            new.select(_year_key().alias("year_key"), "quarter").distinct().checkpoint(eager=True)
        )
        all_totals = spark.read.parquet(file_totals_path).withColumn("year_key", _year_key())
        quarter_totals = join_checked(
            all_totals, touched, ["year_key", "quarter"], "left_semi", verify=True
        ).select("source_file", "reg_id", "quarter", "year", "amount")
        served = E.dedup_quarters(
            E.serving_projection(E.valid_totals(E.enrich(quarter_totals, reg, present)))
        )
        _overwrite_partitions(
            served.select(*E.SERVING_COLUMNS).withColumn("year_key", _year_key()),
            serving_path,
            "year_key",
            "quarter",
        )

    lines = stream_table(spark, tables_dir, S.LEDGER_LINES, max_files_per_trigger)
    query = (
        _cleaned(lines)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema(SERVING_SCHEMA).parquet(serving_path).select(*E.SERVING_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], SERVING_SCHEMA).select(*E.SERVING_COLUMNS)
