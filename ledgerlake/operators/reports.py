"""Reports over validated totals and the serving table.

All rankings are top-k over an aggregate, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
are merged, so no task sees more than k rows per partition of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.display import brl_currency, day_first_date, short_name
from ledgerlake.functions.money import MONEY, mean_money, money, stddev_money
from ledgerlake.functions.periods import quarter_start_date
from ledgerlake.operators.enrich import ENRICHED_CTE

TOP_K = 5

TOP_OPERATOR_T = T.StructType(
    [
        T.StructField("legal_name", T.StringType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("total", T.DecimalType(18, 2)),
    ]
)
TOP_STATE_T = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("total", T.DecimalType(18, 2))]
)


def operator_state_report(valid: DataFrame) -> DataFrame:
    """Per raw (legal_name, state): total, mean and sample standard deviation.

    Input rows are per-file quarterly totals before per-quarter deduplication.
    Mean and deviation are rounded half up to cents from exact values; a group
    of one row has deviation 0. Ordered by total descending, then name, state.
    """
    agg = valid.groupBy("legal_name", "state").agg(
        money(F.sum("amount")).alias("total"),
        mean_money("amount").alias("mean"),
        stddev_money("amount").alias("stddev"),
    )
    return agg.orderBy(F.desc("total"), "legal_name", "state")


def largest_operator(report: DataFrame) -> DataFrame:
    """The first row of the operator-state report (no row when it is empty)."""
    return report.orderBy(F.desc("total"), "legal_name", "state").limit(1).select(
        "legal_name", "state", "total"
    )


def global_kpis(serving: DataFrame) -> DataFrame:
    """Grand total and mean serving-row value, both 0 on an empty table."""
    zero = F.lit(0).cast(MONEY)
    return serving.agg(
        F.coalesce(money(F.sum("total")), zero).alias("total"),
        F.coalesce(mean_money("total"), zero).alias("mean"),
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    # top holds at most k rows, so a window without partition stays small.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def operator_totals(serving: DataFrame) -> DataFrame:
    """Per raw cnpj text: total and the attributes of the row with the lowest reg_id."""
    agg = serving.groupBy("cnpj").agg(
        money(F.sum("total")).alias("total"),
        F.min(F.struct("reg_id", "legal_name", "state", "category")).alias("first"),
    )
    return agg.select(
        "cnpj",
        F.col("first.reg_id").alias("reg_id"),
        F.col("first.legal_name").alias("legal_name"),
        F.col("first.state").alias("state"),
        F.col("first.category").alias("category"),
        "total",
    )


def top_operators(serving: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k tax ids with the largest all-period total, ties by cnpj ascending."""
    order = [F.desc("total"), F.asc("cnpj")]
    top = operator_totals(serving).orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "cnpj", "legal_name", "total")


def top_states(serving: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k states with the largest total, ties by state ascending."""
    order = [F.desc("total"), F.asc_nulls_first("state")]
    agg = serving.groupBy("state").agg(money(F.sum("total")).alias("total"))
    top = agg.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "state", "total")


def dashboard_summary(serving: DataFrame, k: int = TOP_K) -> DataFrame:
    """One record: grand total, mean, the top operators and the top states, in rank order."""
    kpis = global_kpis(serving)
    ops = top_operators(serving, k).agg(
        F.sort_array(F.collect_list(F.struct("rank", "legal_name", "cnpj", "total"))).alias("a")
    )
    sts = top_states(serving, k).agg(
        F.sort_array(F.collect_list(F.struct("rank", "state", "total"))).alias("a")
    )
    ops = ops.select(
        F.transform("a", lambda x: F.struct(x.legal_name.alias("legal_name"), x.cnpj.alias("cnpj"), x.total.alias("total"))).alias("top_operators")
    )
    sts = sts.select(
        F.transform("a", lambda x: F.struct(x.state.alias("state"), x.total.alias("total"))).alias("top_states")
    )
    # Three one-row frames combined by union and a single aggregate.
    parts = (
        kpis.withColumns(
            {
                "top_operators": F.lit(None).cast(T.ArrayType(TOP_OPERATOR_T)),
                "top_states": F.lit(None).cast(T.ArrayType(TOP_STATE_T)),
            }
        )
        .unionByName(ops, allowMissingColumns=True)
        .unionByName(sts, allowMissingColumns=True)
    )
    return parts.agg(
        F.first("total", ignorenulls=True).alias("total"),
        F.first("mean", ignorenulls=True).alias("mean"),
        F.first("top_operators", ignorenulls=True).alias("top_operators"),
        F.first("top_states", ignorenulls=True).alias("top_states"),
    )


def dashboard_display(summary: DataFrame) -> DataFrame:
    """The dashboard record with every figure as display text."""
    return summary.select(
        brl_currency("total").alias("total_display"),
        brl_currency("mean").alias("mean_display"),
        F.transform(
            "top_operators",
            lambda x: F.struct(
                short_name(x.legal_name).alias("name_display"),
                x.cnpj.alias("cnpj"),
                brl_currency(x.total).alias("total_display"),
            ),
        ).alias("top_operators"),
        F.transform(
            "top_states",
            lambda x: F.struct(x.state.alias("state"), brl_currency(x.total).alias("total_display")),
        ).alias("top_states"),
    )


def format_report(serving: DataFrame) -> DataFrame:
    """Display text for serving rows: currency, day-first quarter date, short name."""
    return serving.select(
        "reg_id",
        "year",
        "quarter",
        brl_currency("total").alias("total_display"),
        day_first_date(quarter_start_date("quarter", "year")).alias("date_display"),
        short_name("legal_name").alias("name_display"),
    )


# Relative standard deviation for distinct-count sketches: 1% keeps the error
# well inside a 5% bound.
APPROX_RSD = 0.01


def approx_state_operator_counts(serving: DataFrame) -> DataFrame:
    """Per state: exact total and a HyperLogLog++ estimate of distinct tax ids."""
    return serving.groupBy("state").agg(
        money(F.sum("total")).alias("total"),
        F.approx_count_distinct("cnpj", APPROX_RSD).cast("double").alias("operators_estimate"),
    )


# Reference SQL (DuckDB) over views ledger_lines and operator_registry.



def exact_ratio_sql(num: str, den: str) -> str:
    """DuckDB: num / den rounded half away from zero to cents in integer arithmetic."""
    cents = f"CAST(({num}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({cents}) * ((abs({cents}) * 2 + ({den})) // (2 * ({den}))) "
        "AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"
    )


_ROUND_MEAN = exact_ratio_sql("sum({c})", "count({c})")

OPERATOR_STATE_REPORT_SQL = f"""WITH {ENRICHED_CTE}
SELECT legal_name, state, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       {_ROUND_MEAN.format(c='amount')} AS mean,
       CAST(round(coalesce(stddev_samp(amount), 0), 2) AS DECIMAL(18,2)) AS stddev
FROM valid GROUP BY legal_name, state"""

LARGEST_OPERATOR_SQL = f"""WITH {ENRICHED_CTE}
SELECT legal_name, state, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM valid GROUP BY legal_name, state
ORDER BY total DESC, legal_name COLLATE "C", state COLLATE "C" LIMIT 1"""

GLOBAL_KPIS_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS total,
       coalesce({_ROUND_MEAN.format(c='total')}, 0) AS mean
FROM serving"""

OPERATOR_TOTALS_CTE = """
op_totals AS (
  SELECT cnpj, CAST(sum(total) AS DECIMAL(18,2)) AS total,
         arg_min(reg_id, reg_id) AS reg_id, arg_min(legal_name, reg_id) AS legal_name,
         arg_min(state, reg_id) AS state, arg_min(category, reg_id) AS category
  FROM serving GROUP BY cnpj
)"""

TOP_OPERATORS_SQL = f"""WITH {ENRICHED_CTE}, {OPERATOR_TOTALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total DESC, cnpj COLLATE "C") AS INTEGER) AS rank,
       cnpj, legal_name, total
FROM op_totals ORDER BY total DESC, cnpj COLLATE "C" LIMIT 5"""

TOP_STATES_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY total DESC, state COLLATE "C" NULLS FIRST) AS INTEGER) AS rank,
       state, total
FROM (SELECT state, CAST(sum(total) AS DECIMAL(18,2)) AS total FROM serving GROUP BY state)
ORDER BY total DESC, state COLLATE "C" NULLS FIRST LIMIT 5"""

FORMAT_REPORT_SQL = f"""WITH {ENRICHED_CTE}
SELECT reg_id, year, quarter,
       CASE WHEN total < 0 THEN '-R$ ' ELSE 'R$ ' END ||
         translate(format('{{:,.2f}}', abs(coalesce(total, 0))), ',.', '.,') AS total_display,
       coalesce(strftime(CASE WHEN quarter IN ('1T','2T','3T','4T') AND year BETWEEN 1 AND 9999
                  THEN make_date(year, CAST(substr(quarter, 1, 1) AS INTEGER) * 3 - 2, 1) END,
                  '%d/%m/%Y'), '-') AS date_display,
       CASE WHEN length(legal_name) > 20 THEN substr(legal_name, 1, 20) || '...'
            ELSE legal_name END AS name_display
FROM serving"""
