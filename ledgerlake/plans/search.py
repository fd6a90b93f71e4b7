"""Runnable interactive queries: search, listing, detail, history and logged requests.

Single-call jobs take the call's parameters as keyword arguments with the
service's defaults. The detail and history jobs default to the operator with
the largest all-period total, found by Spark, when no cnpj is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session as S
from ledgerlake.functions.search import search_filter
from ledgerlake.operators import search as Q
from ledgerlake.plans import common as C
from ledgerlake.sinks import publish as B


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_table(spark, tables_dir, S.API_REQUESTS)


def _found(spark: SparkSession, tables_dir: str, q: str | None, field: str | None) -> DataFrame:
    """Serving rows of the operators that match a search."""
    return C.serving_of(spark, tables_dir, search_filter(q, field))


def search_by_name(spark: SparkSession, tables_dir: str, q: str | None = None) -> DataFrame:
    """Serving rows whose legal name contains q."""
    return Q.search_rows(_found(spark, tables_dir, q, "razao"), q, "razao")


def search_by_cnpj(spark: SparkSession, tables_dir: str, q: str | None = None) -> DataFrame:
    """Serving rows whose tax id contains q, ignoring '.', '/' and '-'."""
    return Q.search_rows(_found(spark, tables_dir, q, "cnpj"), q, "cnpj")


def search_by_state(spark: SparkSession, tables_dir: str, q: str | None = None) -> DataFrame:
    """Serving rows whose state contains q."""
    return Q.search_rows(_found(spark, tables_dir, q, "uf"), q, "uf")


def search_by_registration(spark: SparkSession, tables_dir: str, q: str | None = None) -> DataFrame:
    """Serving rows whose registration id contains q."""
    return Q.search_rows(_found(spark, tables_dir, q, "registro"), q, "registro")


def count_operators(
    spark: SparkSession, tables_dir: str, q: str | None = None, field: str | None = None
) -> DataFrame:
    """Distinct tax ids among serving rows matching a search."""
    return Q.count_operators(_found(spark, tables_dir, q, field), q, field)


def approx_count_operators(
    spark: SparkSession, tables_dir: str, q: str | None = None, field: str | None = None
) -> DataFrame:
    """Estimated distinct tax ids among serving rows matching a search."""
    return Q.approx_count_operators(_found(spark, tables_dir, q, field), q, field)


def list_operators(
    spark: SparkSession,
    tables_dir: str,
    page: int | None = Q.DEFAULT_PAGE,
    limit: int | None = Q.DEFAULT_LIMIT,
    q: str | None = None,
    field: str | None = None,
    sort: str | None = None,
) -> DataFrame:
    """One page of operators matching a search, totalled per tax id and sorted."""
    return Q.list_operators(_found(spark, tables_dir, q, field), page, limit, q, field, sort)


def operator_listing_export(
    spark: SparkSession,
    tables_dir: str,
    q: str | None = None,
    field: str | None = None,
    sort: str | None = None,
) -> DataFrame:
    """The full ordered operator listing with positions (all pages at once)."""
    return Q.operator_listing(_found(spark, tables_dir, q, field), q, field, sort)


def operator_detail(spark: SparkSession, tables_dir: str, cnpj: str | None = None) -> DataFrame:
    """One operator's attributes and all-period total, by exact tax id text."""
    if cnpj is not None:
        return Q.operator_detail(C.serving_of(spark, tables_dir, F.col("cnpj") == F.lit(cnpj)), cnpj)
    serving = C.serving_checkpointed(spark, tables_dir)
    return Q.detail_for(serving, Q.top_operator_cnpj(serving))


def operator_history(spark: SparkSession, tables_dir: str, cnpj: str | None = None) -> DataFrame:
    """One operator's expense per quarter, oldest first, by exact tax id text."""
    if cnpj is not None:
        return Q.operator_history(C.serving_of(spark, tables_dir, F.col("cnpj") == F.lit(cnpj)), cnpj)
    serving = C.serving_checkpointed(spark, tables_dir)
    return Q.history_for(serving, Q.top_operator_cnpj(serving))


def batch_list_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged list request with its page; invalid requests are written aside."""
    requests = _requests(spark, tables_dir)
    out = out_dir or S.job_dir(spark, "requests", tables_dir)
    B.write_version(Q.invalid_list_requests(requests), f"{out}/invalid_requests")
    return Q.answer_list_requests(C.serving_checkpointed(spark, tables_dir), requests)


def batch_list_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paging record of every valid logged list request, with its number of matches."""
    return Q.list_request_totals(C.serving_checkpointed(spark, tables_dir), _requests(spark, tables_dir))


def batch_detail_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged detail request with the operator found, or not found."""
    return Q.answer_detail_requests(C.serving(spark, tables_dir), _requests(spark, tables_dir))


def batch_history_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged history request with the operator's quarterly series."""
    return Q.answer_history_requests(C.serving(spark, tables_dir), _requests(spark, tables_dir))


def invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged list requests with out-of-range paging, with the reason."""
    return Q.invalid_list_requests(_requests(spark, tables_dir))
