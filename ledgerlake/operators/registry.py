"""Operator-registry jobs: normalisation, keep-first deduplication, tax-id checks.

The registry keeps file order in ``row_no``. Deduplication keeps, per cleaned
registration id, the row with the lowest ``row_no``; it is written as
``min(struct(row_no, ...))`` so Spark aggregates partially inside each task
before the shuffle, and a registration repeated many times never gathers in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ids import (
    CNPJ_WEIGHTS_13,
    CNPJ_WEIGHTS_14,
    clean_registration_id,
    cnpj_digits,
    cnpj_digits_valid,
)
from ledgerlake.functions.money import WIDE_MONEY
from ledgerlake.operators.joins import join_checked
from ledgerlake.operators.ledger import CLEAN_REG_SQL_EXPR

REGISTRY_FIELDS = ["cnpj", "legal_name", "category", "state"]


def normalize_registry(registry: DataFrame) -> DataFrame:
    """Cleaned registration id plus the registry fields exactly as given."""
    return registry.select(
        "row_no",
        clean_registration_id("reg_id").alias("reg_id"),
        *REGISTRY_FIELDS,
    )


def dedup_registry(normalized: DataFrame) -> DataFrame:
    """One row per cleaned id: the first in file order (lowest row_no)."""
    first = normalized.groupBy("reg_id").agg(
        F.min(F.struct("row_no", *REGISTRY_FIELDS)).alias("first")
    )
    return first.select("reg_id", "first.row_no", *[f"first.{c}" for c in REGISTRY_FIELDS])


def with_cnpj_digits(df: DataFrame) -> DataFrame:
    return df.withColumn("cnpj_digits", cnpj_digits("cnpj"))


def with_cnpj_validity(df: DataFrame, name: str = "valid") -> DataFrame:
    """Add ``cnpj_digits`` and its check-digit validity (digits computed once)."""
    return with_cnpj_digits(df).withColumn(name, cnpj_digits_valid("cnpj_digits"))


def registry_table(registry: DataFrame) -> DataFrame:
    """Deduplicated registry with digits-only tax id and its validity.

    Validity depends only on the registry row, so it is computed once per
    registration here rather than once per ledger total after the join.
    """
    return with_cnpj_validity(dedup_registry(normalize_registry(registry)), "cnpj_valid")


def lookup_registration(reg_table: DataFrame) -> DataFrame:
    """One registration id per tax id, matching on digits: the lowest id in text order."""
    keyed = reg_table.where(F.col("cnpj_digits") != "")
    return keyed.groupBy("cnpj_digits").agg(
        F.min("reg_id").alias("reg_id"), F.count(F.lit(1)).alias("registrations")
    )


def suggest_cnpj_repairs(reg_table: DataFrame, rejected: DataFrame) -> DataFrame:
    """For each invalid tax id of 14 digits, the valid ids that differ from it in one digit.

    Shows the expense that the entry loses by it (the sum of its ``rejected`` totals) and
    the registration that holds the suggested id already, if any. A list of 126
    variants is made per invalid entry, and the check digits leave a few of them.
    """
    invalid = reg_table.where("length(cnpj_digits) = 14 and not cnpj_valid").select("reg_id", "cnpj", "legal_name", "cnpj_digits")
    place, digit = F.explode(F.sequence(F.lit(1), F.lit(14))).alias("place"), F.explode(F.sequence(F.lit(0), F.lit(9))).alias("digit")
    variants = (
        invalid.select("*", place)
        .select("*", digit)
        .withColumn("suggested", F.expr("overlay(cnpj_digits placing string(digit) from place)"))
        .where("suggested <> cnpj_digits")
        .where(cnpj_digits_valid("suggested"))
    )
    lost = rejected.groupBy("reg_id").agg(F.sum("amount").cast(WIDE_MONEY).alias("lost"))
    holders = lookup_registration(reg_table).select(F.col("cnpj_digits").alias("suggested"), F.col("reg_id").alias("held_by"))
    return join_checked(join_checked(variants, lost, "reg_id"), holders, "suggested").select(
        "reg_id", "suggested", "cnpj", "legal_name", F.coalesce("lost", F.lit(0)).cast(WIDE_MONEY).alias("rejected_amount"), "held_by"
    )


def registry_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Entries that differ between two deduplicated registries: added, removed or changed.

    The attributes are the new ones, or the old ones of a removed entry.
    """
    sides = (
        side.select("reg_id", F.struct(*REGISTRY_FIELDS).alias(name)) for side, name in ((new, "new"), (old, "old"))
    )
    both = next(sides).join(next(sides), "reg_id", "full")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("new").eqNullSafe(F.col("old")), "changed")
    )
    shown = F.coalesce("new", "old").alias("shown")
    return both.select("reg_id", change.alias("change"), shown).where("change is not null").select("reg_id", "change", "shown.*")


# Reference SQL (DuckDB) over a view named operator_registry.

CNPJ_DIGITS_SQL_EXPR = "regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g')"


def _weighted(weights) -> str:
    return " + ".join(
        f"{w} * TRY_CAST(substr(d, {i + 1}, 1) AS INTEGER)" for i, w in enumerate(weights)
    )


def _dv(weights) -> str:
    return f"CASE WHEN ({_weighted(weights)}) % 11 < 2 THEN 0 ELSE 11 - ({_weighted(weights)}) % 11 END"


CNPJ_VALID_SQL_EXPR = (
    "(length(d) = 14 AND d <> repeat(substr(d, 1, 1), 14) "
    f"AND {_dv(CNPJ_WEIGHTS_13)} = TRY_CAST(substr(d, 13, 1) AS INTEGER) "
    f"AND {_dv(CNPJ_WEIGHTS_14)} = TRY_CAST(substr(d, 14, 1) AS INTEGER))"
)

CLEAN_CNPJ_SQL = f"""
SELECT row_no, cnpj, {CNPJ_DIGITS_SQL_EXPR.format(c='cnpj')} AS cnpj_digits
FROM operator_registry
"""

VALIDATE_CNPJ_SQL = f"""
SELECT row_no, cnpj, d AS cnpj_digits, coalesce({CNPJ_VALID_SQL_EXPR}, false) AS valid
FROM (SELECT row_no, cnpj, {CNPJ_DIGITS_SQL_EXPR.format(c='cnpj')} AS d FROM operator_registry)
"""

NORMALIZE_REGISTRY_SQL = f"""
SELECT row_no, {CLEAN_REG_SQL_EXPR.format(c='reg_id')} AS reg_id, cnpj, legal_name, category, state
FROM operator_registry
"""

REGISTRY_CTE = f"""
reg_norm AS ({NORMALIZE_REGISTRY_SQL}),
reg_first AS (
  SELECT * FROM reg_norm
  QUALIFY row_number() OVER (PARTITION BY reg_id ORDER BY row_no) = 1
),
registry AS (
  SELECT reg_id, row_no, cnpj, legal_name, category, state, d AS cnpj_digits,
         coalesce({CNPJ_VALID_SQL_EXPR}, false) AS cnpj_valid
  FROM (SELECT *, {CNPJ_DIGITS_SQL_EXPR.format(c='cnpj')} AS d FROM reg_first)
)"""

DEDUP_REGISTRY_SQL = (
    f"WITH {REGISTRY_CTE}\n"
    "SELECT reg_id, row_no, cnpj, legal_name, category, state FROM registry"
)

INGEST_REGISTRY_SQL = f"WITH {REGISTRY_CTE}\nSELECT * FROM registry"

LOAD_DIMENSION_SQL = (
    f"WITH {REGISTRY_CTE}\nSELECT reg_id, cnpj, legal_name, category, state FROM registry"
)

LOOKUP_REGISTRATION_SQL = f"""
WITH {REGISTRY_CTE}
SELECT cnpj_digits, min(reg_id) AS reg_id, count(*) AS registrations
FROM registry WHERE cnpj_digits <> ''
GROUP BY cnpj_digits
"""
