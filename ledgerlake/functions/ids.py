"""Identifier columns: registration ids and company tax ids (CNPJ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check-digit weights of the CNPJ: the 13th digit weights the first 12 digits,
# the 14th digit weights the first 13.
CNPJ_WEIGHTS_13 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS_14 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_registration_id(raw) -> Column:
    """Text before the first '.', with every non-ASCII-digit removed; null gives ''.

    Ids stay text, so leading zeros are kept and '005711' differs from '5711'.
    """
    head = F.substring_index(F.coalesce(_col(raw), F.lit("")), ".", 1)
    return F.regexp_replace(head, "[^0-9]", "")


def cnpj_digits(raw) -> Column:
    """The tax id with every non-ASCII-digit removed; null gives ''."""
    return F.regexp_replace(F.coalesce(_col(raw), F.lit("")), "[^0-9]", "")


def _weighted_sql(d: str, weights) -> str:
    return " + ".join(f"(ascii(substr({d}, {i + 1}, 1)) - 48) * {w}" for i, w in enumerate(weights))


def _check_digit_sql(d: str, weights) -> str:
    r = f"pmod({_weighted_sql(d, weights)}, 11)"
    return f"(CASE WHEN {r} < 2 THEN 0 ELSE 11 - {r} END)"


def _validity_sql(d: str) -> str:
    return (
        f"coalesce(CASE WHEN length({d}) = 14 AND {d} <> repeat(substr({d}, 1, 1), 14) THEN "
        f"{_check_digit_sql(d, CNPJ_WEIGHTS_13)} = ascii(substr({d}, 13, 1)) - 48 AND "
        f"{_check_digit_sql(d, CNPJ_WEIGHTS_14)} = ascii(substr({d}, 14, 1)) - 48 END, false)"
    )


def cnpj_digits_valid(digits: str) -> Column:
    """Validity of a digits-only tax-id column named ``digits``.

    14 digits, not all equal, and both check digits hold. Written as one SQL
    expression so the plan stays small; never null.
    """
    return F.expr(_validity_sql(f"`{digits}`"))


def cnpj_is_valid(raw: str) -> Column:
    """Validity of the raw tax-id column named ``raw``; punctuation is ignored.

    Shorter values are never padded. Never null.
    """
    return F.expr(_validity_sql(f"regexp_replace(coalesce(`{raw}`, ''), '[^0-9]', '')"))
