"""Search-term matching with the semantics of a SQL ``LIKE '%term%'`` lookup.

'%' in a term matches any run and '_' any single character; every other
character, backslash included, is literal. Only ASCII letters fold case, so
'saude' finds 'SAUDE' but 'saúde' does not find 'SAÚDE'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_FOLD = str.maketrans(_UPPER, _LOWER)

# Characters the tax-id search strips from both the term and the column.
CNPJ_PUNCTUATION = "./-"

# Searchable fields of the serving table and the field a null selects.
SEARCH_FIELDS = ("razao", "geral", "cnpj", "uf", "registro")
DEFAULT_FIELD = "razao"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_fold(text) -> Column:
    """Lower-case ASCII letters only; accented letters are left as they are."""
    return F.translate(_col(text), _UPPER, _LOWER)


def strip_cnpj_punctuation(text) -> Column:
    return F.translate(_col(text), CNPJ_PUNCTUATION, "")


def fold_term(term: str) -> str:
    return term.translate(_ASCII_FOLD)


def like_pattern(term: str) -> str:
    """'%term%' for Spark's LIKE with '\\' as escape: backslashes become literal."""
    return "%" + fold_term(term).replace("\\", "\\\\") + "%"


def like_pattern_col(term) -> Column:
    """Column form of :func:`like_pattern` for terms that vary per row."""
    t = F.regexp_replace(ascii_fold(term), r"\\", r"\\\\")
    return F.concat(F.lit("%"), t, F.lit("%"))


def contains_term(text, term: str | None) -> Column:
    """Row filter: the text contains the term under LIKE rules.

    A null or empty term keeps every row; a null text never matches a
    non-empty term.
    """
    if term is None or term == "":
        return F.lit(True)
    return F.coalesce(ascii_fold(text).like(like_pattern(term)), F.lit(False))


def normalize_field(field: str | None) -> str:
    return DEFAULT_FIELD if field is None else field


def field_column(field: str) -> Column | None:
    """Serving-table text that a search field looks in (None for an unknown field)."""
    if field in ("razao", "geral"):
        return F.col("legal_name")
    if field == "cnpj":
        return strip_cnpj_punctuation("cnpj")
    if field == "uf":
        return F.col("state")
    if field == "registro":
        return F.col("reg_id")
    return None


def search_filter(q: str | None, field: str | None) -> Column:
    """Filter for one search: term q in the column that ``field`` names.

    For 'cnpj' the punctuation '.', '/' and '-' is removed from both sides.
    An unknown field applies no filter.
    """
    f = normalize_field(field)
    target = field_column(f)
    if target is None or q is None or q == "":
        return F.lit(True)
    term = q.translate(str.maketrans("", "", CNPJ_PUNCTUATION)) if f == "cnpj" else q
    if term == "":
        return F.lit(True)
    return contains_term(target, term)
