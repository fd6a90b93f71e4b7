"""Period columns: quarter and year from a ledger folder name, quarter start dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTERS = ("1T", "2T", "3T", "4T")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_period_folder(folder) -> Column:
    """A folder holds period files when its name contains 'T' in either case."""
    f = _col(folder)
    return f.contains("T") | f.contains("t")


def quarter_from_folder(folder) -> Column:
    """First piece of the upper-cased folder split on 'T', followed by 'T'.

    '1T2025' gives '1T'; '2025_1T' gives '2025_1T'; 'extratos' gives 'EXT'.
    """
    return F.concat(F.split_part(F.upper(_col(folder)), F.lit("T"), F.lit(1)), F.lit("T"))


def year_from_folder(folder) -> Column:
    """Second piece of the upper-cased folder split on 'T', as an int when all digits."""
    piece = F.split_part(F.upper(_col(folder)), F.lit("T"), F.lit(2))
    return F.when(piece.rlike("^[0-9]+$"), piece.try_cast("int"))


def period_label(quarter, year) -> Column:
    """Serving label 'quarter/year', e.g. '1T/2025'; null when the year is null."""
    y = _col(year)
    return F.when(y.isNotNull(), F.concat(_col(quarter), F.lit("/"), y.cast("string")))


def quarter_start_date(quarter, year) -> Column:
    """First day of the quarter: month 3q - 2, day 1; null unless '1T'-'4T' with a year."""
    q = _col(quarter)
    y = _col(year)
    month = (F.substring(q, 1, 1).try_cast("int") * 3) - 2
    ok = q.isin(*QUARTERS) & y.between(1, 9999)
    return F.when(ok, F.make_date(y, month, F.lit(1)))
