"""Join helpers for a side expected to be small.

Spark picks the join strategy from sizes: a side whose estimated size (or,
with adaptive execution, its measured shuffle output) is under the broadcast
threshold is broadcast, anything larger is joined with a shuffle, and adaptive
execution splits skewed partitions of a shuffle join. ``join_checked`` relies
on that check by default and adds no hint; every small side in this package is
the output of an aggregation, so its size is measured before the join runs.
Where no shuffle precedes the small side (rows read straight from a
checkpoint of a Python batch function), ``verify=True`` counts its rows first
and hints a broadcast only below ``max_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a verified join broadcasts.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    verify: bool = False,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``big.join(small, on, how)`` where ``small`` is broadcast only after a size check.

    Without ``verify`` the check is Spark's own (estimated and run-time
    sizes against the broadcast threshold); with it, the rows are counted.
    Beyond the bound the join is a shuffle join.
    """
    if verify and fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
