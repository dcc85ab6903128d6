"""Join helpers that broadcast a side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.session import keep

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`small` marked for broadcast if it holds at most `max_rows` rows, else unchanged.

    The side is cached and counted first, so the decision rests on its real size;
    beyond the bound the join falls back to a shuffle join (skew-split by adaptive
    execution).
    """
    small = keep(small)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return big.join(bounded_broadcast(small, max_rows), on=on, how=how)
