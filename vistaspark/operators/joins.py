"""Joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaspark.sources.tables import materialize

DEFAULT_MAX_BROADCAST_ROWS = 200_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only if it is proven small.

    ``small`` is checkpointed first (so it is computed once), then counted up
    to ``max_rows + 1`` rows. Within the bound it is broadcast and ``big`` is
    never shuffled, so a key holding a large share of ``big`` cannot pile up
    in one task. Beyond it the join is an ordinary shuffle join, where
    adaptive execution splits skewed partitions.
    """
    fixed = materialize(small)
    if fixed.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(fixed), on, how)
    return big.join(fixed, on, how)
