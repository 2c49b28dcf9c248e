"""Broadcasting of lookup tables behind a size check.

Route-derived lookups (stops, cells, links, termini, vehicles) grow with the
network and the fleet, not with the GPS volume. A lookup is hinted for
broadcast only when the optimizer's size estimate of its plan, which follows
the stored size of its source tables, is within the bound; otherwise the join
is left to a shuffle (or to adaptive execution, which measures the real size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of df's plan, in bytes (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """df hinted for broadcast when its estimated size is at most max_bytes, else df unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
