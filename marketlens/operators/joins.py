"""Lookups of small tables onto large ones.

A lookup side is broadcast only when its size is bounded: either by
construction (``bounded=True``, e.g. a calendar holding at most one row per
day) or by a size check. The check is Spark's own: the planner broadcasts a
scan whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-plans a shuffle join as a broadcast join once the
measured shuffle size of a side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``. Beyond either threshold
the join stays a shuffle join, with adaptive skew-join splitting hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    bounded: bool = False,
) -> DataFrame:
    """Join ``small`` onto ``big`` by equal ``on`` columns.

    ``bounded=True`` asserts that ``small`` has a size bound independent of
    the data volume and requests a broadcast; otherwise the planner's size
    checks decide.
    """
    side = F.broadcast(small) if bounded else small
    return big.join(side, on=on, how=how)
