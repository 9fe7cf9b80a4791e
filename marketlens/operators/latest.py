"""Pick one row per key by an ordering: latest fetch, earliest request, ...

Implemented as ``groupBy(keys).agg(max(struct(order..., payload...)))``
rather than a ``row_number`` window. The aggregate is combined map-side
before the shuffle, so a ticker-day fetched hundreds of times sends one row
per map partition instead of every version, and a hot ticker spread over
many sessions never lands in one task. Struct comparison puts NULL fields
lowest, which is the tie-break order the loaders need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str],
    *,
    largest: bool = True,
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest
    (``largest=True``) or least ``order`` tuple, NULLs lowest.

    ``order`` entries are compared left to right; the payload itself breaks
    any remaining ties, so the choice is deterministic. A payload column that
    the order names is shuffled once. ``extra_aggs`` maps output names to
    aggregates computed over the same groups in one pass.
    """
    fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)
    ]
    place = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    for p in payload:
        if p not in place:
            place[p] = f"_p{len(place)}"
            fields.append(F.col(p).alias(place[p]))
    agg = F.max if largest else F.min
    extra_aggs = extra_aggs or {}
    picked = df.groupBy(*keys).agg(
        agg(F.struct(*fields)).alias("_pick"),
        *[c.alias(name) for name, c in extra_aggs.items()],
    )
    return picked.select(
        *keys,
        *[F.col("_pick")[place[p]].alias(p) for p in payload],
        *extra_aggs.keys(),
    )
