"""Mixing sources to target weights by proportionally fair scheduling.

Every source's rows are cut into blocks of equal size. Each block gets a release
time and a deadline from its source's weight, and the earliest deadline among
the released blocks goes next. At every moment each source is then less than one
block away from its exact share. When a source has no blocks left, the others
share its slots in proportion, so every row is placed.

Times follow from the exact weights, so the deviation stays below one block
however long the order is. The schedule is cut into cycles: how many blocks each
source has placed before a cycle is all that is needed to list its slots, so the
cycles are listed in parallel.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import keeping_columns, staged, whole_text


def whole_shares(weights: dict) -> dict:
    """Whole numbers in exactly the proportion of the weights; none is below 2**-64 of the largest."""
    least = Fraction(max(weights.values())) / 2**64
    exact = {s: max(Fraction(w), least) for s, w in weights.items()}
    common = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * common) for s, w in exact.items()}


def schedule(shares: dict, supply: dict, placed: dict | None = None, most: int | None = None) -> list[tuple]:
    """(source, number, release, deadline, slot) of the next ``most`` blocks, or of all.

    ``placed`` has the number of blocks that each source has placed before. A
    source flows at its share until its supply ends. A block may run from the
    slot in which its flow begins to the one in which it is complete.
    """
    placed = placed or dict.fromkeys(supply, 0)
    first = sum(placed.values())
    last = sum(supply.values()) if most is None else min(first + most, sum(supply.values()))
    flowed = lambda share, k: sum(min(shares[o] * k, m * share) for o, m in supply.items())
    waiting, ready, out = [], [], []

    def wait(source, k):
        if k < supply[source]:
            share = shares[source]
            release, deadline = flowed(share, k) // share, -(-flowed(share, k + 1) // share)
            heapq.heappush(waiting, (release, str(source), source is None, deadline, k, source))

    for source, k in placed.items():
        wait(source, k)
    for slot in range(first, last):
        while waiting and waiting[0][0] <= slot:
            release, name, null, deadline, k, source = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, null, k, release, source))
        deadline, _, _, k, release, source = heapq.heappop(ready)
        out.append((source, k, release, deadline, slot))
        wait(source, k + 1)
    return out


def scheduled(spark: SparkSession, shares: dict, supply: dict, cycle: int) -> DataFrame:
    """The whole schedule as a table; the driver keeps one row for each ``cycle`` slots."""
    sources, placed, starts = list(supply), dict.fromkeys(supply, 0), []
    for _ in range(0, sum(supply.values()), cycle):
        starts.append((list(placed.values()),))
        for source, k, *_ in schedule(shares, supply, placed, cycle):
            placed[source] = k + 1

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for before in batch.placed:
                found = schedule(shares, supply, dict(zip(sources, map(int, before))), cycle)
                yield pd.DataFrame(found, columns=["_s", "_k", "mix_release", "mix_deadline", "mix_slot"])

    return spark.createDataFrame(starts, "placed array<long>").mapInPandas(
        slots, "_s string, _k long, mix_release long, mix_deadline long, mix_slot long")


NEW = ("mix_block", "mix_release", "mix_deadline", "mix_slot", "mix_rank")


@keeping_columns("doc_id", "text", "source", new=NEW)
def mix_sources(
    docs: DataFrame, weights: dict | None = None, temperature: float = 0.5,
    block_bytes: int = 1 << 20, cycle: int = 10_000, part_rows: int = 2_000, seed: int = 0,
) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``, ``source``) in one mixed order.

    Adds ``mix_block`` (number of the block in its source), ``mix_release``,
    ``mix_deadline`` and ``mix_slot`` (in blocks), and ``mix_rank``, which orders
    the rows of a slot. Without ``weights`` a source weighs its bytes to the
    power ``temperature``; sources missing from given weights weigh the least of
    them. A null source is a source of its own, an empty or null text counts one
    byte. Repeated rows are all placed. A text longer than a block fills the block in which it
    begins, so the order then deviates from the weights by up to its length more. Input columns named like the new ones
    give way. Rows of a source are taken in a random order that ``seed`` fixes.

    The driver walks through all blocks and keeps one number for each source and
    ``cycle`` slots, so sources should be a short list. A source is cut by hash into parts of
    about ``part_rows`` rows, so a dominant one spreads over many tasks.
    """
    spark = docs.sparkSession
    rank = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    size = F.greatest(F.octet_length(whole_text()), F.lit(1)).cast("long")
    rows = docs.withColumns({"mix_rank": rank, "_size": size})

    totals = {r[0]: (r[1], r[2]) for r in rows.groupBy("source").agg(F.sum("_size"), F.count("*")).collect()}
    if weights is None:
        weights = {s: n**temperature for s, (n, _) in totals.items()}
    shares = whole_shares({s: weights.get(s, min(weights.values())) for s in totals}) if totals else {}
    blocks = {s: -(-n // block_bytes) for s, (n, _) in totals.items()}
    table = staged(scheduled(spark, shares, blocks, cycle), "mix-schedule")

    parts = max([n for _, n in totals.values()], default=0) // part_rows + 1
    rows = rows.withColumn("_part", F.pmod("mix_rank", F.lit(parts)))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "_part").agg(F.sum("_size").alias("_bytes"))
        .select(F.col("source").alias("_of"), F.col("_part").alias("_p"),
                F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("source", "_part").orderBy("mix_rank").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        rows.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_p")))
        .withColumn("mix_block", F.floor((F.col("_before") + F.col("_within")) / block_bytes))
    )
    # One row for each block: small enough to broadcast at first, joined by source and number later.
    return numbered.join(
        table, F.col("source").eqNullSafe(F.col("_s")) & (F.col("mix_block") == F.col("_k"))
    ).select(*docs.columns, *NEW)


def in_mixed_order(mixed: DataFrame, file_blocks: int = 64) -> DataFrame:
    """Rows in the order of their slots, ``file_blocks`` slots to a partition.

    Blocks have equal sizes, so the partitions are even; written files keep the order.
    """
    last = mixed.agg(F.max("mix_slot")).first()[0] or 0
    return mixed.repartitionById(
        last // file_blocks + 1, F.floor(F.col("mix_slot") / file_blocks).cast("int")
    ).sortWithinPartitions("mix_slot", "mix_rank")
