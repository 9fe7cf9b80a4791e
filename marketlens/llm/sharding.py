"""Uniform shuffle of a stored table into shards of exact size.

How many rows each input file sends to each shard is drawn first, from the
distribution that a uniform shuffle of the whole table would give: row by row
of a communication matrix, by the multivariate hypergeometric law. Each file
then deals its rows at random within those counts, the rows are exchanged, and
each shard is put in random order again. Shard sizes are exact (they differ by
one row at most), and no task ever needs more than one block of one shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import unused, without
from marketlens.session import work_dir


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good.

    Sums the probabilities around the mode, so totals may exceed the limit of
    10**9 that numpy's own sampler has. The window spans 12 standard deviations.
    """
    low, high, total = max(0, draws - bad), min(good, draws), good + bad
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = (draws * (good / total) * (bad / total) * ((total - draws) / max(1, total - 1))) ** 0.5
    reach = int(12 * spread) + 40
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1]) / ((k[:-1] + 1) * (bad - draws + k[:-1] + 1)))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(sums, rng.random() * sums[-1]), len(k) - 1)])


def communication_matrix(file_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows that each file sends to each shard, as in one shuffle of all rows."""
    rng, room = np.random.default_rng(seed), list(shard_rows)
    matrix = np.zeros((len(file_rows), len(shard_rows)), dtype=np.int64)
    for f, left in enumerate(file_rows):
        rest = sum(room)
        for s, free in enumerate(room):
            rest -= free
            matrix[f, s] = take = hypergeometric(rng, free, rest, left)
            room[s] -= take
            left -= take
    return matrix


def _dealer(plan: dict[str, tuple[int, np.ndarray]], seed: int):
    """A function that gives each (file, row number) its shard."""

    @F.pandas_udf("int")
    def deal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        held, shards = None, None
        for files, rows in batches:
            out = np.empty(len(rows), dtype=np.int32)
            for name in files.unique():
                if name != held:
                    number, counts = plan[name]
                    shards = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                    np.random.default_rng([seed, number]).shuffle(shards)
                    held = name
                here = (files == name).to_numpy()
                out[here] = shards[rows.to_numpy()[here]]
            yield pd.Series(out)

    return deal


def shuffle_table(
    spark: SparkSession, path: str, shards: int, seed: int = 0, block_rows: int = 100_000
) -> DataFrame:
    """Shuffle the Parquet table at ``path`` into ``shards`` shards.

    Writes the shards as Parquet folders ``shard=<n>`` under the shared
    checkpoint folder and returns them with two more columns: ``shard`` and
    ``slot``, the row's place in its shard, gapless from 0. Input columns of
    these names give way. Nulls, repeated rows and extra columns are carried
    as they are; an empty table gives empty shards. The same seed and files
    give the same result, also when tasks are retried.

    The row counts of files and the matrix of files by shards are the only
    things the driver holds. A task holds ``block_rows`` rows of a shard on
    average, and four bytes for each row of the file that it reads.
    """
    table = without(spark.read.parquet(path), "shard", "slot")
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    sizes = sorted(tuple(r) for r in table.groupBy(file.alias("f")).count().collect())
    total = sum(n for _, n in sizes)
    wanted = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in sizes], wanted, seed)
    plan = {name: (i, matrix[i]) for i, (name, _) in enumerate(sizes)}

    blocks = -(-max(wanted) // block_rows) or 1
    order, name, start = (unused(table, n) for n in ("_order", "_file", "_start"))
    dealt = (
        table.withColumns({"shard": _dealer(plan, seed)(file, row), order: F.xxhash64(F.lit(seed), file, row)})
        .repartitionById(shards * blocks, (F.col("shard") * blocks + F.pmod(F.xxhash64(order), F.lit(blocks))).cast("int"))
        .sortWithinPartitions("shard", order)
        .drop(order)
    )
    out = f"{work_dir(spark, 'shards')}/table"
    dealt.write.option("maxRecordsPerFile", 0).partitionBy("shard").parquet(out)

    stored = spark.read.schema(dealt.schema).parquet(out)
    starts, before = [], {}
    for shard, path, n in sorted(tuple(r) for r in stored.groupBy("shard", file.alias("f")).count().collect()):
        starts.append((path, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + n
    # One row for each written file, so its size follows the number of tasks.
    offsets = F.broadcast(spark.createDataFrame(starts, f"{name} string, {start} long"))
    return (
        stored.withColumns({name: file, "slot": row})
        .join(offsets, name)
        .withColumn("slot", F.col(start) + F.col("slot"))
        .drop(name, start)
    )
