"""Tables kept up to date by a stream of landed files.

Every micro-batch reduces its rows to a *mergeable partial result* (latest
version per key, counts, sums, minima and maxima) and writes it to
``<table>/batch_id=<n>``, replacing any earlier write of the same batch.
Reading the table merges all batch partials with the same reduction.

Why this shape:

* **Restart without loss or duplication.** The file source records which
  files make up each batch in the checkpoint. After a stop or an executor
  loss, a batch is replayed with the same id and the same files, and its
  write replaces the earlier attempt, so nothing is counted twice.
* **Arrival order does not matter.** The reductions are associative and
  commutative, so any split of the input into batches merges to the same
  table.
* **No unbounded in-memory state.** The state is the partial files on the
  shared store, not a state store in executor memory; a history that
  revises rows 25 years after their session needs no watermark to stay
  bounded in memory.

Tables given a *combine* step (partials to one partial of the same shape)
are kept in layers so that reads stay bounded on a stream that runs for
years. Batch ``n`` belongs to layer ``b = n - n % every`` and is written to
``<table>/base=<b>/batch_id=<n>``. The first batch of a layer (``n == b``,
``b > 0``) folds every partial of the previous layer into its own before
writing, so the newest layer holds the whole table in at most ``every``
partials, and readers read only that layer. Layer membership depends only
on the batch id, so a replayed batch rewrites exactly the folder it wrote
before, and the layer it folds in was complete before it started (batches
commit in order). The table itself records ``every`` and each complete layer
as empty files in ``<table>/_layers``: a later run with another ``every``
keeps the first one, and readers depend on no committer's success markers.
Older layers are left in place for the store's retention policy.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

Reducer = Callable[[DataFrame], DataFrame]


def _is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def read_landed_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of Parquet files landed under ``path``, with a declared
    schema (no inference).

    ``path`` is a landing folder; a single landed file is streamed as its
    folder restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# Batches per layer of a layered merge table, when not given.
DEFAULT_COMPACT_EVERY = 100

_RECORDS = "_layers"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's partial result, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def layer_of(batch_id: int, every: int) -> int:
    """The layer a batch belongs to: its id rounded down to ``every``."""
    return batch_id - batch_id % every


def _layer_path(table: str, layer: int) -> str:
    return os.path.join(table, f"base={layer}")


def write_layered_batch(
    part: DataFrame, table: str, batch_id: int, combine: Reducer, every: int
) -> None:
    """Write one batch's partial to its layer, replacing an earlier attempt.

    The first batch of a layer first folds the previous layer's partials
    into its own with ``combine``.
    """
    layer = layer_of(batch_id, every)
    if batch_id == layer and layer > 0:
        earlier = part.sparkSession.read.parquet(_layer_path(table, layer - every)).drop("batch_id")
        part = combine(earlier.unionByName(part))
    part.write.mode("overwrite").parquet(os.path.join(_layer_path(table, layer), f"batch_id={batch_id}"))
    if batch_id == layer:
        _record(part.sparkSession, table, "base", layer)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _record(spark: SparkSession, table: str, name: str, value: int) -> None:
    """Record ``name=value`` in the table as an empty file."""
    path, fs = _hadoop_fs(spark, os.path.join(table, _RECORDS, f"{name}={value}"))
    fs.create(path, True).close()


def _recorded(spark: SparkSession, table: str, name: str) -> list[int]:
    """Values recorded in the table under ``name``."""
    path, fs = _hadoop_fs(spark, os.path.join(table, _RECORDS))
    if not fs.exists(path):
        return []
    records = [status.getPath().getName().split("=") for status in fs.listStatus(path)]
    return [int(value) for key, value in records if key == name]


def settled_every(spark: SparkSession, table: str, every: int) -> int:
    """Batches per layer of a table: as recorded, or ``every`` for a new table."""
    known = _recorded(spark, table, "every")
    if not known:
        _record(spark, table, "every", every)
    return min(known, default=every)


def latest_layer(spark: SparkSession, table: str) -> int | None:
    """The newest complete layer of a layered table, or None for a table
    written batch by batch without layers. A layer counts once its first
    batch, which folds in the layer before, is written."""
    return max(_recorded(spark, table, "base"), default=None)


def run_merge_stream(
    stream: DataFrame,
    outputs: dict[str, tuple],
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start a stream whose micro-batches feed one or more merge tables.

    ``outputs`` maps a name to ``(table path, partial reducer)`` or
    ``(table path, partial reducer, combine)``. Tables with a combine step
    are layered, folding ``compact_every`` batches at a time (an existing
    table keeps the number it was begun with); the others keep one partial
    per batch. The batch is persisted while its partials
    are written so the source files are read once per batch.
    """
    if compact_every < 1:
        raise ValueError("compact_every must be at least 1")
    every = {
        spec[0]: settled_every(stream.sparkSession, spec[0], compact_every)
        for spec in outputs.values() if len(spec) > 2
    }

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for spec in outputs.values():
                path, reduce = spec[0], spec[1]
                combine = spec[2] if len(spec) > 2 else None
                if combine is None:
                    write_batch(reduce(batch), path, batch_id)
                else:
                    write_layered_batch(reduce(batch), path, batch_id, combine, every[path])
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_partials(spark: SparkSession, table: str) -> DataFrame:
    """The batch partials that make up a merge table (without the batch
    id): those of its newest layer when layered, else all of them."""
    layer = latest_layer(spark, table)
    if layer is None:
        return spark.read.parquet(table).drop("batch_id")
    return spark.read.parquet(_layer_path(table, layer)).drop("batch_id")


def read_merged(spark: SparkSession, table: str, merge: Reducer) -> DataFrame:
    """The merge table with its partials merged by ``merge``. Reducers write merged
    partials, so a table or layer with a single one is returned as it is stored."""
    parts = read_partials(spark, table)
    partials = {os.path.dirname(file) for file in parts.inputFiles()}
    return merge(parts) if len(partials) > 1 else parts
