"""Tables written once under the shared checkpoint folder and read back.

Writing cuts the lineage: later steps and retried tasks read files instead of
repeating the work, and a lost executor loses nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import work_dir


_made: list[str] = []  # folders that this process made and has not removed


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return the stored table."""
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/table"
    _made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def removing_leftovers(stages: list[tuple[str, Callable]]) -> list[tuple[str, Callable]]:
    """The stages of a chain, each of which first removes what the one before it staged.

    By then the result of that stage is written, so its intermediate tables have served.
    Only tables that :func:`staged` wrote within a stage of this chain go.
    """
    left: list[str] = []

    def tidy(stage: Callable) -> Callable:
        @functools.wraps(stage)
        def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
            while left:
                path = spark._jvm.org.apache.hadoop.fs.Path(left.pop())
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            before = len(_made)
            result = stage(spark, docs, folder)
            left.extend(_made[before:])
            del _made[before:]
            return result
        return run

    return [(name, tidy(stage)) for name, stage in stages]


def written_place():
    """Where a row of stored files was written: partition, file of the partition, row.

    Sorting by it restores the order in which a table was written, which reading doesn't keep.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("int")
    return F.struct(
        number(r"^part-(\d+)").alias("part"), number(r"[.-]c(\d+)\.").alias("file"),
        F.col("_metadata.row_index").alias("row"))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add under these names."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keeping_columns(*used: str, new: tuple[str, ...] = ()) -> Callable:
    """Let an operation name its working columns freely, whatever columns its input has.

    The operation sees the columns in ``used`` under their own names. The others get neutral
    names for that time and their own back in the result. Those named like ``new`` ones give way.
    """
    def wrap(operation: Callable) -> Callable:
        @functools.wraps(operation)
        def run(docs: DataFrame, *args, **settings) -> DataFrame:
            docs = without(docs, *new)
            names = [c if c.lower() in used else f"_kept{i}" for i, c in enumerate(docs.columns)]
            result = operation(docs.toDF(*names), *args, **settings)
            return result.withColumnsRenamed({n: c for n, c in zip(names, docs.columns) if n != c})
        return run
    return wrap


def whole_text(column: str = "text"):
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
