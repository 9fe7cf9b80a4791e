"""Session settings and the shared work area.

Jobs that stage files, keep streaming checkpoints or cut lineage write under
the shared folder the cluster names in ``spark.checkpoint.dir``; nothing is
written to a machine-local temporary folder. Each run takes a fresh,
uniquely named sub-folder and never removes anything it did not create.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that suit the bar workloads at any scale:
# - adaptive execution re-plans joins from measured sizes, coalesces small
#   shuffle partitions toward the advisory size and splits skewed join
#   partitions, so one shuffle-partition setting serves every data volume;
# - scan splits and shuffle partitions of about 256 MB keep tasks few enough
#   for a large cluster and small enough to sort without heavy spilling;
# - session stamps are wall-clock values, so the session time zone only
#   affects instants, which are kept in UTC;
# - static overwrite replaces a partitioned folder whole, so no stale
#   partition survives a rewrite.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (plus ``overrides``) to a session."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises ``RuntimeError`` when neither ``spark.checkpoint.dir`` nor a
    context checkpoint directory is set: a cluster job must name a shared
    folder that survives the loss of any executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    base = checkpoint_root(spark)
    path = f"{base.rstrip('/')}/marketlens/{purpose}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path
