"""Session-level helpers: recommended settings and where jobs may write.

Jobs that stage intermediate tables, cut lineage or keep streaming progress
write below one cluster-wide folder, the one the session names in
``spark.checkpoint.dir``.  They never fall back to a machine-local temporary
directory, which an executor on another host could not see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; see :func:`recommended_conf`.
_RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def recommended_conf() -> dict[str, str]:
    """Session settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; dynamic partition overwrite lets a rerun replace only the snapshot
    days it writes; partition type inference is off so that folder values
    such as ``symbol=0412345`` stay text.
    """
    return dict(_RECOMMENDED)


def apply_recommended(spark: SparkSession) -> None:
    """Sets the runtime-changeable recommended settings on an existing session."""
    for k, v in _RECOMMENDED.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, if any."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_root(spark: SparkSession) -> str:
    """Shared folder for a job's own tables, progress and checkpoints.

    The session's ``spark.checkpoint.dir`` when set; otherwise a folder below
    the session's warehouse location (``spark.sql.warehouse.dir``), which is
    where the session already keeps its managed tables.  Either way it is
    also made the checkpoint folder of the context, so ``checkpoint()`` cuts
    lineage into the same shared storage.
    """
    root = shared_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_tickwise_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unique folder name below ``root`` for one run's output."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
