"""Session helpers: where jobs keep intermediate state.

Jobs that need a scratch or state folder take it under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a fresh temporary folder of its own; on a cluster an unset
checkpoint folder is an error, since a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="reviewlake-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


# Settings the jobs are designed around; a cluster's own values take
# precedence where it sets them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints taken by incremental refreshes are removed once unused,
    # so a long-running stream does not accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def settings(**conf: str) -> dict[str, str]:
    """The recommended settings with overrides given as keyword arguments,
    dots written as double underscores (``spark__sql__shuffle__partitions``)."""
    return {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}


def builder(app_name: str = "reviewlake", master: str | None = None, **conf: str):
    """A ``SparkSession.Builder`` with ``settings(**conf)``, e.g.
    ``builder(spark__sql__shuffle__partitions="2000")``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in settings(**conf).items():
        b = b.config(key, value)
    return b
