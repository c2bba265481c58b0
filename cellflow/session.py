"""Session settings and the shared storage root used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on. They are session-scoped and safe to
# set on a shared session: adaptive execution re-plans joins and partition
# counts from runtime sizes, and variant parsing keeps the last duplicate key.
JOB_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

WAREHOUSE_CONF = "spark.cellflow.warehouse"


def build_session(master: str | None = None, app_name: str = "cellflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the master, the number of shuffle partitions and all resources come
    from spark-submit; only what is passed here overrides them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **JOB_SQL_CONF,
    }
    base.update(conf)
    for key, value in base.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session-level SQL options the jobs depend on."""
    for key, value in JOB_SQL_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write stored tables and streaming checkpoints below it, so that every
    executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where stored layers live: ``spark.cellflow.warehouse``, else below the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/cellflow"


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job (never reused, never deleted by us)."""
    return f"{warehouse_root(spark)}/{kind}/{uuid.uuid4().hex}"
