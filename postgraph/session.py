"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a job of this package expects; callers can override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "postgraph", conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults applied (existing settings win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without one gets a fresh
    private folder; on a cluster the setting is required, because executors would not see
    each other's files in a folder of one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
        path = path or context.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        context = None  # a remote session has no local SparkContext
    if not path:
        if not spark.conf.get("spark.master", "").split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="postgraph-")
        spark.conf.set("spark.checkpoint.dir", path)
    if context is not None:
        context.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df, label: str = "table"):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Use where a result feeds several branches of a plan that the optimizer would otherwise
    recompute separately, or between rounds of an iterative job.  Reading back a written
    table cuts the lineage (a lost executor does not force recomputation from the raw
    input), computes the rows only once (an eager ``checkpoint()`` runs its plan twice and
    stores rows with Java serialization) and gives the planner the table's real size.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(os.path.join(path, "data"))
    return spark.read.parquet(os.path.join(path, "data"))
