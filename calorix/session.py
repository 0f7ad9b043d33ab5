"""Session construction and the shared work folder used for checkpoints and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every calorix job relies on: UTC wall clock and adaptive execution.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "calorix", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir`` (read from the session).

    On a cluster this folder must be on shared storage, so it is never invented
    here. Only a local-mode session without the setting gets a fresh private
    folder (created once per session) so that local runs and tests work.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if _LOCAL_ROOT.get(id(sc)):
        return _LOCAL_ROOT[id(sc)]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="calorix-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOT[id(sc)] = root
    return root


_LOCAL_ROOT: dict[int, str] = {}


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared work folder for one run of one job.

    Nothing is created here; Spark's writers and stream checkpoints create it.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
