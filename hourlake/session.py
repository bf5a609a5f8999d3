"""Session settings the jobs rely on.

All event times are UTC instants. Spark derives calendar dates and hours in
the session time zone, so every job pins it to UTC before building a plan.

Jobs that write intermediate tables (lakes, table versions, streaming
checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only when that setting is absent (a local session,
as in tests) is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so dates and hours are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Otherwise a
    folder is made once per session and registered as the checkpoint folder,
    which is only appropriate for local sessions.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a unique child folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="hourlake-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key])
    return _LOCAL_ROOT[key]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
