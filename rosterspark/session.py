"""Spark session defaults and the shared folder for job state.

Jobs that write snapshots, checkpoints or exports keep them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rosterspark") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only for local runs."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="rosterspark-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def kept_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder in which every run of a job on the same data finds what earlier ones left."""
    return state_dir(spark, job, hashlib.sha256(data_dir.encode()).hexdigest()[:12])


def state_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder for one run of one job under the checkpoint root.

    Pass the same ``run_id`` to resume or re-run a job on its earlier state;
    without it every call starts from a folder of its own.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "rosterspark", job, run_id)
