"""Where jobs keep the tables, snapshots and stream checkpoints they write.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir`` (Spark's checkpoint directory).  When it is unset,
which only happens in local sessions such as tests, a private folder is made
and registered as the checkpoint directory.
"""

from __future__ import annotations

import getpass
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when missing."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="palestra-")
    sc.setCheckpointDir(base)
    return base


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/palestra/{job}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder where ``job`` keeps its tables for the data under ``root``, the same in every run.

    It lies below the folder that ``spark.checkpoint.dir`` names, not in Spark's own part of it, which is new in each session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = f"{tempfile.gettempdir()}/palestra-{getpass.getuser()}"
    return f"{base.rstrip('/')}/palestra/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
