"""Session-level helpers: where jobs keep intermediate and scratch tables.

Jobs that cut lineage or stage tables write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(a local session, a test) is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_lock = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a private temporary folder; a cluster
    session must name a shared one.
    """
    with _lock:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            master = spark.sparkContext.master
            if not master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="hackney-")
            spark.conf.set("spark.checkpoint.dir", root)
        try:
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            # Sessions without a SparkContext (Spark Connect) keep only the conf.
            pass
        return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
