"""Where jobs keep the files they make: a shared folder named by the session.

On a cluster the folder must be visible to every executor, so it comes from the session's
``spark.checkpoint.dir``. Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared work folder, choosing one only for a local session without one."""
    found = spark.conf.get(CHECKPOINT_KEY, None)
    if not found:
        found = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="ferry-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_KEY, local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared work folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe name unique to this call, for schemas that a job creates for itself."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
