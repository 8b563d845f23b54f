"""Scratch folders for layers a job writes.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder.  Only
a local-mode session without that setting (a laptop or a test) gets a folder
of its own, which is then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(_CONF, root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, named for its purpose."""
    return f"{shared_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Within the block, a query's shuffle files go as soon as it ends; for writes, whose shuffles nothing reads again."""
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)
