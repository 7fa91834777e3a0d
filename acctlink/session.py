"""Session helpers: scratch storage for lineage cuts and saved state.

Iterative jobs write intermediate tables (vertex state, contracted graphs) and
read them back. That cuts the lineage, resets Catalyst's size estimates and
lets a lost executor recompute from storage rather than from the first sweep.
On a cluster the folder must be shared storage, which the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent on a local-mode
session do we create a folder of our own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps
from threading import Lock

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup = {"lock": Lock(), "jobs": 0, "before": "false"}


def frees_shuffles(job: Callable) -> Callable:
    """For a job of many steps on a DataFrame, its first argument: the shuffle files of each
    step are deleted when the step ends, so the job needs the disk of its largest step, not
    of all of them. Such jobs may call each other and run side by side."""
    @wraps(job)
    def run(df, *args, **kw):
        conf = df.sparkSession.conf
        with _cleanup["lock"]:
            if not _cleanup["jobs"]:
                _cleanup["before"] = conf.get(CLEANUP_CONF, "false")
                conf.set(CLEANUP_CONF, "true")
            _cleanup["jobs"] += 1
        try:
            return job(df, *args, **kw)
        finally:
            with _cleanup["lock"]:
                _cleanup["jobs"] -= 1
                if not _cleanup["jobs"]:
                    conf.set(CLEANUP_CONF, _cleanup["before"])
    return run


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh folder under the system temp
    folder; a cluster session without one is an error, since a machine-local
    folder would not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; iterative jobs need a shared folder"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="acctlink-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it
    (local, HDFS or object store alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, whatever file system serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (a superseded intermediate table).

    Callers pass only paths they created in the same run, never a path that
    came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
