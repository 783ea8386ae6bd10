"""Where jobs keep the tables, checkpoints and staging folders they create.

Jobs that need a folder of their own put it under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts.
Only a local session without that setting gets a private temporary folder, set
as the context's checkpoint folder so later calls agree.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions that lack one."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        # The setting cannot change in a running session; the context's
        # checkpoint folder can, and later calls read it back from there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changeline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/changeline/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def hadoop_is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def hadoop_list(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def hadoop_delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)
