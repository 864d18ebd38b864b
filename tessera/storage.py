"""Where jobs put what they write: model folders, tables and stream checkpoints.

Jobs never invent a machine-local folder.  They write below the shared folder
that the cluster names as its checkpoint directory (``spark.checkpoint.dir``),
or below a path the caller passes in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return found.rstrip("/")


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path (not yet created) below the shared folder."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
