"""Where jobs keep the zones and tables they write.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
a job never falls back to a machine-local folder.  Each call of ``run_dir``
returns a fresh folder below it, so reruns never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder to write to")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder ``<shared>/batchflow/<name>/<unique id>`` (created lazily by writers)."""
    return f"{shared_dir(spark)}/batchflow/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable file or folder exists at ``path`` (any Hadoop file system)."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_none_").load(path).schema
        return True
    except Exception as exc:  # AnalysisException: PATH_NOT_FOUND
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
