"""Where jobs write their tables: a fresh folder under the cluster's checkpoint folder.

The shared folder is read from the session (``spark.checkpoint.dir``). Only
a local session without that setting gets a folder of its own, under the
system temporary folder; a cluster session without it is an error, since a
machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tripwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job``; Spark's writers make the folder on whichever store it lies."""
    return f"{shared_root(spark).rstrip('/')}/tripwise/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet (failing if the path exists) and returns the stored table.

    Reading the stored table back cuts the lineage: later steps and retries
    start from the files, not from the raw telemetry.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, on whichever store it lies."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
