"""Session helpers: scratch locations for checkpoints and written tables.

Jobs that cut lineage or write next versions of tables put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that setting must name shared storage; only a local session without it gets
a fresh private folder, the way a test would.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the
    SparkContext).  A local-mode session without one gets a new private
    folder; any other session without one is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and written tables"
            )
        root = tempfile.mkdtemp(prefix="leadflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/leadflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` reliably in the checkpoint folder and return it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df, name: str):
    """Write ``df`` as Parquet in the checkpoint folder and return it read back.

    Unlike a checkpoint, later jobs read only the columns they need, and
    Spark knows the table's size when it plans a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
