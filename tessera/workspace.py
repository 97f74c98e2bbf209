"""Where jobs keep the folders they create.

Streaming checkpoints, result tables and lineage cuts must live on storage
every executor sees.  The cluster names that place in the session setting
``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the folder ``_checkpoints`` inside the
    session's warehouse (``spark.sql.warehouse.dir``, which a cluster keeps
    on shared storage) is used.  The session's settings are left as they are.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root (created on first write)."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` once and return a DataFrame that reads the result.

    The rows are written as a Parquet table in a fresh folder under the
    shared root and read back, so later steps that use the result more than
    once neither recompute it nor depend on its lineage; the table survives
    the loss of executors.  (A reliable ``checkpoint()`` would compute the
    input twice unless it were also cached.)
    """
    spark = spark or df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
