"""Shared-storage helpers.

Jobs that cut lineage or write intermediate tables do so under the shared
folder the cluster names in ``spark.checkpoint.dir``, never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also points the SparkContext at it, so that ``DataFrame.checkpoint()``
    writes there.  Raises when the setting is missing: silently falling
    back to a local folder would break as soon as an executor is lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach (HDFS, S3, a shared mount)"
            )
        sc.setCheckpointDir(configured)
    return configured or current


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/staffcast/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back.

    Each reader then scans files instead of repeating the work, and Spark knows the table's size,
    so it broadcasts the small ones only.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
