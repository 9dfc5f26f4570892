"""Written steps: tables in the shared run folder that cut lineage between stages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staffcast.session import run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Free shuffle files as soon as each job inside ends, where Spark has the setting."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


class Steps:
    """Intermediate tables of one run, each written once and read back.

    They lie under ``spark.checkpoint.dir``, so a lost executor costs no more than the tasks it ran.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, job)

    def write(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        path = f"{self.folder}/{name}"
        with shuffles_dropped(self.spark):
            df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)
