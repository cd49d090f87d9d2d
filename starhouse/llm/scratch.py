"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starhouse.session import checkpoint_dir


class Scratch:
    """Parquet tables that one run writes to cut lineage and drops when it no longer needs them.

    They lie on shared storage, so a lost executor costs at most the tasks it
    was running.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return self._written.setdefault(name, f"{self.root}/{name}")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote; others are left alone."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
