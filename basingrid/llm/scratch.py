"""Intermediate tables of one run, kept as Parquet in the session's shared folder.

A written table cuts the lineage: when an executor is lost, later stages read the files again instead
of repeating all the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basingrid.session import run_dir


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self.current, self.written = spark, run_dir(spark, job), {}, 0

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return it as read back; an earlier table of this run and name is deleted."""
        self.written += 1
        path = f"{self.path}/{name}-{self.written}"
        table.write.parquet(path)
        self.drop(name)
        self.current[name] = path
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run has written and no longer needs."""
        for name in names:
            if name in self.current:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.current.pop(name))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
