"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.session import run_folder


class Scratch:
    """A new folder for one run; written tables cut the lineage, so a lost executor costs one step."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._made: set[str] = set()

    def save(self, name: str, df: DataFrame, compression: str | None = None) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path, compression=compression)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer needs."""
        jvm = self.spark._jvm
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        for path in (f"{self.folder}/{n}" for n in names):
            if path in self._made:
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)
                self._made.discard(path)
