"""Written tables in the cluster's shared folder, used to cut lineage between steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.session import run_folder


class Scratch:
    """Tables of one run, in a new folder below ``spark.checkpoint.dir``.

    A written table survives a lost executor and is read again instead of being
    computed again. ``drop`` removes a table that this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{self._count:03d}-{name}"
        self._count += 1
        df.write.option("compression", "zstd").parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out.written_to = path
        return out

    def drop(self, table: DataFrame) -> None:
        """Remove a table returned by ``save`` of this run."""
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(table.written_to)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
