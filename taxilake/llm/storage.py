"""Intermediate tables written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.session import work_dir

#: A number that each row has to itself, whatever its doc_id.
ROW_KEY = "row_key__"


class Workspace:
    """A fresh folder of intermediate tables for one run of one operator.

    A saved table cuts the lineage: what follows survives lost executors without
    computing it again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.count = spark, work_dir(spark, name), 0

    def _delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back; a name that is saved again leaves the earlier table be."""
        self.count += 1
        path = f"{self.root}/{name}-{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def numbered(self, df: DataFrame) -> DataFrame:
        """``df`` with ROW_KEY, written so that the numbers stay; a table that has the column already is returned as it is."""
        return df if ROW_KEY in df.columns else self.save(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "numbered")

    def finish(self, result: DataFrame, name: str) -> DataFrame:
        """Write the operator's result to a folder of its own and delete this one."""
        kept = Workspace(self.spark, name).save(result, "result")
        self._delete(self.root)
        return kept
