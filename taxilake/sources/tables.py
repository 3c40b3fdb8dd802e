"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root`` (``{root}/{name}.parquet``).

    Turns ANSI mode on, which the strict casts of all jobs rely on.
    """
    spark.conf.set("spark.sql.ansi.enabled", "true")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
