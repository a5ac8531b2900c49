"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.sources.tables import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` as Parquet and read back; the folder is removed when the application ends."""
    df.write.parquet(folder)
    path, files = _located(df.sparkSession, folder)
    files.deleteOnExit(path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once, in a new folder, and read back.

    The copy lies in the shared folder, so later steps neither recompute it
    nor depend on one executor. It is removed when the application ends.
    """
    return stored(df, fresh_dir(df.sparkSession, label))


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``stored`` wrote in this run, once nothing reads it any more."""
    path, files = _located(spark, folder)
    files.delete(path, True)


def _located(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
