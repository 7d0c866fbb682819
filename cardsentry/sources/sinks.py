"""Writers: replace a table, append to it, or replace only some partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardsentry.session import new_run_dir


def write_replace(df: DataFrame, path: str) -> None:
    """Store ``df`` as a fresh table at ``path``, replacing earlier contents."""
    df.write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; with ``partition_by`` each value gets its own folder."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``, keep all others.

    Dynamic partition overwrite makes a rerun of a batch idempotent: the
    batch's partitions are rewritten and nothing is added twice. Files are
    committed when the job succeeds, so a failed write leaves the old
    partitions in place.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_day(df: DataFrame, path: str, column: str, day: dt.date) -> None:
    """Replace the partition of one day, also where ``df`` has no rows left for it."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")


def file_system(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as this store takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if none was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, survives lost executors, and gives later joins plain
    scans on both sides, whose skewed partitions adaptive execution can split.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
