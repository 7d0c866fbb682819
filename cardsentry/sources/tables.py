"""Scans of the source-system tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import SOURCE_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of one source table (``<data_dir>/<name>.parquet``), declared types.

    The schema is declared, not inferred, so a file with other types fails
    instead of silently changing the warehouse.
    """
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


class BankTables:
    """Lazy handles on the six source tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("clients",):
            name = "bank_clients"
        if name in ("transactions",):
            name = "card_transactions"
        if name in ("snapshots", "terminals"):
            name = "terminal_snapshots"
        if name in ("blacklist",):
            name = "passport_blacklist"
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
