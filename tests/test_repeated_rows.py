"""Queries on the original merge's history give a terminal without an id very many equal rows, and share that work."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.plans import terminals
from cardsentry.schemas import TERMINAL_SNAPSHOTS

QUERIES = ["diff_deleted", "scd2_current", "scd2_delete", "scd2_merge", "scd2_rebuild", "scd2_upsert"]


@pytest.fixture(scope="module")
def lists(spark, tmp_path_factory):
    """Twenty-one daily lists, the first with a terminal without an id."""
    days = [dt.date(2021, 3, 28) - dt.timedelta(days=i) for i in range(20, -1, -1)]
    rows = [(day, "T1", "POS", "C", "X") for day in days] + [(days[0], None, "ATM", "C", "Y")]
    folder = tmp_path_factory.mktemp("lists")
    spark.createDataFrame(rows, TERMINAL_SNAPSHOTS).write.parquet(f"{folder}/terminal_snapshots.parquet")
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_many_copies_are_made_by_several_tasks(spark, lists, name):
    rows = getattr(terminals, name)(spark, lists).where(F.col("terminal_id").isNull())
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    # The row itself and its copies: they double with every list after the second.
    assert sum(per_task) in (1 << 19, 1 << 20)
    assert max(per_task) <= sum(per_task) / 2
