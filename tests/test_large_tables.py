"""Work on transactions is done once and needs little memory, whatever share of them one card has."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cardsentry.operators.rules import alerts_by_load_day, first_delivery
from cardsentry.operators.sequence import busy_keys, with_lags
from cardsentry.plans.basics import join_left, repeated_deliveries
from cardsentry.schemas import BLACKLIST, CARDS, HISTORY, TRANSACTIONS

DAY = dt.date(2021, 3, 1)
OWNERS = ("card_num string, account string, valid_to date, client_id string, passport_num string, "
          "passport_valid_to date, phone string, fio string")


@pytest.fixture
def transactions(spark):
    """Three hundred transactions of one card, ten seconds apart."""
    start = dt.datetime(2021, 3, 1, 5, 30)
    rows = [(f"{i:04d}", start + dt.timedelta(seconds=10 * i), "1.00", "C", "PAYMENT", "REJECT", "T", DAY) for i in range(300)]
    return spark.createDataFrame(rows, TRANSACTIONS)


def counted(spark, rows):
    """``rows``, and a counter of how many of them were computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf

    return rows.mapInPandas(count, rows.schema), seen


def test_transactions_pass_their_cards_unsorted(spark, transactions, tmp_path):
    transactions.write.parquet(f"{tmp_path}/card_transactions.parquet")
    spark.createDataFrame([("C", "A", None, None)], CARDS).write.parquet(f"{tmp_path}/cards.parquet")
    joined = join_left(spark, str(tmp_path))
    assert {r["account"] for r in joined.collect()} == {"A"}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_rows_of_a_split_card_are_computed_once(spark, transactions):
    busy = busy_keys(transactions, "card_num", "transaction_date", 50)
    rows, seen = counted(spark, transactions)
    lagged = with_lags(rows, "card_num", [("transaction_date", True)], {"before": ("transaction_id", 3)}, busy).collect()
    assert {r["transaction_id"]: r["before"] for r in lagged} == {f"{i:04d}": f"{i - 3:04d}" if i > 2 else None for i in range(300)}
    assert seen.value == 300


def test_report_of_past_days_reads_transactions_for_owners_and_for_sequences_only(spark, transactions):
    rows, seen = counted(spark, transactions)
    owners = spark.createDataFrame([("C", "A", None, "1", "P", None, "5", "N")], OWNERS)
    alerts = alerts_by_load_day(rows, spark.createDataFrame([], BLACKLIST), spark.createDataFrame([], HISTORY), owners, DAY, DAY)
    # Each follows three rejections within half an hour.
    assert {r["transaction_id"] for r in alerts.where(F.col("event_type") == "suspicious sum").collect()} == {
        f"{i:04d}" for i in range(3, 300)}
    seen.value = 0
    assert len(alerts.collect()) == 297
    assert seen.value <= 600


def before_moving(rows):
    """The steps of a plan that work on the source's rows where they are."""
    return rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].rpartition("Exchange")[2]


def test_first_deliveries_are_not_sorted_within_the_source(transactions, tmp_path):
    transactions.union(transactions).write.parquet(f"{tmp_path}/twice")
    once = first_delivery(transactions.sparkSession.read.parquet(f"{tmp_path}/twice"))
    assert once.count() == 300
    assert "Scan" in before_moving(once) and "Sort" not in before_moving(once)


def test_repeated_deliveries_keep_nothing_per_id_within_the_source(spark, transactions, tmp_path):
    again = transactions.limit(1).withColumn("batch_date", F.lit(dt.date(2021, 3, 2)))
    transactions.union(again).union(again).write.parquet(f"{tmp_path}/card_transactions.parquet")
    repeated = repeated_deliveries(spark, str(tmp_path))
    assert [tuple(r)[1:] for r in repeated.collect()] == [(3, 2, DAY, dt.date(2021, 3, 2))]
    assert "Scan" in before_moving(repeated) and "Aggregate" not in before_moving(repeated)
