"""Reports of past days in one pass, corrected files, differences between reports, linked clients."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cardsentry.plans import daily as D
from cardsentry.schemas import TRANSACTIONS
from cardsentry.session import new_run_dir
from cardsentry.sources.tables import BankTables

DAYS = D.batch_days()[:3]


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def job(spark, sf001):
    done = D.DailyJob(spark, sf001, new_run_dir(spark, "test-past"), strict=True)
    done.run(DAYS)
    return done


def test_one_pass_equals_daily_runs(spark, sf001, job):
    want = bag(job.report())
    assert bag(D.daily_report_backfill(spark, sf001, DAYS[0], DAYS[2])) == want
    narrow = D.daily_report_backfill(spark, sf001, DAYS[1], DAYS[1])
    assert bag(narrow) == bag(job.report().where(F.col("report_dt") == DAYS[1]))
    job.refill_report(DAYS[1], DAYS[2])
    assert bag(job.report()) == want


def test_day_without_alerts_loses_its_old_report(spark, job):
    path = new_run_dir(spark, "test-replace")
    rows = job.report()
    D.replace_report_days(spark, rows, path, DAYS)
    D.replace_report_days(spark, rows.where(F.lit(False)), path, DAYS[:1])
    assert bag(spark.read.schema(rows.schema).parquet(path)) == bag(rows.where(F.col("report_dt") > DAYS[0]))


def test_corrected_file_takes_over_repeated_transactions(spark, sf001):
    card = BankTables(spark, sf001).cards.where("card_num is not null").first()["card_num"]
    job = D.DailyJob(spark, sf001, new_run_dir(spark, "test-corrected"), strict=True)
    job.run(DAYS[:1])
    at = dt.datetime(2021, 3, 1, 12)

    def row(number, day, card_num=card):
        return (number, at, "1.00", card_num, "PAYMENT", "SUCCESS", None, day)

    early, late = dt.date(2021, 2, 27), dt.date(2021, 2, 28)
    with pytest.raises(D.UnreadableFile):  # a card number made up for the test
        job.reload_transactions(spark.createDataFrame([row("x1", early, "no such card")], TRANSACTIONS))
    job.reload_transactions(spark.createDataFrame([row("x1", late), row("x2", late)], TRANSACTIONS))
    for _ in range(2):
        job.reload_transactions(spark.createDataFrame([row("x1", early)], TRANSACTIONS))
        own = job.facts().where("transaction_id like 'x%'").select("transaction_id", "batch_date")
        assert bag(own) == Counter([("x1", early), ("x2", late)])
