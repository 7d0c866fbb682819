"""Splitting a hot key across tasks gives exactly the unsplit window."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.sequence import busy_keys, with_lags
from cardsentry.sources.tables import read_table

LAGS = {"p1": ("oper_result", 1), "p2": ("oper_result", 2), "p3": ("transaction_date", 3)}
ORDER = [("transaction_date", True), ("transaction_id", True)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_split_equals_plain(spark, request, folder):
    tx = read_table(spark, request.getfixturevalue(folder), "card_transactions").select(
        "transaction_id", "transaction_date", "card_num", "oper_result", "batch_date"
    )
    plain = with_lags(tx, "card_num", ORDER, LAGS)
    busy = busy_keys(tx, "card_num", "transaction_date", 40)
    assert busy
    split = with_lags(tx, "card_num", ORDER, LAGS, busy)
    cols = ["transaction_id", "batch_date", "p1", "p2", "p3"]
    # Repeated deliveries tie on (time, id); compare the lags as multisets per id.
    a = Counter(tuple(r) for r in plain.select(*cols).collect())
    b = Counter(tuple(r) for r in split.select(*cols).collect())
    assert sum(a.values()) == sum(b.values()) == tx.count()
    assert a == b


def test_burst_within_one_minute_is_cut_by_rows(spark):
    # 600 rows in one minute, and two rows a year away on either side.
    times = ["2020-03-01 00:00:00", *(f"2021-03-01 00:00:{i // 10:02d}" for i in range(600)), "2022-03-01 00:00:00"]
    rows = [(f"{i:05d}", t, "HOT", "REJECT") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "transaction_id string, ts string, card_num string, oper_result string")
    df = df.withColumn("transaction_date", F.col("ts").cast("timestamp_ntz")).drop("ts")
    (busy,) = busy_keys(df, "card_num", "transaction_date", 50)
    assert busy.key == "HOT" and len(busy.cuts) >= 10
    slices = Counter(sum(cut <= r["transaction_date"] for cut in busy.cuts) for r in df.collect())
    assert max(slices.values()) <= 100
    out = with_lags(df, "card_num", ORDER, {"p3": ("transaction_id", 3)}, [busy]).collect()
    got = {r["transaction_id"]: r["p3"] for r in out}
    assert all(got[f"{i:05d}"] == (f"{i - 3:05d}" if i >= 3 else None) for i in range(602))


def test_rows_without_time_keep_their_place(spark):
    rows = [(f"{i:03d}", None if i >= 90 else f"2021-03-01 00:{i // 60:02d}:{i % 60:02d}", None, "SUCCESS") for i in range(100)]
    df = spark.createDataFrame(rows, "transaction_id string, ts string, card_num string, oper_result string")
    df = df.withColumn("transaction_date", F.col("ts").cast("timestamp_ntz")).drop("ts")
    busy = busy_keys(df, "card_num", "transaction_date", 20)
    out = with_lags(df, "card_num", ORDER, {"p1": ("transaction_id", 1)}, busy).collect()
    assert {r["transaction_id"]: r["p1"] for r in out} == {f"{i:03d}": f"{i - 1:03d}" if i else None for i in range(100)}
