"""Worked cases of the city and rejection rules, as written and strict."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import history as H
from cardsentry.operators import rules as R
from cardsentry.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINAL_SNAPSHOTS, TRANSACTIONS

DAY = dt.date(2021, 3, 1)


def owners(spark):
    # Made-up owner rows for the test.
    clients = spark.createDataFrame(
        [("1", "Ivanov", "Ivan", None, None, "1111 111111", None, "+7 900 000-00-00", None, None)], CLIENTS
    )
    accounts = spark.createDataFrame([("A1", None, "1", None, None)], ACCOUNTS)
    cards = spark.createDataFrame([("C1", "A1", None, None)], CARDS)
    return clients, accounts, cards


def tx(spark, events, card="C1"):
    rows = []
    for i, (ts, terminal, result) in enumerate(events):
        rows.append((f"{i:03d}", dt.datetime.fromisoformat(ts), "1.00", card, "PAYMENT", result, terminal, DAY))
    return spark.createDataFrame(rows, TRANSACTIONS)


def city_history(spark):
    snaps = spark.createDataFrame(
        [(DAY, "TA", "POS", "A", "x"), (DAY, "TB", "POS", "B", "y")], TERMINAL_SNAPSHOTS
    )
    return H.rebuild_strict_history(snaps)


CITY = [
    ([("2021-03-01 10:00:00", "TA"), ("2021-03-01 10:10:00", "TA")], 0, 0),
    ([("2021-03-01 10:00:00", "TA"), ("2021-03-01 10:59:59", "TB")], 1, 1),
    ([("2021-03-01 10:00:00", "TA"), ("2021-03-01 11:00:00", "TB")], 1, 0),
    ([("2021-03-01 23:50:00", "TA"), ("2021-03-02 00:10:00", "TB")], 1, 1),
    ([("2021-03-01 10:00:00", "TA"), ("2021-03-01 10:10:00", "TB"), ("2021-03-01 10:20:00", "TA")], 2, 2),
    ([("2021-03-01 10:00:00", "TA"), ("2021-03-01 10:10:00", "T?"), ("2021-03-01 10:20:00", "TB")], 0, 1),
]


@pytest.mark.parametrize("events,as_written,strict", CITY)
def test_city_cases(spark, events, as_written, strict):
    clients, accounts, cards = owners(spark)
    t = tx(spark, [(ts, term, "SUCCESS") for ts, term in events])
    hist = city_history(spark)
    got_aw = R.fraud_city(clients, accounts, cards, t, hist, DAY).count()
    got_strict = R.fraud_city_strict(clients, accounts, cards, R.transactions_once(t), hist, DAY).count()
    assert (got_aw, got_strict) == (as_written, strict)


def _rejects(seq):
    out = []
    for tok in seq.split():
        kind, minute = tok[0], int(tok[1:])
        out.append((f"2021-03-01 10:{minute:02d}:00", "TA", "REJECT" if kind == "R" else "SUCCESS"))
    return out


REJECTS = [
    ("R0 R5 R10", 0, 0),
    ("R0 R5 R10 S29", 1, 1),
    ("R0 R5 R10 S30", 0, 0),
    ("R0 R5 R10 S31", 1, 0),
    ("R0 R5 R10 R15", 1, 1),
    ("R0 R5 R10 R15 S20", 2, 2),
    ("R0 S5 R10 S15", 0, 0),
]


@pytest.mark.parametrize("seq,as_written,strict", REJECTS)
def test_reject_cases(spark, seq, as_written, strict):
    clients, accounts, cards = owners(spark)
    t = tx(spark, _rejects(seq))
    got_aw = R.fraud_rejects(clients, accounts, cards, t, DAY).count()
    got_strict = R.fraud_rejects_strict(clients, accounts, cards, R.transactions_once(t), DAY).count()
    assert (got_aw, got_strict) == (as_written, strict)


def test_null_card_rejects(spark):
    clients, accounts, cards = owners(spark)
    t = tx(spark, _rejects("R0 R5 R10 S15"), card=None)
    aw = R.fraud_rejects(clients, accounts, cards, t, DAY).collect()
    assert len(aw) == 1 and aw[0]["passport"] is None and aw[0]["fio"] == ""
    assert R.fraud_rejects_strict(clients, accounts, cards, R.transactions_once(t), DAY).count() == 0


def test_passport_and_account_cases(spark):
    # Made-up clients: expiry on March 2, listed on March 2, and one without expiry.
    clients = spark.createDataFrame(
        [
            ("1", "L1", "F1", None, None, "0001 000001", dt.date(2021, 3, 2), "+1", None, None),
            ("2", "L2", "F2", None, None, "0002 000002", dt.date(2040, 1, 1), "+2", None, None),
            ("3", "L3", "F3", None, None, "0003 000003", None, "+3", None, None),
        ],
        CLIENTS,
    )
    accounts = spark.createDataFrame(
        [("A1", dt.date(2021, 3, 2), "1", None, None), ("A2", None, "2", None, None), ("A3", None, "3", None, None)],
        ACCOUNTS,
    )
    cards = spark.createDataFrame([("C1", "A1", None, None), ("C2", "A2", None, None), ("C3", "A3", None, None)], CARDS)
    blacklist = spark.createDataFrame(
        [(dt.date(2021, 3, 2), "0002 000002", dt.date(2021, 3, 2)), (dt.date(2021, 3, 2), "0003 000003", dt.date(2021, 3, 2))],
        "date date, passport string, batch_date date",
    )
    rows = []
    for card in ("C1", "C2", "C3"):
        for day in (1, 2, 3):
            rows.append((f"{card}{day}", dt.datetime(2021, 3, day, 12), "1.00", card, "PAYMENT", "SUCCESS", "TA", dt.date(2021, 3, day)))
    t = spark.createDataFrame(rows, TRANSACTIONS)
    once = R.transactions_once(t)
    cutoff = dt.date(2021, 3, 3)
    per = lambda df: {r["passport"]: r["count"] for r in df.groupBy("passport").count().collect()}
    assert per(R.fraud_passport(clients, accounts, cards, t, blacklist, cutoff)) == {"0001 000001": 3, "0002 000002": 3}
    assert per(R.fraud_passport_strict(clients, accounts, cards, once, blacklist, cutoff)) == {
        "0001 000001": 1, "0002 000002": 2, "0003 000003": 2,
    }
    assert per(R.fraud_account(clients, accounts, cards, t, cutoff)) == {"0001 000001": 3}
    assert per(R.fraud_account_strict(clients, accounts, cards, once, cutoff)) == {"0001 000001": 1}
