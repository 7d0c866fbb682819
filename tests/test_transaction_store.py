"""Transactions that arrive as a stream are stored once, and stay where they are when they are read again."""

import datetime as dt

from cardsentry.schemas import CARDS, TRANSACTIONS
from cardsentry.streaming.jobs import TransactionStore

DAY = dt.date(2021, 3, 2)


def delivery(number, card, file_day):
    values = {"transaction_id": number, "transaction_date": dt.datetime(2021, 3, 2, 12), "card_num": card, "batch_date": dt.date(2021, 3, file_day)}
    return tuple(values.get(name, "x") for name in TRANSACTIONS.names)


def test_only_transactions_in_quarantine_are_compared(spark, tmp_path):
    cards = spark.createDataFrame([tuple({"card_num": "C", "account": "A"}.get(name) for name in CARDS.names)], CARDS)
    store = TransactionStore(spark, str(tmp_path), cards)
    files = [[delivery("1", "C", 2), delivery("2", "?", 2), delivery("3", "C", 2), delivery("4", None, 2)],
             [delivery("1", "C", 3), delivery("2", "C", 3), delivery("3", "?", 3), delivery("5", "?", 3)]]
    for number, rows in enumerate(files):
        assert store.ingest(spark.createDataFrame(rows, TRANSACTIONS), number) == [DAY]
    assert sorted(r["transaction_id"] for r in store.facts().collect()) == ["1", "2", "3", "4"]
    assert sorted((r["transaction_id"], r["card_num"]) for r in store.quarantine().collect()) == [("2", "?"), ("3", "?"), ("5", "?")]
    found = store.delivered([DAY])
    assert sorted((r["transaction_id"], r["card_num"], r["batch_date"].day) for r in found.collect()) == [
        ("1", "C", 2), ("2", "?", 2), ("3", "C", 2), ("5", "?", 3)]
    # The few ids in quarantine are sent to the facts, not the facts to them.
    assert "BroadcastHashJoin [transaction_id" in found._jdf.queryExecution().executedPlan().toString()
