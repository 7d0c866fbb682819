"""Streaming ingest, alerts and terminal history with exactly-once file outputs.

Each micro-batch is handled in ``foreachBatch`` and writes only partitions
keyed by its batch id (or by the days it touches) with dynamic partition
overwrite. A batch replayed after a restart from the checkpoint therefore
rewrites the same partitions and stores nothing twice.

Transactions are kept once per transaction_id, partitioned by event day
(copies of a transaction share its time, hence its day), so the duplicate
check of a batch reads only the days the batch touches. Alerts are
recomputed per event day from the stored transactions: a sequence rule
looks back at most one hour, so day ``a`` needs only days ``a - 1`` and
``a``, and a batch touching day ``d`` can change alerts of ``d`` and
``d + 1`` only. Late rows are therefore included however late they are,
without unbounded streaming state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators import rules as R
from cardsentry.operators.history_store import HistoryStore, strict_merge
from cardsentry.operators.loading import TX_COLUMNS
from cardsentry.schemas import STRICT_REPORT, TERMINAL_SNAPSHOTS, TRANSACTIONS
from cardsentry.sources.sinks import read_or_empty, write_partitions, write_replace

FACT_SCHEMA = T.StructType(
    list(TRANSACTIONS.fields)
    + [T.StructField("event_day", T.DateType()), T.StructField("batch_id", T.LongType())]
)
ALERT_SCHEMA = T.StructType(list(STRICT_REPORT.fields) + [T.StructField("alert_day", T.DateType())])
QUARANTINE_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("reason", T.StringType())])


def _days(df: DataFrame, col: str) -> list[dt.date]:
    # Distinct days of one micro-batch: bounded by the calendar.
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


class TransactionStore:
    """Deduplicated transactions (one row per id, first delivery kept) plus quarantine."""

    def __init__(self, spark: SparkSession, root: str, cards: DataFrame):
        self.spark = spark
        self.root = root
        self.known = cards.where(F.col("card_num").isNotNull()).select(F.col("card_num").alias("_kc")).distinct()

    @property
    def facts_path(self) -> str:
        return f"{self.root}/transactions"

    def facts(self) -> DataFrame:
        return read_or_empty(self.spark, self.facts_path, FACT_SCHEMA)

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA)

    def delivered(self, days: list[dt.date]) -> DataFrame:
        """The first delivery of every transaction of ``days`` with a card, those on unknown cards included.

        Days are chosen before repeats are removed, so only their partitions are read. Facts
        hold a transaction once, so only those in quarantine too are compared, and the others stay where they are.
        """
        facts, unknown = [rows.where(F.col("event_day").isin(days)).select(*TX_COLUMNS) for rows in (self.facts(), self.quarantine())]
        marked = facts.join(unknown.select(F.col("transaction_id").alias("_again")).distinct(), F.col("transaction_id") == F.col("_again"), "left")
        once = F.col("_again").isNull() & F.col("transaction_id").isNotNull()
        compared = R.first_delivery(marked.where(~once).drop("_again").unionByName(unknown))
        return marked.where(once).drop("_again").unionByName(compared).where(F.col("card_num").isNotNull())

    def _unknown_cards(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Cards of a micro-batch that are in no list. They are stored, so that Spark knows how few they are."""
        path = f"{self.root}/unknown_cards/batch_id={batch_id}"
        used = rows.where(F.col("card_num").isNotNull()).select(F.col("card_num").alias("_unknown")).distinct()
        write_replace(used.join(self.known, F.col("_unknown") == F.col("_kc"), "left_anti"), path)
        return self.spark.read.schema("_unknown string").parquet(path)

    def ingest(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Store a micro-batch; return the event days of its rows."""
        rows = batch.select(*TX_COLUMNS).withColumn("event_day", F.to_date("transaction_date"))
        unknown, on_unknown = self._unknown_cards(rows, batch_id), F.col("card_num") == F.col("_unknown")
        bad = rows.join(unknown, on_unknown, "left_semi").withColumn("batch_id", F.lit(batch_id)).withColumn(
            "reason", F.lit("unknown card")
        )
        write_partitions(bad, f"{self.root}/quarantine", ["batch_id"])
        good = rows.join(unknown, on_unknown, "left_anti")
        days = _days(rows, "event_day")
        if not days:
            return []
        earlier = self.facts().where(F.col("event_day").isin(days) & (F.col("batch_id") < batch_id))
        new = (
            good.join(earlier.select("transaction_id"), "transaction_id", "left_anti")
            .groupBy("transaction_id")
            .agg(F.min_by(F.struct(*[c for c in TX_COLUMNS if c != "transaction_id"], "event_day"), "batch_date").alias("_f"))
            .select("transaction_id", "_f.*")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        write_partitions(new.select(*[f.name for f in FACT_SCHEMA.fields]), self.facts_path, ["event_day", "batch_id"])
        return days


class AlertStore:
    """Strict alerts of one rule, partitioned by the day of the alerted transaction."""

    def __init__(self, spark: SparkSession, root: str, rule, facts: TransactionStore):
        self.spark = spark
        self.path = f"{root}/alerts"
        self.rule = rule
        self.facts = facts

    def recompute(self, days: list[dt.date]) -> None:
        days = sorted(set(days))
        if not days:
            return
        context_days = sorted(set(days) | {d - dt.timedelta(days=1) for d in days})
        context = self.facts.delivered(context_days)
        busy = R.busy_cards(self.facts.facts().where(F.col("event_day").isin(context_days)))
        alerts = self.rule(context, busy).withColumn("alert_day", F.col("event_dt")).where(F.col("alert_day").isin(days))
        # One marker row per recomputed day, so a day that lost all its alerts
        # is still rewritten; markers have a null transaction_id.
        markers = self.spark.createDataFrame([(d,) for d in days], "alert_day date")
        for f in STRICT_REPORT.fields:
            markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
        out = alerts.select(*[f.name for f in ALERT_SCHEMA.fields]).unionByName(
            markers.select(*[f.name for f in ALERT_SCHEMA.fields])
        )
        write_partitions(out, self.path, ["alert_day"])

    def alerts(self) -> DataFrame:
        cols = [f.name for f in STRICT_REPORT.fields]
        return read_or_empty(self.spark, self.path, ALERT_SCHEMA).where(F.col("transaction_id").isNotNull()).select(*cols)


class StreamingHistory:
    """Strict terminal history fed one snapshot day at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = HistoryStore(spark, f"{root}/terminal_history")
        self.applied_path = f"{root}/applied_days"
        self._applied: list[dt.date] | None = None

    def applied(self) -> list[dt.date]:
        """Days already applied: read from storage once per start, then kept up to date."""
        if self._applied is None:
            df = read_or_empty(self.spark, self.applied_path, "applied date, batch_date date")
            self._applied = sorted(r["batch_date"] for r in df.collect())
        return list(self._applied)

    def apply(self, batch: DataFrame) -> list[dt.date]:
        days = _days(batch, "snapshot_date")
        for day in days:
            earlier = [d for d in self.applied() if d < day]
            previous = earlier[-1] if earlier else None
            self.store.apply(strict_merge, batch.where(F.col("snapshot_date") == F.lit(day)), day, previous)
            write_partitions(
                self.spark.createDataFrame([(day, day)], "applied date, batch_date date"),
                self.applied_path, ["batch_date"],
            )
            self._applied = sorted(set(self.applied()) | {day})
        return days

    def history(self) -> DataFrame:
        days = self.applied()
        return self.store.history_after(days[-1] if days else None)


def start(df: DataFrame, handler, checkpoint: str):
    """Run a stream to the end of the available input with ``handler`` per micro-batch."""
    q = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def transaction_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(TRANSACTIONS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def snapshot_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(TERMINAL_SNAPSHOTS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def ingest_transactions(spark: SparkSession, source: DataFrame, cards: DataFrame, root: str) -> DataFrame:
    """Stream transactions into the deduplicated fact table; rows on unknown cards go to quarantine."""
    store = TransactionStore(spark, root, cards)
    start(source, lambda b, i: store.ingest(b, i), f"{root}/checkpoint")
    return store.facts().select(*TX_COLUMNS)


def rejects_alerts(spark: SparkSession, source: DataFrame, clients, accounts, cards, report_dt, root: str) -> DataFrame:
    """Three rejections then a transaction within 30 minutes, over a transaction stream."""
    store = TransactionStore(spark, root, cards)
    rule = lambda tx, busy: R.fraud_rejects_strict(clients, accounts, cards, tx, report_dt, busy)
    alerts = AlertStore(spark, root, rule, store)

    def handle(batch, batch_id):
        days = store.ingest(batch, batch_id)
        alerts.recompute(days + [d + dt.timedelta(days=1) for d in days])

    start(source, handle, f"{root}/checkpoint")
    return alerts.alerts()


def city_alerts(spark: SparkSession, tx_source: DataFrame, snap_source: DataFrame, clients, accounts, cards,
                report_dt, root: str) -> DataFrame:
    """Another city within an hour, over transaction and terminal-list streams."""
    store = TransactionStore(spark, root, cards)
    history = StreamingHistory(spark, root)
    rule = lambda tx, busy: R.fraud_city_strict(clients, accounts, cards, tx.where(F.col("card_num").isNotNull()),
                                                history.history(), report_dt, busy)
    alerts = AlertStore(spark, root, rule, store)

    def on_snapshots(batch, batch_id):
        days = history.apply(batch)
        if days:
            stored = _days(store.facts().where(F.col("event_day") >= F.lit(days[0])), "event_day")
            alerts.recompute(stored)

    def on_transactions(batch, batch_id):
        days = store.ingest(batch, batch_id)
        alerts.recompute(days + [d + dt.timedelta(days=1) for d in days])

    start(snap_source, on_snapshots, f"{root}/checkpoint-snapshots")
    start(tx_source, on_transactions, f"{root}/checkpoint-transactions")
    return alerts.alerts()


def terminal_history(spark: SparkSession, snap_source: DataFrame, root: str) -> DataFrame:
    """Strict terminal history maintained from a stream of daily lists."""
    history = StreamingHistory(spark, root)
    start(snap_source, lambda b, i: history.apply(b), f"{root}/checkpoint")
    return history.history()
