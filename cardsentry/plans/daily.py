"""The daily job: load a day's files, update the terminal history, report alerts.

``DailyJob`` keeps every table under one warehouse folder on shared storage.
Each day writes only its own parts of the tables (facts, blacklist, history,
rejected files, report), and all of them become visible in one commit at its end.
So readers never see half a day, a rerun of a day replaces its outputs, and a
stopped run resumes at the first day without a report. Batch times come from the file date.

A day costs the same however many came before it in strict mode. Its transactions are
compared only with those of stored days whose ids come near them, the rules read
the last days' facts, and the terminal history is a log of changes.

As written, each day's rules read everything loaded so far with one cutoff
date and append all their rows, so an alert is stored again every day. In
strict mode each alert is reported once, on the day its transaction is first
loaded, and only the cards of that day's transactions are re-read, within
the time the sequence rules look back.

A day's input comes from the source tables, or from its three delivered files
(``run_from_files``). ``refill_report`` recomputes the reports of past days in one
pass, and ``reload_transactions`` takes corrected files for rejected ones.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators import rules as R
from cardsentry.operators.history_store import HistoryStore, as_written_merge, strict_merge
from cardsentry.operators.loading import (
    TX_COLUMNS,
    blacklist_first,
    blacklist_rows,
    days_that_may_share_ids,
    file_status,
    id_ranges,
)
from cardsentry.operators.owners import owner_paths
from cardsentry.operators.sequence import busy_keys
from cardsentry.plans.terminals import strict_history
from cardsentry.plans.warehouse import load_dimensions_to, load_transactions_strict
from cardsentry.schemas import BLACKLIST_FACT, REPORT, STRICT_REPORT, TRANSACTIONS
from cardsentry.session import new_run_dir
from cardsentry.sources.day_tables import Changes, DayTables
from cardsentry.sources.delimited import read_transaction_files
from cardsentry.sources.sinks import path_exists, write_day, write_partitions, write_replace
from cardsentry.sources.tables import BankTables
from cardsentry.sources.workbook import read_blacklist_workbooks, read_terminal_workbooks

AS_OF = dt.date(2021, 3, 28)
FIRST_DAY = dt.date(2021, 3, 1)
LAST_DAY = dt.date(2021, 3, 28)

# Strict sequence rules look back at most this far (the city rule's hour).
LOOKBACK_SECONDS = 3600

#: Days whose rules may be evaluated while later days load.
REPORTS_AT_ONCE = 4

FACTS, LISTINGS, REJECTED, REPORTS = "fact_transactions", "fact_blacklist", "rejected_files", "report"
REJECTED_FILES = T.StructType([T.StructField("reason", T.StringType()), T.StructField("batch_date", T.DateType())])

StepHook = Callable[[dt.date, str], None]


class StopRun(Exception):
    """Raised by a step hook to stop the job part way through a day."""


class MissingTerminalList(ValueError):
    """The day's full terminal list has not been delivered."""


class UnreadableFile(ValueError):
    """A delivered file is not what its name promises."""


class EarlierDayMissing(ValueError):
    """The day before has not been finished."""


class DayFiles(NamedTuple):
    """Paths of one day's delivered files."""

    transactions: str
    blacklist: str
    terminals: str


#: The columns that hold a row's day in ``DayInput``.
DAY_COLUMNS = ("batch_date", "batch_date", "snapshot_date")


class DayInput(NamedTuple):
    """Rows of the transaction, blacklist and terminal tables, of one or more days."""

    transactions: DataFrame
    blacklist: DataFrame
    terminals: DataFrame

    def of(self, day: dt.date) -> DayInput:
        return DayInput(*[rows.where(F.col(column) == F.lit(day)) for rows, column in zip(self, DAY_COLUMNS)])


def read_day_files(spark: SparkSession, day: dt.date, files: DayFiles) -> DayInput:
    """Read the three files of ``day`` once and store their rows, so that a bad file shows at once."""
    transactions, rejected = read_transaction_files(spark, files.transactions)
    if bad := rejected.first():
        raise UnreadableFile(f"{bad['file']}: {bad['reason']}")
    found = DayInput(transactions, read_blacklist_workbooks(spark, files.blacklist),
                     read_terminal_workbooks(spark, files.terminals))
    folder, stored = new_run_dir(spark, "delivered"), []
    for name, column, rows in zip(DayInput._fields, DAY_COLUMNS, found):
        write_replace(rows, f"{folder}/{name}")
        kept = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        if not kept.where(~F.col(column).eqNullSafe(F.lit(day))).isEmpty():
            raise UnreadableFile(f"the {name} file is not of {day}")
        stored.append(kept)
    return DayInput(*stored)


class DailyJob:
    def __init__(self, spark: SparkSession, data_dir: str, root: str, strict: bool, as_of: dt.date = AS_OF):
        self.spark = spark
        self.src = BankTables(spark, data_dir)
        self.root = root
        self.strict = strict
        self.as_of = as_of
        self.tables = DayTables(spark, root)
        self.history = HistoryStore(spark, root, as_written=not strict)
        self.report_columns = (STRICT_REPORT if strict else REPORT).names
        # Reports are stored by the day that they were made on, which is also their report_dt.
        self.report_schema = T.StructType([*(STRICT_REPORT if strict else REPORT).fields,
                                           T.StructField("batch_date", T.DateType())])

    # ------------------------------------------------------------- storage
    def _p(self, name: str) -> str:
        return f"{self.root}/{name}"

    def facts(self) -> DataFrame:
        return self.tables.read(FACTS, TRANSACTIONS)

    def blacklist(self) -> DataFrame:
        return self.tables.read(LISTINGS, BLACKLIST_FACT)

    def rejected_files(self) -> DataFrame:
        return self.tables.read(REJECTED, REJECTED_FILES)

    def dims(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._p(f"dim_{name}"))

    def report(self) -> DataFrame:
        return self.tables.read(REPORTS, self.report_schema).select(*self.report_columns)

    def done_days(self) -> set[dt.date]:
        """Days that have their report."""
        return set(self.tables.days(REPORTS))

    # ----------------------------------------------------------------- run
    def run(self, days: list[dt.date], hook: StepHook | None = None) -> DataFrame:
        """Run ``days`` in order, skipping days already done; return the report."""
        hook = hook or (lambda day, step: None)
        if self.load_dimensions():
            hook(days[0], "dimensions")
        done = self.done_days()
        previous = max((d for d in done if d < days[0]), default=None) if days else None
        turns = [(day, before) for day, before in zip(days, [previous, *days]) if day not in done]
        self.run_in_turn(turns, hook)
        return self.report()

    def run_in_turn(self, turns: list[tuple[dt.date, dt.date | None]], hook: StepHook = lambda day, step: None,
                    found: DayInput | None = None) -> bool:
        """Run days, each given with the finished day before it; whether all of them have a report.

        The rules of a day are evaluated while later days load. The days become
        visible one by one and in order, and where one stops, those before it are finished.
        """
        inputs = found or self._from_tables(sorted({day for day, _ in turns}))
        changes, waiting, complete = self.tables.changes(), deque(), True

        def finish_first() -> None:
            day, own, report = waiting.popleft()
            try:
                if report is not None:
                    report.result()
                    hook(day, "report")
                own.commit()
                if report is not None:
                    hook(day, "done")
            except BaseException:
                waiting.clear()
                raise

        with ThreadPoolExecutor(REPORTS_AT_ONCE) as side:
            try:
                for day, previous in turns:
                    changes = changes.following() if waiting else self.tables.changes()
                    complete, first_event = self._load_day(day, previous, hook, inputs.of(day), changes)
                    report = side.submit(self._write_report, day, first_event, changes) if complete else None
                    waiting.append((day, changes, report))
                    if not complete:
                        break
                    if len(waiting) > REPORTS_AT_ONCE:
                        finish_first()
            finally:
                while waiting:
                    finish_first()
        return complete

    def load_dimensions(self) -> bool:
        """Store clients, accounts, cards and owners unless that is done; whether there was work."""
        if not path_exists(self.spark, self._p("dims_loaded")):
            load_dimensions_to(self.spark, self.src.data_dir, self.root)
            # The card -> account -> client walk, stored once per load of the dimensions.
            owners = owner_paths(self.dims("cards"), self.dims("accounts"), self.dims("bank_clients"))
            write_replace(owners, self._p("dim_card_owner"))
            paths = owner_paths(self.dims("cards"), self.dims("accounts"), self.dims("bank_clients"), distinct=False)
            write_replace(paths, self._p("dim_card_owner_paths"))
            # Written last, so that a load that stopped part way is repeated.
            write_replace(self.spark.createDataFrame([(self.src.data_dir,)], "source string"), self._p("dims_loaded"))
            return True
        return False

    def run_from_files(self, day: dt.date, files: DayFiles, first_day: dt.date = FIRST_DAY) -> DataFrame:
        """Run ``day`` from its delivered files alone; return the report so far.

        A missing or unreadable file raises before anything of the day is stored,
        and the same call works once the file is there. A day whose predecessor
        is not finished raises too; ``first_day`` is the one that needs none.
        """
        done = self.done_days()
        if day not in done:
            previous = day - dt.timedelta(days=1)
            if day != first_day and previous not in done:
                raise EarlierDayMissing(f"{previous} must be finished before {day}")
            found = read_day_files(self.spark, day, files)
            self.load_dimensions()
            self.run_day(day, None if day == first_day else previous, lambda d, step: None, found)
        return self.report()

    def _from_tables(self, days: list[dt.date]) -> DayInput:
        """The source rows of ``days``. Those of several days are first stored by day, so that each day reads its own only."""
        tables = DayInput(self.src.transactions, self.src.blacklist, self.src.snapshots)
        if len(days) < 2:
            return tables
        folder = new_run_dir(self.spark, "day-inputs")

        def by_day(name: str, column: str, rows: DataFrame) -> DataFrame:
            chosen = rows.where(F.col(column).isin(days)).hint("rebalance", F.col(column))
            write_partitions(chosen, f"{folder}/{name}", [column])
            return self.spark.read.schema(rows.schema).parquet(f"{folder}/{name}").select(*rows.columns)

        with ThreadPoolExecutor(len(tables)) as side:
            return DayInput(*side.map(by_day, DayInput._fields, DAY_COLUMNS, tables))

    def run_day(self, day: dt.date, previous: dt.date | None, hook: StepHook, found: DayInput | None = None) -> bool:
        return self.run_in_turn([(day, previous)], hook, found)

    def _load_day(self, day: dt.date, previous: dt.date | None, hook: StepHook, found: DayInput,
                  changes: Changes) -> tuple[bool, dt.datetime | None]:
        """Store the day's files; whether the job goes on, and the earliest transaction time of a valid file."""
        if found.terminals.isEmpty():
            raise MissingTerminalList(f"no terminal list for {day}; without one every terminal would be closed")
        merge = strict_merge if self.strict else as_written_merge
        with ThreadPoolExecutor(4) as side:
            # None of these needs the others: each reads another file, or the transactions before they are stored.
            listed = side.submit(changes.write_day, LISTINGS, blacklist_rows(found.blacklist), day)
            ranges = side.submit(id_ranges, found.transactions) if self.strict else None
            checked = side.submit(file_status(found.transactions, self.dims("cards")).collect)
            # As written, a rejected file stops the day before its terminal list is merged.
            merged = side.submit(self.history.apply, merge, found.terminals, day, previous, changes) if self.strict else None
            # 1. The day's blacklist file.
            listed.result()
            hook(day, "blacklist")
            # 2. The day's transaction file, validated before it is stored.
            status = checked.result()
            reason = status[0]["reason"] if status else None
            if reason is not None:
                changes.write_day(REJECTED, self.spark.createDataFrame([(reason,)], "reason string"), day)
                changes.clear_day(FACTS, day)
                hook(day, "rejected")
                if not self.strict:
                    return False, None
            else:
                changes.clear_day(REJECTED, day)
                if not self.strict:
                    merged = side.submit(self.history.apply, merge, found.terminals, day, previous, changes)
                self._store_facts(found.transactions, day, changes, ranges.result() if ranges else None)
                hook(day, "transactions")
            # 3. The day's terminal list.
            merged.result()
            hook(day, "history")
        return True, status[0]["first_event"] if status and reason is None else None

    def _write_report(self, day: dt.date, first_event: dt.datetime | None, changes: Changes) -> None:
        """The rules, appended as the day's report."""
        rows = self._strict_alerts(day, first_event, changes) if self.strict else self._as_written_alerts(day, changes)
        changes.write_day(REPORTS, rows, day)

    def _store_facts(self, rows: DataFrame, day: dt.date, changes: Changes,
                     ranges: list[list] | None = None) -> None:
        """Store the transactions of one file; in strict mode those that no earlier file delivered, and each once.

        ``ranges`` are the file's ``id_ranges``, if they are known already.
        """
        if self.strict and ranges is None:
            ranges = id_ranges(rows)
        if self.strict:
            earlier = self._same_ids(ranges, changes, [d for d in changes.days(FACTS) if d < day])
            rows = rows.join(changes.read(FACTS, TRANSACTIONS, earlier).select("transaction_id"), "transaction_id", "left_anti")
            rows = rows.dropDuplicates(["transaction_id"])
        changes.write_day(FACTS, rows.select(*TX_COLUMNS), day, ranges)

    def _same_ids(self, ranges: list[list], changes: Changes, days: list[dt.date]) -> list[dt.date]:
        """Those of ``days`` whose stored transactions may have ids within ``ranges``."""
        return days_that_may_share_ids(ranges, {d: changes.notes[FACTS, d] or [] for d in days})

    def _as_written_alerts(self, day: dt.date, changes: Changes) -> DataFrame:
        clients, accounts, cards = self.dims("bank_clients"), self.dims("accounts"), self.dims("cards")
        facts = changes.read(FACTS, TRANSACTIONS, [d for d in changes.days(FACTS) if d <= day])
        bl = changes.read(LISTINGS, BLACKLIST_FACT, [d for d in changes.days(LISTINGS) if d <= day]).select(
            F.col("date_bl").alias("date"), F.col("passport_num").alias("passport"), "batch_date"
        )
        history = self.history.history_after(day, changes)
        busy = busy_keys(facts, "card_num", "transaction_date")
        paths = self.spark.read.parquet(self._p("dim_card_owner_paths"))
        return (
            R.fraud_passport(clients, accounts, cards, facts, bl, self.as_of, day)
            .unionByName(R.fraud_account(clients, accounts, cards, facts, self.as_of, day))
            .unionByName(R.fraud_city(clients, accounts, cards, facts, history, day, busy, paths))
            .unionByName(R.fraud_rejects(clients, accounts, cards, facts, day, busy, paths))
        )

    def _strict_alerts(self, day: dt.date, first_event: dt.datetime | None, changes: Changes) -> DataFrame:
        """Alerts on the transactions loaded on ``day``, the earliest of which is not before ``first_event``."""
        if first_event is None:
            return self.spark.createDataFrame([], STRICT_REPORT)
        clients, accounts, cards = self.dims("bank_clients"), self.dims("accounts"), self.dims("cards")
        batch = changes.read(FACTS, TRANSACTIONS, [day]).where(F.col("card_num").isNotNull())
        # Context: earlier-loaded rows of the batch's cards within the look-back span.
        spans = batch.groupBy("card_num").agg(
            F.min("transaction_date").alias("_lo"), F.max("transaction_date").alias("_hi")
        )
        low_day = (first_event - dt.timedelta(seconds=LOOKBACK_SECONDS)).date()
        recent = changes.read(FACTS, TRANSACTIONS, [d for d in changes.days(FACTS) if low_day <= d <= day])
        busy = R.busy_cards(recent)
        context = (
            recent.where(F.col("card_num").isNotNull())
            .join(spans, "card_num", "inner")
            .where(
                (F.col("transaction_date") >= F.col("_lo") - F.expr(f"INTERVAL {LOOKBACK_SECONDS} SECONDS"))
                & (F.col("transaction_date") <= F.col("_hi"))
            )
            .drop("_lo", "_hi")
        )
        # Files that arrived later must not change an earlier day's report.
        listings = changes.read(LISTINGS, BLACKLIST_FACT, [d for d in changes.days(LISTINGS) if d <= day])
        bl = blacklist_first(listings).select(
            F.col("date_bl").alias("date"), F.col("passport_num").alias("passport")
        )
        history = self.history.history_after(day, changes, since=low_day)
        owners = self.spark.read.parquet(self._p("dim_card_owner"))
        alerts = (
            R.fraud_passport_strict(clients, accounts, cards, batch, bl, day, owners=owners)
            .unionByName(R.fraud_account_strict(clients, accounts, cards, batch, day, owners=owners))
            .unionByName(R.fraud_city_strict(clients, accounts, cards, context, history, day, busy, owners))
            .unionByName(R.fraud_rejects_strict(clients, accounts, cards, context, day, busy, owners))
        )
        return alerts.join(batch.select("transaction_id"), "transaction_id", "left_semi")

    # --------------------------------------------------------- past days
    def refill_report(self, first: dt.date, last: dt.date) -> None:
        """Recompute the strict reports of the finished days from ``first`` to ``last`` in one pass.

        Other days keep their reports.
        """
        changes = self.tables.changes()
        self._refill_report(first, last, changes)
        changes.commit()

    def _refill_report(self, first: dt.date, last: dt.date, changes: Changes) -> None:
        done = changes.days(REPORTS)
        days = [d for d in done if first <= d <= last]
        if not days:
            return
        listings = changes.read(LISTINGS, BLACKLIST_FACT).select(
            F.col("date_bl").alias("date"), F.col("passport_num").alias("passport"), "batch_date")
        rows = R.alerts_by_load_day(changes.read(FACTS, TRANSACTIONS), listings, self.history.history_after(done[-1], changes),
                                    self.spark.read.parquet(self._p("dim_card_owner")), days[0], days[-1])
        changes.write(REPORTS, rows.withColumn("batch_date", F.col("report_dt")), days)

    def reload_transactions(self, corrected: DataFrame) -> None:
        """Load corrected files in place of rejected ones, and bring facts and reports up to date.

        ``corrected`` holds the whole files, each under its old batch_date. A
        transaction that a later file delivered too moves to the corrected
        day. Facts, reports and the record of rejected files change together. Loading
        the same files again changes nothing. A file that is still
        invalid raises before anything is stored.
        """
        if not self.strict:
            raise ValueError("only the strict job takes corrected files")
        status = file_status(corrected, self.dims("cards")).collect()  # one row per file
        if bad := [f"{r['batch_date']}: {r['reason']}" for r in status if r["reason"] is not None]:
            raise UnreadableFile("; ".join(bad))
        days = sorted(r["batch_date"] for r in status)
        if not days:
            return
        changes = self.tables.changes()
        for day in days:
            self._store_facts(corrected.where(F.col("batch_date") == F.lit(day)), day, changes)
            self._drop_repeats_after(day, changes)
            changes.clear_day(REJECTED, day)
        self._refill_report(days[0], max(changes.days(REPORTS), default=days[0]), changes)
        changes.commit()

    def _drop_repeats_after(self, day: dt.date, changes: Changes) -> None:
        """Remove the transactions of ``day`` from the days after it."""
        own = changes.read(FACTS, TRANSACTIONS, [day]).select("transaction_id")
        near = self._same_ids(changes.notes[FACTS, day], changes, [d for d in changes.days(FACTS) if d > day])
        later = changes.read(FACTS, TRANSACTIONS, near)
        touched = later.join(own, "transaction_id", "left_semi").select("batch_date").distinct()
        for other in [r["batch_date"] for r in touched.collect()]:  # at most one row per day
            remaining = changes.read(FACTS, TRANSACTIONS, [other]).join(own, "transaction_id", "left_anti")
            changes.write_day(FACTS, remaining.select(*TX_COLUMNS), other, changes.notes[FACTS, other])


def replace_report_days(spark: SparkSession, rows: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace the stored reports of ``days`` by ``rows``, and leave those of other days."""
    computed = new_run_dir(spark, "report-days")
    write_replace(rows, computed)
    rows = spark.read.schema(STRICT_REPORT).parquet(computed)
    write_partitions(rows, path, ["report_dt"])
    # A day without alerts is not in the rows, so its old report is still there.
    now = {r["report_dt"] for r in rows.select("report_dt").distinct().collect()}
    for day in days:
        if day not in now and path_exists(spark, f"{path}/report_dt={day}"):
            write_day(rows.where(F.lit(False)), path, "report_dt", day)


def batch_days(first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> list[dt.date]:
    """Every calendar day from ``first`` to ``last``, in order."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def daily_fraud_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written daily job over every batch day; the accumulated report."""
    job = DailyJob(spark, data_dir, new_run_dir(spark, "daily"), strict=False)
    return job.run(batch_days())


def daily_fraud_run_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict daily job over every batch day; each alert once, on its load day."""
    job = DailyJob(spark, data_dir, new_run_dir(spark, "daily-strict"), strict=True)
    return job.run(batch_days())


def daily_report_backfill(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                          report_path: str | None = None, facts: DataFrame | None = None) -> DataFrame:
    """The strict daily reports of ``first`` to ``last`` in one pass; equals the daily job's rows of these days.

    They replace these days in the report at ``report_path``, by default a new one.
    ``facts`` are the stored transactions, if they are loaded already.
    """
    t = BankTables(spark, data_dir)
    owners = owner_paths(t.cards, t.accounts, t.clients).checkpoint()
    facts = load_transactions_strict(spark, data_dir) if facts is None else facts
    rows = R.alerts_by_load_day(facts, t.blacklist, strict_history(spark, data_dir), owners, first, last)
    path = report_path or new_run_dir(spark, "report-backfill")
    replace_report_days(spark, rows, path, batch_days(first, last))
    report = spark.read.schema(STRICT_REPORT).parquet(path).select(*STRICT_REPORT.names)
    return report.where(F.col("report_dt").between(F.lit(first), F.lit(last)))


def rerun_day_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict job with every day run twice in a row; equals a single run."""
    job = DailyJob(spark, data_dir, new_run_dir(spark, "daily-rerun"), strict=True)
    days = batch_days()
    job.load_dimensions()
    job.run_in_turn([turn for turn in zip(days, [None, *days]) for _ in range(2)])
    return job.report()


def resume_after_stop(spark: SparkSession, data_dir: str, stop_day: dt.date = dt.date(2021, 3, 10),
                      stop_step: str = "history") -> DataFrame:
    """Stop the strict job after a step of ``stop_day``, start it again, run to the end."""
    root = new_run_dir(spark, "daily-resume")

    def stop(day: dt.date, step: str) -> None:
        if day == stop_day and step == stop_step:
            raise StopRun(f"stopped after {step} of {day}")

    try:
        DailyJob(spark, data_dir, root, strict=True).run(batch_days(), stop)
    except StopRun:
        pass
    return DailyJob(spark, data_dir, root, strict=True).run(batch_days())
