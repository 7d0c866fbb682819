"""Daily application of terminal lists to a history table on shared storage.

The history is stored as a log. A day's part of ``terminal_log`` holds only the rows
that its list closed and the versions that it opened. ``terminal_state`` holds all
open rows after some days: a new one is written when the log since the last
one has as many rows as that one had. So storage grows with the number of
changes, and the open rows after any day come from one state and a log no longer
than it. Both are ``DayTables``: a stopped merge leaves nothing behind, and a rerun
of a day replaces its part.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions import batch_ts, open_end
from cardsentry.operators import history as H
from cardsentry.schemas import HISTORY, HISTORY_COLUMNS
from cardsentry.sources.day_tables import Changes, DayTables

MergeFn = Callable[[DataFrame, DataFrame, object], DataFrame]

LOG, STATE = "terminal_log", "terminal_state"


def _schema(with_copies: bool) -> T.StructType:
    fields = list(HISTORY.fields)
    if with_copies:
        fields.append(T.StructField("copies", T.LongType(), True))
    fields += [T.StructField("kind", T.StringType(), True), T.StructField("batch_date", T.DateType(), True)]
    return T.StructType(fields)


class HistoryStore:
    """A terminal history table, strict (one row per version) or as written (with copies)."""

    def __init__(self, spark: SparkSession, path: str, as_written: bool = False):
        self.spark = spark
        self.tables = DayTables(spark, path)
        self.as_written = as_written
        self.schema = _schema(as_written)
        self.columns = HISTORY_COLUMNS + (["copies"] if as_written else [])

    def _parts(self, seen: Changes, day: dt.date, own_state: bool = True) -> tuple[DataFrame, DataFrame]:
        """Open rows after some day up to ``day``, and the log from there to ``day``.

        They come from the last full state, or else from the first day's log, which is one.
        """
        days = [d for d in seen.days(LOG) if d <= day]
        states = [d for d in seen.days(STATE) if d < day or (own_state and d == day)]
        table, start = (STATE, states[-1]) if states else (LOG, days[0])
        return seen.read(table, self.schema, [start]), seen.read(LOG, self.schema, [d for d in days if d > start])

    def _still_open(self, base: DataFrame, log: DataFrame) -> DataFrame:
        """A version is open while its terminal has not been closed since the version began."""
        closed = log.where(F.col("kind") == "closed").groupBy(F.col(H.KEY).alias("_key")).agg(
            F.max("end_dttm").alias("_closed"))
        opened = base.unionByName(log).where(F.col("kind") == "open")
        kept = F.col("_closed").isNull() | (F.col("start_dttm") > F.col("_closed"))
        return opened.join(closed, F.col(H.KEY) == F.col("_key"), "left").where(kept).select(*self.columns)

    def open_after(self, day: dt.date | None, seen: Changes | None = None) -> DataFrame:
        """Open rows after batch ``day`` (none before the first batch)."""
        seen = seen or self.tables.changes()
        if day is None or not any(d <= day for d in seen.days(LOG)):
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        return self._still_open(*self._parts(seen, day))

    def history_after(self, day: dt.date | None, seen: Changes | None = None, since: dt.date | None = None) -> DataFrame:
        """The history as it stood after batch ``day``: all of it, or the versions that were valid from ``since`` on."""
        seen = seen or self.tables.changes()
        days = [d for d in seen.days(LOG) if day is not None and d <= day and (since is None or d >= since)]
        closed = seen.read(LOG, self.schema, days).where(F.col("kind") == "closed").select(*self.columns)
        return closed.unionByName(self.open_after(day, seen))

    def apply(self, merge: MergeFn, snapshot: DataFrame, day: dt.date, previous: dt.date | None,
              changes: Changes | None = None) -> None:
        """Merge one day's list into the state after ``previous``.

        The day's part shows at once, or together with the other ``changes`` it is written with.
        """
        own = changes or self.tables.changes()
        rows = merge(self.open_after(previous, own), snapshot, day)
        changed = (F.col("kind") == "closed") | (F.col("start_dttm") == batch_ts(day))
        own.write_day(LOG, rows.where(changed).select(*self.columns, "kind"), day)
        base, log = self._parts(own, day, own_state=False)
        # A rerun also replaces the state that the first run of its day wrote.
        if day in own.days(STATE) or log.count() > base.count():
            own.write_day(STATE, self._still_open(base, log).withColumn("kind", F.lit("open")), day)
        if changes is None:
            own.commit()


def backfill(store: HistoryStore, history: DataFrame, days: list[dt.date]) -> dt.date | None:
    """Write the log that a day-by-day run over ``days`` would write, in one job.

    ``history`` is the history after the last day (a one-pass rebuild). A
    version belongs to the log of the day it starts on, and once more, as
    closed, to that of the day after its last second.
    """
    if not days:
        return None
    opened = F.struct(F.lit("open").alias("kind"), F.to_date("start_dttm").alias("batch_date"), open_end().alias("_end"))
    closed = F.struct(F.lit("closed").alias("kind"), F.to_date(F.col("end_dttm") + F.expr("INTERVAL 1 SECOND")).alias("batch_date"),
                      F.col("end_dttm").alias("_end"))
    parts = F.when(H.is_open(), F.array(opened)).otherwise(F.array(opened, closed))
    rows = history.withColumn("_part", F.explode(parts)).withColumn("end_dttm", F.col("_part._end"))
    changes = store.tables.changes()
    changes.write(LOG, rows.select(*store.columns, "_part.kind", "_part.batch_date"), days)
    changes.commit()
    return days[-1]


def list_days(snapshots: DataFrame) -> list[dt.date]:
    """The batch days present in a set of daily lists, in order (one value per day)."""
    return [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def run_days(
    store: HistoryStore,
    merge: MergeFn,
    snapshots: DataFrame,
    days: list[dt.date] | None = None,
) -> dt.date | None:
    """Apply the lists of ``days`` (all days by default) in date order; return the last day."""
    days = list_days(snapshots) if days is None else days
    previous = None
    for day in days:
        store.apply(merge, snapshots.where(F.col("snapshot_date") == F.lit(day)), day, previous)
        previous = day
    return previous


def strict_merge(open_rows: DataFrame, snapshot: DataFrame, day) -> DataFrame:
    return H.merge_strict_day(open_rows, snapshot.drop("snapshot_date"), day)


def as_written_merge(open_rows: DataFrame, snapshot: DataFrame, day) -> DataFrame:
    return H.merge_as_written_day(open_rows, snapshot.drop("snapshot_date"), day)
