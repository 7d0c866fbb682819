"""Terminal history queries: the daily merges, their parts, and reads of the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import batch_ts, close_ts, open_end
from cardsentry.operators import history as H
from cardsentry.operators.history_store import (
    HistoryStore,
    backfill,
    as_written_merge,
    list_days,
    run_days,
    strict_merge,
)
from cardsentry.schemas import HISTORY_COLUMNS, TERMINAL_COLUMNS
from cardsentry.session import new_run_dir
from cardsentry.sources.tables import read_table

LAST_DAY = dt.date(2021, 3, 28)
LAST_INSTANT = "2021-03-28 23:59:59"
MID_INSTANT = "2021-03-15 12:00:00"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terminal_snapshots")


def as_written_history(spark: SparkSession, data_dir: str, through: dt.date | None = None) -> DataFrame:
    """The original merge's history after ``through`` (the last day by default), with ``copies``.

    Computed in one pass (per-terminal replay); equals running the merge day by day.
    """
    snaps = _snapshots(spark, data_dir)
    if through is not None:
        snaps = snaps.where(F.col("snapshot_date") <= F.lit(through))
    return H.rebuild_as_written_history(snaps, list_days(snaps))


def as_written_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the original merge day by day, writing the history table after each day."""
    snaps = _snapshots(spark, data_dir)
    store = HistoryStore(spark, new_run_dir(spark, "history-as-written"), as_written=True)
    last = run_days(store, as_written_merge, snaps)
    return store.history_after(last)


def _backfilled(spark: SparkSession, data_dir: str, as_written: bool) -> DataFrame:
    """Rebuild the history in one pass and write every day's partitions in one job."""
    snaps = _snapshots(spark, data_dir)
    days = list_days(snaps)
    history = H.rebuild_as_written_history(snaps, days) if as_written else H.rebuild_strict_history(snaps)
    name = "history-as-written" if as_written else "history-strict"
    store = HistoryStore(spark, new_run_dir(spark, name), as_written=as_written)
    last = backfill(store, history, days)
    return store.history_after(last)


def strict_history(spark: SparkSession, data_dir: str, through: dt.date | None = None) -> DataFrame:
    """The strict history after ``through`` (all days by default), rebuilt in one pass."""
    snaps = _snapshots(spark, data_dir)
    if through is not None:
        snaps = snaps.where(F.col("snapshot_date") <= F.lit(through))
    return H.rebuild_strict_history(snaps)


def _newest(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    return _snapshots(spark, data_dir).where(F.col("snapshot_date") == F.lit(day)).select(*TERMINAL_COLUMNS)


def _open(history: DataFrame) -> DataFrame:
    return history.where(H.is_open())


# ----------------------------------------------------------------- full merges


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original merge applied to every day's list, old values and repeated tombstones kept.

    The history table after each day is written (as a backfill in one job);
    ``as_written_history_daily`` gives the same table day by day.
    """
    return H.expand_copies(_backfilled(spark, data_dir, as_written=True)).select(*HISTORY_COLUMNS)


def scd2_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original merge's history of all days computed in one pass (backfill)."""
    return H.expand_copies(as_written_history(spark, data_dir)).select(*HISTORY_COLUMNS)


def scd2_merge_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict merge of every day's list (new values, null-safe changes, returns as new).

    The history table after each day is written (as a backfill in one job);
    ``strict_history_daily`` gives the same table day by day.
    """
    return _backfilled(spark, data_dir, as_written=False).select(*HISTORY_COLUMNS)


def strict_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict merge day by day, writing the history table after each day."""
    snaps = _snapshots(spark, data_dir)
    store = HistoryStore(spark, new_run_dir(spark, "history-strict"))
    last = run_days(store, strict_merge, snaps)
    return store.history_after(last).select(*HISTORY_COLUMNS)


def scd2_rebuild_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict history of all days computed in one pass (backfill); equals scd2_merge_strict."""
    return strict_history(spark, data_dir).select(*HISTORY_COLUMNS)


# ------------------------------------------------------ one day's parts, as written


def _as_written_state(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    return as_written_history(spark, data_dir, through=day - dt.timedelta(days=1))


def diff_new(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """List rows of ``day`` whose terminal matches no open row (tombstones count as open)."""
    v = _open(_as_written_state(spark, data_dir, day))
    return _newest(spark, data_dir, day).join(v.select("terminal_id").distinct(), "terminal_id", "left_anti")


def diff_deleted(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Open rows (tombstones included) whose terminal is not in the list of ``day``."""
    v = _open(_as_written_state(spark, data_dir, day))
    gone = v.join(_newest(spark, data_dir, day).select("terminal_id").distinct(), "terminal_id", "left_anti")
    return H.expand_copies(gone.select(*TERMINAL_COLUMNS, "copies"))


def diff_changed(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Pairs of an open row and a list row of one terminal differing under plain !=; old values."""
    v = _open(_as_written_state(spark, data_dir, day))
    s = _newest(spark, data_dir, day).select(
        F.col("terminal_id").alias("_s_key"), *[F.col(a).alias(f"_s_{a}") for a in H.ATTRS]
    )
    differs = F.lit(False)
    for a in H.ATTRS:
        differs = differs | F.coalesce(F.col(a) != F.col(f"_s_{a}"), F.lit(False))
    pairs = v.join(s, (F.col("terminal_id") == F.col("_s_key")) & differs, "inner")
    return H.expand_copies(pairs.select(*TERMINAL_COLUMNS, "copies"))


def _as_written_step(spark, data_dir, day, steps) -> DataFrame:
    state = _as_written_state(spark, data_dir, day)
    closed_before = state.where(~H.is_open())
    rows = H.merge_as_written_day(_open(state), _newest(spark, data_dir, day), day, steps).drop("kind")
    return H.expand_copies(closed_before.unionByName(rows)).select(*HISTORY_COLUMNS)


def scd2_upsert(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """History after only the new and changed steps of the original merge for ``day``."""
    return _as_written_step(spark, data_dir, day, ("new", "changed"))


def scd2_delete(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """History after only the deleted step of the original merge for ``day``."""
    return _as_written_step(spark, data_dir, day, ("deleted",))


def scd2_current(spark: SparkSession, data_dir: str, t: str = LAST_INSTANT) -> DataFrame:
    """Terminals valid at ``t`` in the as-written history, tombstones and repeats included."""
    h = H.live_at(as_written_history(spark, data_dir), t, include_tombstones=True)
    return H.expand_copies(h.select(*TERMINAL_COLUMNS, "copies"))


# ---------------------------------------------------------- one day's parts, strict


def _strict_state_and_classes(spark, data_dir, day):
    state = strict_history(spark, data_dir, through=day - dt.timedelta(days=1))
    open_rows = _open(state)
    return state, H.classify_strict_day(open_rows, _newest(spark, data_dir, day))


def diff_new_strict(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Cleaned list rows of ``day`` whose terminal has no live version (returns included)."""
    _, j = _strict_state_and_classes(spark, data_dir, day)
    return j.where(F.col("case").isin(H.NEW, H.RETURNED)).select(
        "terminal_id", *[F.col(f"n_{a}").alias(a) for a in H.ATTRS]
    )


def diff_changed_strict(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Live terminals whose values changed (null-safe) in the list of ``day``; new values."""
    _, j = _strict_state_and_classes(spark, data_dir, day)
    return j.where(F.col("case") == H.CHANGED).select(
        "terminal_id", *[F.col(f"n_{a}").alias(a) for a in H.ATTRS]
    )


def diff_deleted_strict(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Live terminals absent from the list of ``day``."""
    _, j = _strict_state_and_classes(spark, data_dir, day)
    return j.where(F.col("case") == H.DELETED).select(
        "terminal_id", *[F.col(f"o_{a}").alias(a) for a in H.ATTRS]
    )


def _strict_step(spark, data_dir, day, steps) -> DataFrame:
    state = strict_history(spark, data_dir, through=day - dt.timedelta(days=1))
    rows = H.merge_strict_day(_open(state), _newest(spark, data_dir, day), day, steps).drop("kind")
    return state.where(~H.is_open()).unionByName(rows).select(*HISTORY_COLUMNS)


def scd2_upsert_strict(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Strict history after only the listed cases (new, returned, changed) of ``day``."""
    return _strict_step(spark, data_dir, day, ("listed",))


def scd2_delete_strict(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Strict history after only the unlisted case (one tombstone per vanished live terminal)."""
    return _strict_step(spark, data_dir, day, ("unlisted",))


def scd2_current_strict(spark: SparkSession, data_dir: str, t: str = LAST_INSTANT) -> DataFrame:
    """Terminals live at ``t`` in the strict history, tombstones excluded."""
    return H.live_at(strict_history(spark, data_dir), t).select(*TERMINAL_COLUMNS)


def union_all(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """The new, changed and deleted sets of ``day`` as one tagged change set."""
    tagged = []
    for kind, fn in (("new", diff_new_strict), ("changed", diff_changed_strict), ("deleted", diff_deleted_strict)):
        tagged.append(fn(spark, data_dir, day).select(F.lit(kind).alias("change_kind"), *TERMINAL_COLUMNS))
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def scd2_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version number and unique repeatable id of every strict version."""
    return H.surrogate_keys(strict_history(spark, data_dir))


def terminal_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: new, returned, changed, deleted, rejected and null-key counts."""
    snaps = _snapshots(spark, data_dir)
    return H.change_log(H.rebuild_strict_history(snaps), snaps)


def filter_validity(spark: SparkSession, data_dir: str, t: str = MID_INSTANT) -> DataFrame:
    """Strict versions valid at ``t`` (tombstones too) with an is_open flag."""
    h = H.live_at(strict_history(spark, data_dir), t, include_tombstones=True)
    return h.select(*HISTORY_COLUMNS, H.is_open().alias("is_open"))


LIVE_TERMINALS_VIEW = "live_terminals"


def named_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the live terminals once; later queries read them by that name."""
    h = strict_history(spark, data_dir)
    h.where(H.is_open() & (F.col("deleted_flg") == 0)).select(*TERMINAL_COLUMNS).createOrReplaceTempView(
        LIVE_TERMINALS_VIEW
    )
    return spark.table(LIVE_TERMINALS_VIEW)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list row as a version: start at its batch time, open-ended, not deleted."""
    snaps = _snapshots(spark, data_dir)
    return H.fill_defaults(snaps, batch_ts(F.col("snapshot_date")))


def timestamp_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list day: the batch time and the closing time one second before it."""
    snaps = _snapshots(spark, data_dir).select("snapshot_date").distinct()
    b = batch_ts(F.col("snapshot_date"))
    return snaps.select("snapshot_date", b.alias("batch_ts"), close_ts(b).alias("close_ts"))


def join_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of one terminal on consecutive calendar days whose values differ under plain !=."""
    snaps = _snapshots(spark, data_dir)
    old = snaps.select(
        F.col("snapshot_date").alias("_old_day"), F.col("terminal_id").alias("_old_key"),
        F.col("terminal_type").alias("old_type"), F.col("terminal_city").alias("old_city"),
        F.col("terminal_address").alias("old_address"),
    )
    cond = (
        (F.col("_old_day") == F.date_sub(F.col("snapshot_date"), 1))
        & (F.col("_old_key") == F.col("terminal_id"))
        & (
            (F.col("old_type") != F.col("terminal_type"))
            | (F.col("old_city") != F.col("terminal_city"))
            | (F.col("old_address") != F.col("terminal_address"))
        )
    )
    return snaps.join(old, cond, "inner").select(
        "snapshot_date", "terminal_id", "old_city", F.col("terminal_city").alias("new_city"),
        "old_address", F.col("terminal_address").alias("new_address"),
        "old_type", F.col("terminal_type").alias("new_type"),
    )


# Reference SQL (DuckDB) for the list-only queries above.
FILL_DEFAULTS_SQL = """
SELECT terminal_id, terminal_type, terminal_city, terminal_address, CAST(snapshot_date AS TIMESTAMP) AS start_dttm,
       TIMESTAMP '2999-12-31 23:59:59' AS end_dttm, 0 AS deleted_flg
FROM terminal_snapshots
"""
CLOSING_TIMES_SQL = """
SELECT DISTINCT snapshot_date, CAST(snapshot_date AS TIMESTAMP) AS batch_ts,
       CAST(snapshot_date AS TIMESTAMP) - INTERVAL 1 SECOND AS close_ts
FROM terminal_snapshots
"""
CONSECUTIVE_DAY_CHANGES_SQL = """
SELECT n.snapshot_date, n.terminal_id, o.terminal_city AS old_city, n.terminal_city AS new_city,
       o.terminal_address AS old_address, n.terminal_address AS new_address,
       o.terminal_type AS old_type, n.terminal_type AS new_type
FROM terminal_snapshots n JOIN terminal_snapshots o
  ON o.snapshot_date = n.snapshot_date - INTERVAL 1 DAY AND o.terminal_id = n.terminal_id
WHERE o.terminal_type <> n.terminal_type OR o.terminal_city <> n.terminal_city OR o.terminal_address <> n.terminal_address
"""
