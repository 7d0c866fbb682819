"""Terminal history: worked cases, daily merge equals one-pass rebuild, invariants."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import history as H
from cardsentry.operators.history_store import HistoryStore, as_written_merge, list_days, run_days, strict_merge
from cardsentry.schemas import TERMINAL_SNAPSHOTS
from cardsentry.session import new_run_dir
from cardsentry.sources.tables import read_table

D1, D2, D3 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)


def snapshots(spark, per_day):
    """One terminal T1 (POS, city C) over three days; per_day holds an address, None, or 'absent'."""
    rows = []
    for day, addr in zip((D1, D2, D3), per_day):
        if addr != "absent":
            rows.append((day, "T1", "POS", "C", addr))
    # Another terminal present every day keeps each list non-empty.
    rows += [(d, "T9", "ATM", "C", "X") for d in (D1, D2, D3)]
    return spark.createDataFrame(rows, TERMINAL_SNAPSHOTS)


def versions(df, deleted_marker="tombstone"):
    rows = sorted(df.where(F.col("terminal_id") == "T1").collect(), key=lambda r: r["start_dttm"])
    return [deleted_marker if r["deleted_flg"] == 1 else r["terminal_address"] for r in rows]


CASES = [
    (("A", "A", "A"), ["A"], ["A"]),
    (("absent", "A", "A"), ["A"], ["A"]),
    (("A", "B", "B"), ["A", "A", "A"], ["A", "B"]),
    (("A", None, "A"), ["A"], ["A", None, "A"]),
    (("A", "absent", "absent"), ["A", "tombstone", "tombstone"], ["A", "tombstone"]),
    (("A", "absent", "A"), ["A", "tombstone"], ["A", "tombstone", "A"]),
    (("A", "absent", "B"), ["A", "tombstone", "A"], ["A", "tombstone", "B"]),
]


@pytest.mark.parametrize("days,as_written,strict", CASES)
def test_worked_cases(spark, days, as_written, strict):
    snaps = snapshots(spark, days)
    all_days = [D1, D2, D3]
    assert versions(H.expand_copies(H.rebuild_as_written_history(snaps, all_days))) == as_written
    assert versions(H.rebuild_strict_history(snaps)) == strict


def _first_days(spark, data_dir, n):
    snaps = read_table(spark, data_dir, "terminal_snapshots")
    days = list_days(snaps)[:n]
    return snaps.where(F.col("snapshot_date") <= F.lit(days[-1])), days


def test_daily_strict_merge_equals_rebuild(spark, odd):
    snaps, days = _first_days(spark, odd, 6)
    store = HistoryStore(spark, new_run_dir(spark, "test-history"))
    last = run_days(store, strict_merge, snaps, days)
    daily = store.history_after(last)
    assert Counter(daily.collect()) == Counter(H.rebuild_strict_history(snaps).collect())


def test_daily_as_written_merge_equals_rebuild(spark, odd):
    snaps, days = _first_days(spark, odd, 6)
    store = HistoryStore(spark, new_run_dir(spark, "test-history-aw"), as_written=True)
    last = run_days(store, as_written_merge, snaps, days)
    daily = H.aggregate_copies(store.history_after(last))
    rebuilt = H.aggregate_copies(H.rebuild_as_written_history(snaps, days))
    assert Counter(daily.collect()) == Counter(rebuilt.collect())


def test_state_after_matches_shorter_rebuild(spark, odd):
    snaps = read_table(spark, odd, "terminal_snapshots")
    days = list_days(snaps)
    cut = days[9]
    full = H.rebuild_strict_history(snaps)
    shorter = H.rebuild_strict_history(snaps.where(F.col("snapshot_date") <= F.lit(cut)))
    assert Counter(H.state_after(full, cut).collect()) == Counter(shorter.collect())


def test_strict_invariants(spark, odd):
    snaps = read_table(spark, odd, "terminal_snapshots")
    h = H.rebuild_strict_history(snaps)
    open_per_key = h.where(H.is_open()).groupBy("terminal_id").count()
    assert open_per_key.where(F.col("count") > 1).count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.terminal_id") == F.col("b.terminal_id"))
        & (F.col("a.start_dttm") < F.col("b.start_dttm"))
        & (F.col("b.start_dttm") <= F.col("a.end_dttm")),
    )
    assert overlaps.count() == 0
    assert h.where(F.col("terminal_id").isNull()).count() == 0


def test_unchanged_list_adds_nothing(spark, sf001):
    snaps = read_table(spark, sf001, "terminal_snapshots")
    last = list_days(snaps)[-1]
    h = H.rebuild_strict_history(snaps)
    repeat = snaps.where(F.col("snapshot_date") == F.lit(last)).select(*H.TERMINAL_COLUMNS)
    step = H.merge_strict_day(h.where(H.is_open()), repeat, last + dt.timedelta(days=1))
    assert step.where(F.col("kind") == "closed").count() == 0
    assert step.where(F.col("start_dttm") > H.batch_ts(last)).count() == 0


def test_surrogate_keys_unique_and_repeatable(spark, odd):
    h = H.rebuild_strict_history(read_table(spark, odd, "terminal_snapshots"))
    first = H.surrogate_keys(h)
    assert first.select("id").distinct().count() == first.count()
    assert Counter(first.collect()) == Counter(H.surrogate_keys(h).collect())
    v1 = first.where(F.col("version") == 1).count()
    assert v1 == h.select("terminal_id").distinct().count()


def test_null_keys_double_every_day_as_written(spark):
    rows = [(D1, None, "POS", "C", "A")] + [(d, "T9", "ATM", "C", "X") for d in (D1, D2, D3)]
    snaps = spark.createDataFrame(rows, TERMINAL_SNAPSHOTS)
    h = H.rebuild_as_written_history(snaps, [D1, D2, D3])
    nulls = {(r["deleted_flg"], r["start_dttm"].date()): r["copies"] for r in h.where(F.col("terminal_id").isNull()).collect()}
    # Day 1 adds the row; day 2 copies it as a tombstone; day 3 copies both.
    assert nulls == {(0, D1): 1, (1, D2): 1, (1, D3): 2}
    assert H.expand_copies(h.where(F.col("terminal_id").isNull())).count() == 4


@pytest.mark.parametrize("as_written", [False, True])
def test_backfill_writes_what_the_daily_run_writes(spark, odd, as_written):
    from cardsentry.operators.history_store import backfill

    snaps, days = _first_days(spark, odd, 5)
    daily = HistoryStore(spark, new_run_dir(spark, "test-daily-parts"), as_written=as_written)
    run_days(daily, as_written_merge if as_written else strict_merge, snaps, days)
    rebuilt = H.rebuild_as_written_history(snaps, days) if as_written else H.rebuild_strict_history(snaps)
    filled = HistoryStore(spark, new_run_dir(spark, "test-backfill-parts"), as_written=as_written)
    backfill(filled, rebuilt, days)
    for day in days:
        a, b = daily.history_after(day), filled.history_after(day)
        if as_written:
            a, b = H.aggregate_copies(a), H.aggregate_copies(b)
        assert Counter(a.collect()) == Counter(b.collect()), day
