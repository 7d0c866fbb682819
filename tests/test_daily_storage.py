"""What a day of the strict job reads and shows: old repeats, stopped days, growth of the stored history."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import history as H
from cardsentry.operators.history_store import LOG, STATE, HistoryStore, run_days, strict_merge
from cardsentry.operators.loading import days_that_may_share_ids, id_ranges
from cardsentry.plans import daily as D
from cardsentry.schemas import TERMINAL_SNAPSHOTS, TRANSACTIONS
from cardsentry.session import new_run_dir
from cardsentry.sources.tables import BankTables, read_table

FIRST = dt.date(2021, 3, 1)


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def job(spark, sf001):
    """Ten stored days of 50 transactions each; ids rise with time."""
    job = D.DailyJob(spark, sf001, new_run_dir(spark, "test-ids"), strict=True)
    job.load_dimensions()
    changes = job.tables.changes()
    for i in range(10):
        job._store_facts(file_of(spark, range(100 * i, 100 * i + 50), i), FIRST + dt.timedelta(days=i), changes)
    changes.commit()
    return job


def file_of(spark, numbers, day):
    at = dt.datetime(2021, 3, 1)
    return spark.createDataFrame(
        [(f"{n:06d}", at + dt.timedelta(days=n // 100, minutes=n % 100), "1.00", None, "PAYMENT", "SUCCESS", None,
          FIRST + dt.timedelta(days=day)) for n in numbers], TRANSACTIONS)


def test_repeats_of_any_age_are_found(spark, job):
    changes, day = job.tables.changes(), FIRST + dt.timedelta(days=10)
    job._store_facts(file_of(spark, [3, 3, 77, 948, 949, 950, 1001, 1001], 10), day, changes)
    assert sorted(r[0] for r in changes.read(D.FACTS, TRANSACTIONS, [day]).select("transaction_id").collect()) == [
        "000077", "000950", "001001"]


def test_only_days_with_near_ids_are_compared(spark, job):
    stored = {day: job.tables.changes().notes[D.FACTS, day] for day in job.tables.days(D.FACTS)}
    late = id_ranges(file_of(spark, [310, 901, 1001], 10))
    assert days_that_may_share_ids(late, stored) == [FIRST + dt.timedelta(days=i) for i in (3, 9)]
    assert days_that_may_share_ids(id_ranges(file_of(spark, [1001, 1020], 10)), stored) == []


def test_days_compared_do_not_grow_with_the_past(spark, sf01):
    tx = BankTables(spark, sf01).transactions
    days = D.batch_days()
    ranges = {day: id_ranges(tx.where(F.col("batch_date") == F.lit(day))) for day in days}
    compared = [len(days_that_may_share_ids(ranges[day], {d: ranges[d] for d in days if d < day})) for day in days]
    assert max(compared[14:]) <= max(compared[:14]) <= 10


def test_readers_see_finished_days_only(spark, sf001):
    root, days = new_run_dir(spark, "test-reader"), D.batch_days()[:2]
    D.DailyJob(spark, sf001, root, strict=True).run(days[:1])
    reader = D.DailyJob(spark, sf001, root, strict=True)

    def state():
        return [bag(df) for df in (reader.facts(), reader.blacklist(), reader.report(), reader.history.history_after(days[1]))]

    before, seen = state(), []

    def look(day, step):
        if step in ("transactions", "report"):
            seen.append(state() == before)
        if step == "report":
            raise D.StopRun(step)

    with pytest.raises(D.StopRun):
        D.DailyJob(spark, sf001, root, strict=True).run(days, look)
    assert seen == [True, True] and state() == before and reader.done_days() == {days[0]}


def test_stored_history_grows_with_changes(spark):
    """A hundred terminals, one of which changes every day."""
    days = [FIRST + dt.timedelta(days=i) for i in range(12)]
    rows = [(day, f"T{i}", "POS", "C", f"{day}" if i == 0 else "A") for day in days for i in range(100)]
    snapshots = spark.createDataFrame(rows, TERMINAL_SNAPSHOTS)
    store = HistoryStore(spark, new_run_dir(spark, "test-growth"))
    run_days(store, strict_merge, snapshots, days)
    assert store.tables.read(LOG, store.schema).count() == 100 + 2 * 11 and store.tables.days(STATE) == []
    for day in (days[4], days[-1]):
        assert bag(store.history_after(day)) == bag(
            H.rebuild_strict_history(snapshots.where(F.col("snapshot_date") <= F.lit(day))))


def test_full_states_and_reruns(spark):
    """Three terminals that change every day: the log soon outgrows the last full state."""
    days = [FIRST + dt.timedelta(days=i) for i in range(7)]
    rows = [(day, f"T{i}", "POS", "C", f"{day}") for day in days for i in range(3)]
    snapshots = spark.createDataFrame(rows, TERMINAL_SNAPSHOTS)
    store = HistoryStore(spark, new_run_dir(spark, "test-states"))
    run_days(store, strict_merge, snapshots, days)
    states = store.tables.days(STATE)
    assert states
    # The day of a full state is run again, with one terminal less.
    before = days[days.index(states[0]) - 1]
    fewer = snapshots.where((F.col("terminal_id") != "T0") | (F.col("snapshot_date") != F.lit(states[0])))
    store.apply(strict_merge, fewer.where(F.col("snapshot_date") == F.lit(states[0])), states[0], before)
    want = H.rebuild_strict_history(fewer.where(F.col("snapshot_date") <= F.lit(states[0])))
    assert bag(store.history_after(states[0])) == bag(want)
    assert bag(store.history_after(states[0], since=states[0])) <= bag(want)


def test_keys_of_versions_last(spark, odd):
    snapshots = read_table(spark, odd, "terminal_snapshots")
    early = H.surrogate_keys(H.rebuild_strict_history(snapshots.where("snapshot_date <= '2021-03-10'")))
    late = H.surrogate_keys(H.rebuild_strict_history(snapshots))
    assert bag(early) <= bag(late)


def test_no_python_in_the_as_written_history(spark, odd):
    snapshots = read_table(spark, odd, "terminal_snapshots")
    plan = H.rebuild_as_written_history(snapshots, D.batch_days())._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_version_at_a_time(spark):
    """Every instant around the edges of a timeline with gaps, against a plain search."""
    at = dt.datetime(2021, 3, 1)
    spans = [("a", 0, 5), ("a", 6, 9), ("a", 15, 16), ("a", 17, 40), ("b", 3, 8)]
    history = spark.createDataFrame(
        [(t, "POS", f"{t}{i}", None, at + dt.timedelta(i), at + dt.timedelta(j), 0) for t, i, j in spans]
        + [("a", "POS", "gone", None, at + dt.timedelta(10), at + dt.timedelta(14), 1)],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "start_dttm timestamp_ntz, end_dttm timestamp_ntz, deleted_flg int")
    facts = spark.createDataFrame([(t, i, at + dt.timedelta(i)) for t in ("a", "b", "c", None) for i in range(-1, 42)],
                                  "terminal string, i int, t timestamp_ntz")
    for r in H.join_live_version(facts, history, "terminal", "t").collect():
        want = next(((f"{t}{i}", at + dt.timedelta(i)) for t, i, j in spans if t == r.terminal and i <= r.i <= j), (None, None))
        assert (r.terminal_city, r.start_dttm) == want
