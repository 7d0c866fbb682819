"""Terminal queries on whole odd tables, against a plain replay of both merges."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardsentry.plans import fraud, quality, terminals, warehouse
from tests import plain_history as P

# Rows without an id double daily as written, so these queries are asked for an early day.
EARLY, LAST = dt.date(2021, 3, 7), dt.date(2021, 3, 28)
NOON = dt.datetime(2021, 3, 7, 12)


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def early(odd):
    """The as-written history before the early day, and that day's list."""
    return P.as_written(odd, EARLY - dt.timedelta(days=1)), P.lists(odd)[EARLY]


@pytest.fixture(scope="module")
def before_last(odd):
    return P.strict(odd, LAST - dt.timedelta(days=1)), P.lists(odd)[LAST]


@pytest.fixture(scope="module")
def strict(odd):
    return P.flat(P.strict(odd))


def test_one_day_as_written(spark, odd, early):
    history, rows = early
    whole = P.as_written_day(history, rows, EARLY)
    started = {0: Counter(), 1: Counter()}
    for v, n in whole.items():
        if v[4] == P.midnight(EARLY):
            started[v[6]][v[:4]] += n
    known = {v[0] for v in history if v[5] == P.OPEN} - {None}
    new = Counter(row for row in rows if row[0] not in known)
    assert bag(terminals.diff_new(spark, odd, EARLY)) == new
    assert bag(terminals.diff_changed(spark, odd, EARLY)) == started[0] - new
    assert bag(terminals.diff_deleted(spark, odd, EARLY)) == started[1]
    assert bag(terminals.scd2_upsert(spark, odd, EARLY)) == P.as_written_day(history, rows, EARLY, ("new", "changed"))
    assert bag(terminals.scd2_delete(spark, odd, EARLY)) == P.as_written_day(history, rows, EARLY, ("deleted",))


def test_current_rows_as_written(spark, odd):
    want = Counter()
    for v, n in P.as_written(odd).items():
        if v[4] <= NOON <= v[5]:
            want[v[:4]] += n
    assert bag(terminals.scd2_current(spark, odd, str(NOON))) == want


def test_last_day_strict(spark, odd, before_last):
    history, rows = before_last
    after, cases = P.strict_day(history, rows, LAST)
    sets = {kind: Counter(after[key][-1][:4] for key, case in cases.items() if case in names) for kind, names in
            (("new", ("new", "returned")), ("changed", ("changed",)), ("deleted", ("deleted",)))}
    assert all(sets.values())
    assert bag(terminals.diff_new_strict(spark, odd)) == sets["new"]
    assert bag(terminals.diff_changed_strict(spark, odd)) == sets["changed"]
    assert bag(terminals.diff_deleted_strict(spark, odd)) == sets["deleted"]
    assert bag(terminals.union_all(spark, odd)) == Counter((kind, *row) for kind, found in sets.items() for row in found.elements())
    assert bag(terminals.scd2_upsert_strict(spark, odd)) == P.flat(P.strict_day(history, rows, LAST, ("listed",))[0])
    assert bag(terminals.scd2_delete_strict(spark, odd)) == P.flat(P.strict_day(history, rows, LAST, ("unlisted",))[0])


def test_strict_history_and_its_reads(spark, odd, strict):
    assert bag(terminals.scd2_merge_strict(spark, odd)) == strict
    live = Counter(v[:4] for v in strict if v[5] == P.OPEN and not v[6])
    assert bag(terminals.scd2_current_strict(spark, odd)) == live == bag(terminals.named_view(spark, odd))
    at = dt.datetime(2021, 3, 15, 12)
    assert bag(terminals.filter_validity(spark, odd)) == Counter(
        (*v, v[5] == P.OPEN) for v in strict if v[4] <= at <= v[5])


def test_changes_per_day(spark, odd):
    history, want = {}, Counter()
    for day, rows in P.lists(odd).items():
        history, cases = P.strict_day(history, rows, day)
        counts = Counter(cases.values())
        want[(day, *(counts[c] for c in ("new", "returned", "changed", "deleted", "rejected")), sum(r[0] is None for r in rows))] += 1
    assert bag(terminals.terminal_change_log(spark, odd)) == want


def test_cities_at_the_time_of_each_transaction(spark, odd, strict):
    versions = {}
    for v in strict:
        if not v[6]:
            versions.setdefault(v[0], []).append(v)
    first = {}
    for r in pq.read_table(f"{odd}/card_transactions.parquet").to_pylist():
        if r["transaction_id"] not in first or r["batch_date"] < first[r["transaction_id"]]["batch_date"]:
            first[r["transaction_id"]] = r
    want = Counter()
    for r in first.values():
        at = r["transaction_date"]
        found = next(((v[2], v[4]) for v in versions.get(r["terminal"], ()) if v[4] <= at <= v[5]), (None, None))
        want[(r["transaction_id"], at, r["card_num"], *found)] += 1
    assert bag(fraud.join_history_strict(spark, odd)) == want


def test_facts_name_the_version_that_their_day_knew(spark, odd, strict):
    found = {r.transaction_id: r for r in warehouse.facts_with_terminal_keys(spark, odd).collect()}
    loaded = {r.transaction_id: r for r in warehouse.load_transactions_strict(spark, odd).collect()}
    assert set(found) == set(loaded)
    versions, keys = {}, {}
    for v in strict:
        if not v[6]:
            versions.setdefault(v[0], []).append(v)
    for number, row in loaded.items():
        at = min(row.transaction_date, P.midnight(row.batch_date))
        start = next((v[4] for v in versions.get(row.terminal, ()) if v[4] <= at <= v[5]), None)
        assert (found[number].start_dttm, found[number].batch_date) == (start, row.batch_date)
        key = found[number].terminal_key
        assert (key is None) == (start is None)
        if start is not None:
            assert keys.setdefault(key, (row.terminal, start)) == (row.terminal, start)
    assert len(set(keys.values())) == len(keys)


def test_written_tables(spark, odd):
    cards = Counter(tuple(r.values()) for r in pq.read_table(f"{odd}/cards.parquet").to_pylist() if r["account"] is not None)
    assert bag(warehouse.write_replace_query(spark, odd)) == cards
    rows = Counter(tuple(r.values()) for r in pq.read_table(f"{odd}/card_transactions.parquet").to_pylist())
    assert bag(warehouse.write_append_query(spark, odd)) == rows


def test_long_texts(spark, odd):
    want = Counter()
    for name in ("bank_clients", "accounts", "cards", "terminal_snapshots", "passport_blacklist", "card_transactions"):
        table = pq.read_table(f"{odd}/{name}.parquet")
        for column in table.column_names:
            sizes = [len(v) for v in table[column].to_pylist() if isinstance(v, str) and len(v) > 128]
            if sizes:
                want[(name, column, len(sizes), max(sizes))] += 1
    assert want and bag(quality.check_length(spark, odd)) == want
