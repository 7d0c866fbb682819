"""Both terminal merges in plain Python, one day and one terminal after the other."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq

OPEN = dt.datetime(2999, 12, 31, 23, 59, 59)
SECOND = dt.timedelta(seconds=1)


def lists(data_dir, through=None):
    """Each day's list: rows (terminal, type, city, address)."""
    days = defaultdict(list)
    for r in pq.read_table(f"{data_dir}/terminal_snapshots.parquet").to_pylist():
        if through is None or r["snapshot_date"] <= through:
            days[r["snapshot_date"]].append((r["terminal_id"], r["terminal_type"], r["terminal_city"], r["terminal_address"]))
    return dict(sorted(days.items()))


def midnight(day):
    return dt.datetime(day.year, day.month, day.day)


def as_written_day(history, rows, day, steps=("new", "changed", "deleted")):
    """``history`` counts rows (terminal, type, city, address, start, end, deleted)."""
    b, listed = midnight(day), defaultdict(list)
    for row in rows:
        listed[row[0]].append(row)
    current = Counter({v: n for v, n in history.items() if v[5] == OPEN})
    keys = {v[0] for v in current} - {None}
    added, closing = Counter(), set()
    for row in rows:
        if row[0] not in keys and "new" in steps:
            added[(*row, b, OPEN, 0)] += 1
    for v, n in current.items():
        if v[0] is not None and v[0] in listed:
            for row in listed[v[0]] if "changed" in steps else ():
                if any(x is not None and y is not None and x != y for x, y in zip(v[1:4], row[1:], strict=True)):
                    added[(*v[:4], b, OPEN, 0)] += n
                    closing.add(v[0])
        elif "deleted" in steps:
            added[(*v[:4], b, OPEN, 1)] += n
            closing.add(v[0])
    after = Counter()
    for v, n in history.items():
        after[(*v[:5], b - SECOND, v[6]) if v[5] == OPEN and v[0] in closing - {None} else v] += n
    return after + added


def strict_day(history, rows, day, steps=("listed", "unlisted")):
    """``history`` lists rows per terminal in order; the last one is open. Returns the new history and the cases."""
    b, listed, cases = midnight(day), defaultdict(set), {}
    for row in rows:
        if row[0] is not None:
            listed[row[0]].add(row[1:])
    after = {key: list(versions) for key, versions in history.items()}
    for key in set(history) | set(listed):
        last = after[key][-1] if key in after else None
        if len(listed[key]) > 1:
            cases[key] = "rejected"
        elif listed[key]:
            values = next(iter(listed[key]))
            if last is None:
                cases[key] = "new"
            elif last[6]:
                cases[key] = "returned"
            elif last[1:4] != values:
                cases[key] = "changed"
            if cases.get(key) and "listed" in steps:
                _replace(after.setdefault(key, []), (key, *values, b, OPEN, 0))
        elif last is not None and not last[6]:
            cases[key] = "deleted"
            if "unlisted" in steps:
                _replace(after[key], (*last[:4], b, OPEN, 1))
    return after, cases


def _replace(versions, new):
    if versions:
        versions[-1] = (*versions[-1][:5], new[4] - SECOND, versions[-1][6])
    versions.append(new)


def as_written(data_dir, through=None):
    history = Counter()
    for day, rows in lists(data_dir, through).items():
        history = as_written_day(history, rows, day)
    return history


def strict(data_dir, through=None):
    history = {}
    for day, rows in lists(data_dir, through).items():
        history, _ = strict_day(history, rows, day)
    return history


def flat(history):
    return Counter(row for versions in history.values() for row in versions)
