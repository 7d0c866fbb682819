"""Type-2 history of terminals, kept on plain Parquet.

Two merge rules are provided.

* ``merge_strict_day`` stores the new values, detects changes to and from
  null, keeps at most one open row per terminal and treats a returning
  terminal as new. ``rebuild_strict_history`` computes the same history for
  many days in one pass (a backfill), and ``state_after`` cuts any history
  back to the state after a given batch.
* ``merge_as_written_day`` reproduces the original warehouse merge: a changed
  terminal is stored again with its old values, a missing terminal receives a
  new tombstone on every load, and a change to or from null is missed. Its
  rows carry a ``copies`` count so that identical rows are stored once; rows
  with a null key are never closed and double every day under that rule, and
  the count keeps them compact. ``expand_copies`` turns counts back into rows.

A history is split into closed rows, which never change again, and open rows
(``end_dttm`` = 2999-12-31 23:59:59). A daily merge reads and rewrites only
the open rows, so its cost follows the number of terminals, not the length of
the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import batch_ts, close_ts, open_end, same_values
from cardsentry.operators.sequence import looked_up
from cardsentry.schemas import HISTORY_COLUMNS, TERMINAL_ATTRIBUTES, TERMINAL_COLUMNS

KEY = "terminal_id"
ATTRS = TERMINAL_ATTRIBUTES

# Case labels of one day's strict merge, per terminal.
NEW, RETURNED, CHANGED, DELETED, REJECTED = "new", "returned", "changed", "deleted", "rejected"


def _ts(b) -> Column:
    return b if isinstance(b, Column) else batch_ts(b)


def is_open(end: Column | None = None) -> Column:
    return (F.col("end_dttm") if end is None else end) == open_end()


def fill_defaults(snapshot: DataFrame, start: Column) -> DataFrame:
    """Snapshot rows as open, live versions starting at ``start``."""
    return snapshot.select(
        *TERMINAL_COLUMNS,
        start.alias("start_dttm"),
        open_end().alias("end_dttm"),
        F.lit(0).alias("deleted_flg"),
    )


# --------------------------------------------------------------------------- strict


def clean_snapshot(snapshot: DataFrame) -> DataFrame:
    """One row per listed terminal of a day's list.

    Rows with a null key are dropped and identical rows count once. A key with
    several different rows is marked ``rejected`` and left as it was.
    """
    distinct = snapshot.where(F.col(KEY).isNotNull()).select(*TERMINAL_COLUMNS).distinct()
    return distinct.groupBy(KEY).agg(
        *[F.any_value(a).alias(a) for a in ATTRS],
        (F.count(F.lit(1)) > 1).alias("rejected"),
    )


def classify_strict_day(open_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Full outer join of the open rows with the cleaned list, one row per key.

    Columns: key, the open row (``o_*``), the listed values (``n_*``),
    ``rejected`` and ``case`` (new, returned, changed, deleted, rejected or null).
    """
    o = open_rows.select(
        F.col(KEY).alias("o_key"),
        *[F.col(a).alias(f"o_{a}") for a in ATTRS],
        F.col("start_dttm").alias("o_start"),
        F.col("deleted_flg").alias("o_flag"),
    )
    n = clean_snapshot(snapshot).select(
        F.col(KEY).alias("n_key"), *[F.col(a).alias(f"n_{a}") for a in ATTRS], "rejected"
    )
    j = o.join(n, F.col("o_key") == F.col("n_key"), "full_outer")
    has_o, has_n = F.col("o_key").isNotNull(), F.col("n_key").isNotNull()
    live = has_o & (F.col("o_flag") == 0)
    listed = has_n & ~F.col("rejected")
    differs = ~same_values([F.col(f"o_{a}") for a in ATTRS], [F.col(f"n_{a}") for a in ATTRS])
    case = (
        F.when(has_n & F.col("rejected"), F.lit(REJECTED))
        .when(listed & ~has_o, F.lit(NEW))
        .when(listed & ~live, F.lit(RETURNED))
        .when(listed & differs, F.lit(CHANGED))
        .when(~has_n & live, F.lit(DELETED))
    )
    return j.withColumn(KEY, F.coalesce("o_key", "n_key")).withColumn("case", case)


def merge_strict_day(
    open_rows: DataFrame,
    snapshot: DataFrame,
    b,
    steps: tuple[str, ...] = ("listed", "unlisted"),
) -> DataFrame:
    """Apply one day's full list to the open rows of a strict history.

    Returns the rows closed by this batch (``kind`` = 'closed', end = b - 1 s)
    and the open rows after it (``kind`` = 'open'). ``steps`` restricts the merge to the listed
    cases (new, returned, changed) or the unlisted case (deleted).
    """
    b = _ts(b)
    j = classify_strict_day(open_rows, snapshot)
    active = []
    if "listed" in steps:
        active += [NEW, RETURNED, CHANGED]
    if "unlisted" in steps:
        active += [DELETED]
    acting = F.col("case").isin(active)
    adds_version = F.col("case").isin([c for c in active if c != DELETED])
    old = [F.col(f"o_{a}").alias(a) for a in ATTRS]
    closed_row = F.when(
        F.col("o_key").isNotNull() & acting,
        F.struct(F.col(KEY), *old, F.col("o_start").alias("start_dttm"),
                 close_ts(b).alias("end_dttm"), F.col("o_flag").alias("deleted_flg"),
                 F.lit("closed").alias("kind")),
    )
    open_row = (
        F.when(
            adds_version,
            F.struct(F.col(KEY), *[F.col(f"n_{a}").alias(a) for a in ATTRS],
                     b.alias("start_dttm"), open_end().alias("end_dttm"),
                     F.lit(0).alias("deleted_flg"), F.lit("open").alias("kind")),
        )
        .when(
            acting & (F.col("case") == DELETED),
            F.struct(F.col(KEY), *old, b.alias("start_dttm"), open_end().alias("end_dttm"),
                     F.lit(1).alias("deleted_flg"), F.lit("open").alias("kind")),
        )
        .when(
            F.col("o_key").isNotNull(),
            F.struct(F.col(KEY), *old, F.col("o_start").alias("start_dttm"),
                     open_end().alias("end_dttm"), F.col("o_flag").alias("deleted_flg"),
                     F.lit("open").alias("kind")),
        )
    )
    # Both rows of a key come from one pass over the join.
    return j.select(F.explode(F.array_compact(F.array(closed_row, open_row))).alias("r")).select("r.*")


def change_log(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot day, the cases of the strict merge, read off the history.

    A live version with no earlier version is new, one after a tombstone is a
    return, one after a live version is a change; each tombstone is a
    deletion. Rejected keys and null keys come from the day's list.
    """
    vw = Window.partitionBy(KEY).orderBy("start_dttm")
    v = history.withColumn("_prev_flag", F.lag("deleted_flg").over(vw)).select(
        F.to_date("start_dttm").alias("snapshot_date"),
        F.when((F.col("deleted_flg") == 0) & F.col("_prev_flag").isNull(), 1).alias("n_new"),
        F.when((F.col("deleted_flg") == 0) & (F.col("_prev_flag") == 1), 1).alias("n_returned"),
        F.when((F.col("deleted_flg") == 0) & (F.col("_prev_flag") == 0), 1).alias("n_changed"),
        F.when(F.col("deleted_flg") == 1, 1).alias("n_deleted"),
        F.lit(None).cast("int").alias("n_rejected"),
        F.lit(None).cast("int").alias("n_null_id"),
    )
    lists = snapshots.select("snapshot_date", *TERMINAL_COLUMNS)
    rejected = (
        lists.where(F.col(KEY).isNotNull()).distinct()
        .groupBy("snapshot_date", KEY).count().where(F.col("count") > 1)
        .select("snapshot_date", *[F.lit(None).cast("int").alias(c) for c in ("n_new", "n_returned", "n_changed", "n_deleted")],
                F.lit(1).alias("n_rejected"), F.lit(None).cast("int").alias("n_null_id"))
    )
    nulls = lists.select(
        "snapshot_date", *[F.lit(None).cast("int").alias(c) for c in ("n_new", "n_returned", "n_changed", "n_deleted", "n_rejected")],
        F.when(F.col(KEY).isNull(), 1).alias("n_null_id"),
    )
    cols = ["n_new", "n_returned", "n_changed", "n_deleted", "n_rejected", "n_null_id"]
    return v.unionByName(rejected).unionByName(nulls).groupBy("snapshot_date").agg(
        *[F.count(c).alias(c) for c in cols]
    )


def rebuild_strict_history(snapshots: DataFrame) -> DataFrame:
    """The strict history after every day of ``snapshots``, in one pass.

    Per terminal and day the cleaned list gives a state: listed values, or
    "rejected" (carry the previous state). A gap in a terminal's days means it
    was unlisted on the first day of the gap, which deletes it. A version
    starts wherever the carried state changes; a version ends one second
    before the next one of its terminal starts. One shuffle by terminal_id.
    """
    # The batch calendar: one row per list day, so this small window and the
    # broadcast below are bounded by the number of days, not by the data.
    days = snapshots.select(F.col("snapshot_date").alias("day")).distinct()
    next_day = days.select(
        "day", F.lead("day").over(Window.orderBy("day")).alias("next_list_day")
    )
    distinct = (
        snapshots.where(F.col(KEY).isNotNull())
        .select("snapshot_date", *TERMINAL_COLUMNS)
        .distinct()
    )
    per_day = distinct.groupBy(KEY, F.col("snapshot_date").alias("day")).agg(
        *[F.any_value(a).alias(a) for a in ATTRS], (F.count(F.lit(1)) > 1).alias("rejected")
    )
    per_day = per_day.join(F.broadcast(next_day), "day", "left")
    kw = Window.partitionBy(KEY).orderBy("day")
    seen = per_day.withColumn("_next_seen", F.lead("day").over(kw))
    listed = seen.select(
        KEY, "day",
        F.when(~F.col("rejected"), F.struct(F.lit(False).alias("gone"), *[F.col(a) for a in ATTRS])).alias("state"),
    )
    gaps = seen.where(
        F.col("next_list_day").isNotNull()
        & (F.col("_next_seen").isNull() | (F.col("_next_seen") > F.col("next_list_day")))
    ).select(
        KEY, F.col("next_list_day").alias("day"),
        F.struct(F.lit(True).alias("gone"), *[F.lit(None).cast("string").alias(a) for a in ATTRS]).alias("state"),
    )
    events = listed.unionByName(gaps)
    ew = Window.partitionBy(KEY).orderBy("day")
    carried = events.withColumn(
        "eff", F.last("state", ignorenulls=True).over(ew.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("prev", F.lag("eff").over(ew))
    eff, prev = F.col("eff"), F.col("prev")
    same = same_values([eff["gone"], *[eff[a] for a in ATTRS]], [prev["gone"], *[prev[a] for a in ATTRS]])
    starts = carried.where(
        eff.isNotNull()
        & ((prev.isNull() & ~eff["gone"]) | (prev.isNotNull() & ~same))
    )
    vw = Window.partitionBy(KEY).orderBy("day")
    start = batch_ts(F.col("day"))
    return starts.select(
        KEY,
        *[F.when(eff["gone"], prev[a]).otherwise(eff[a]).alias(a) for a in ATTRS],
        start.alias("start_dttm"),
        F.coalesce(close_ts(batch_ts(F.lead("day").over(vw))), open_end()).alias("end_dttm"),
        eff["gone"].cast("int").alias("deleted_flg"),
    )


def state_after(history: DataFrame, b) -> DataFrame:
    """The history as it stood right after the batch at ``b``.

    Versions started later are removed, and a version closed by a later batch
    is open again.
    """
    b = _ts(b)
    return history.where(F.col("start_dttm") <= b).withColumn(
        "end_dttm", F.when(F.col("end_dttm") < b, F.col("end_dttm")).otherwise(open_end())
    )


def live_at(history: DataFrame, t, include_tombstones: bool = False) -> DataFrame:
    """Versions valid at instant ``t`` (both ends included)."""
    t = F.lit(str(t)).cast("timestamp_ntz") if not isinstance(t, Column) else t
    out = history.where((F.col("start_dttm") <= t) & (t <= F.col("end_dttm")))
    return out if include_tombstones else out.where(F.col("deleted_flg") == 0)


#: Halving steps of the search in a terminal's timeline, which holds at most one version per day.
_STEPS = [1 << i for i in range(14, -1, -1)]


def join_live_version(facts: DataFrame, history: DataFrame, fact_key: str, ts: str,
                      values: tuple[str, ...] = ("terminal_city",)) -> DataFrame:
    """Left join each fact to the live (non-tombstone) version of its terminal at its time.

    Adds ``values`` and ``start_dttm`` of that version. The history becomes one row
    per terminal, its timeline, so a fact meets one row however often the
    terminal changed, and finds its version there by halving.
    """
    version = F.struct("start_dttm", "end_dttm", *values)
    timelines = history.where((F.col("deleted_flg") == 0) & F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("_h_key")).agg(
        F.sort_array(F.collect_list(version)).alias("_timeline"))
    timeline, at = F.col("_timeline"), F.col(ts)
    # A timeline of n versions takes as many steps as n has binary digits.
    steps = F.length(F.bin(F.size(timeline)))
    # The last version that starts by that time; past the end of the timeline a comparison gives null.
    place = F.when(F.size(timeline) > 1, F.aggregate(
        F.slice(F.lit(_STEPS), -steps, steps), F.lit(0),
        lambda i, step: F.when(F.get(timeline, i + step)["start_dttm"] <= at, i + step).otherwise(i))).otherwise(0)
    valid = (F.col("start_dttm") <= at) & (at <= F.col("end_dttm"))
    return (
        facts.join(looked_up(timelines), F.col(fact_key) == F.col("_h_key"), "left")
        # A generated row is computed once, however many of its columns are read.
        .select(*facts.columns, F.inline_outer(F.array(F.get(timeline, place))))
        .withColumns({name: F.when(valid, F.col(name)) for name in (*values, "start_dttm")})
        .drop("end_dttm")
    )


def with_version_keys(versions: DataFrame) -> DataFrame:
    """Add ``terminal_key``, a 64-bit key per strict version that later lists never change.

    A terminal starts at most one version per list, so the key is made of the day
    since 1970, a hash bucket of the terminal and the terminal's rank among those
    of its bucket that start a version on this day. Versions of other days play no
    part. Buckets keep the windows small and hold up to 2^30 terminals a day.
    """
    day = F.unix_date(F.to_date("start_dttm")).cast("long")
    bucket = F.pmod(F.xxhash64(KEY), F.lit(1 << 16))
    ranked = Window.partitionBy("_day", "_bucket").orderBy(KEY)
    return (
        versions.withColumns({"_day": day, "_bucket": bucket})
        .withColumn("terminal_key", F.shiftleft("_day", 46) + F.shiftleft("_bucket", 30) + F.row_number().over(ranked))
        .drop("_day", "_bucket")
    )


def surrogate_keys(history: DataFrame) -> DataFrame:
    """Version number per terminal and the unique, lasting key of every version."""
    by_start = Window.partitionBy(KEY).orderBy("start_dttm")
    return with_version_keys(history.select(KEY, "start_dttm")).select(
        KEY, "start_dttm", F.row_number().over(by_start).alias("version"), F.col("terminal_key").alias("id"))


# ----------------------------------------------------------------------- as written


def aggregate_copies(rows: DataFrame) -> DataFrame:
    """Store identical history rows once with their count."""
    cols = [c for c in rows.columns if c != "copies"]
    return rows.groupBy(*cols).agg(F.sum("copies").alias("copies"))


def merge_as_written_day(
    open_rows: DataFrame,
    snapshot: DataFrame,
    b,
    steps: tuple[str, ...] = ("new", "changed", "deleted"),
) -> DataFrame:
    """One day of the original merge, on open rows carrying a ``copies`` count.

    New: list rows whose key is in no open row (a null key matches nothing).
    Changed: each (open row, list row) pair with equal key whose type, city or
    address differ under plain ``!=`` adds the open row's values again.
    Deleted: each open row whose key is unlisted is copied as a tombstone.
    Open rows of changed and deleted keys are closed at b - 1 s; rows with a
    null key are never closed. Returns closed rows (``kind`` = 'closed') and
    the open rows after the batch (``kind`` = 'open').
    """
    b = _ts(b)
    v = open_rows
    s = snapshot.groupBy(*TERMINAL_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    pieces = []
    close_keys = []
    if "new" in steps:
        new = s.join(v.select(KEY).distinct(), KEY, "left_anti")
        pieces.append(
            new.select(*TERMINAL_COLUMNS, b.alias("start_dttm"), open_end().alias("end_dttm"),
                       F.lit(0).alias("deleted_flg"), F.col("_k").alias("copies"))
        )
    if "changed" in steps:
        sv = s.select(F.col(KEY).alias("_s_key"), *[F.col(a).alias(f"_s_{a}") for a in ATTRS], "_k")
        differs = F.lit(False)
        for a in ATTRS:
            differs = differs | F.coalesce(F.col(a) != F.col(f"_s_{a}"), F.lit(False))
        pairs = v.join(sv, (F.col(KEY) == F.col("_s_key")) & differs, "inner")
        pieces.append(
            pairs.select(*TERMINAL_COLUMNS, b.alias("start_dttm"), open_end().alias("end_dttm"),
                         F.lit(0).alias("deleted_flg"), (F.col("copies") * F.col("_k")).alias("copies"))
        )
        close_keys.append(pairs.select(KEY))
    if "deleted" in steps:
        gone = v.join(s.select(KEY).distinct(), KEY, "left_anti")
        pieces.append(
            gone.select(*TERMINAL_COLUMNS, b.alias("start_dttm"), open_end().alias("end_dttm"),
                        F.lit(1).alias("deleted_flg"), "copies")
        )
        close_keys.append(gone.select(KEY).where(F.col(KEY).isNotNull()))
    if close_keys:
        keys = close_keys[0]
        for k in close_keys[1:]:
            keys = keys.unionByName(k)
        keys = keys.distinct().withColumn("_close", F.lit(True))
        marked = v.join(keys, KEY, "left")
        closing = F.coalesce(F.col("_close"), F.lit(False))
        closed = marked.where(closing).withColumn("end_dttm", close_ts(b)).drop("_close")
        kept = marked.where(~closing).drop("_close")
    else:
        closed = v.limit(0)
        kept = v
    new_open = kept.select(*HISTORY_COLUMNS, "copies")
    for p in pieces:
        new_open = new_open.unionByName(p)
    return closed.select(*HISTORY_COLUMNS, "copies", F.lit("closed").alias("kind")).unionByName(
        aggregate_copies(new_open).withColumn("kind", F.lit("open"))
    )


_CHUNK = 1 << 10
_FEW = 1 << 10


def expand_copies(rows: DataFrame) -> DataFrame:
    """One output row per copy, dropping the ``copies`` column.

    Counts above 1 024 are first cut into chunks of at most as many copies. The chunks
    are dealt out evenly before they expand. Their number of tasks is fixed, because
    adaptive execution would judge them by their size before that and put all into one.
    Chunks are small because all rows made of one row are held at once.
    """
    cols = [c for c in rows.columns if c != "copies"]
    small = rows.where(F.col("copies") <= _FEW).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_i")
    ).drop("_i")
    big = rows.where(F.col("copies") > _FEW)
    n_chunks = F.ceil(F.col("copies") / F.lit(_CHUNK))
    chunks = big.select(
        *cols, "copies", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_chunk")
    ).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = F.least(F.lit(_CHUNK).cast("long"), F.col("copies") - F.col("_chunk") * F.lit(_CHUNK))
    expanded = chunks.select(*cols, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_i")).drop("_i")
    return small.unionByName(expanded)


_ROWS = "array<struct<terminal_type:string,terminal_city:string,terminal_address:string,copies:long>>"
_SPELLS = f"array<struct<rows:{_ROWS},start:int,stop:int,deleted_flg:int>>"


def _spell(rows: Column, start: Column, stop: Column, flag: Column) -> Column:
    """Rows that were open from one list day up to another."""
    return F.struct(rows.alias("rows"), start.cast("int").alias("start"), stop.cast("int").alias("stop"),
                    flag.cast("int").alias("deleted_flg"))


def _listed_again(rows: Column, listed: Column) -> Column:
    """Open rows that the original merge adds again: once per list row with another type, city or address."""
    def differs(old: Column, new: Column) -> Column:
        apart = F.lit(False)
        for a in ATTRS:
            apart = apart | F.coalesce(old[a] != new[a], F.lit(False))
        return apart

    def times(old: Column) -> Column:
        return F.aggregate(F.filter(listed, lambda new: differs(old, new)), F.lit(0).cast("long"), lambda n, new: n + new["copies"])

    again = F.transform(rows, lambda old: F.struct(*[old[a].alias(a) for a in ATTRS], (old["copies"] * times(old)).alias("copies")))
    return F.filter(again, lambda row: row["copies"] > 0)


def _next_list(state: Column, event: Column) -> Column:
    """One terminal's state after its next listing, the days on which it was missing included.

    Each missing day closes the open rows and copies them as tombstones. A
    listing then closes them only if one of them differs from it.
    """
    day, missed = event["day"], state["seen"] + 1
    was_missing = day > missed
    start = F.when(was_missing, day - 1).otherwise(state["start"])
    flag = F.when(was_missing, 1).otherwise(state["deleted_flg"])
    tombstones = F.when(day > missed + 1, F.transform(
        F.sequence(missed, day - 2), lambda d: _spell(state["rows"], d, d + 1, F.lit(1)))).otherwise(F.array().cast(_SPELLS))
    ended = F.when(was_missing, F.concat(
        state["spells"], F.array(_spell(state["rows"], state["start"], missed, state["deleted_flg"])), tombstones,
    )).otherwise(state["spells"])
    again = _listed_again(state["rows"], event["listed"])
    changed = F.size(again) > 0
    return F.struct(
        F.when(changed, again).otherwise(state["rows"]).alias("rows"),
        F.when(changed, day).otherwise(start).cast("int").alias("start"),
        F.when(changed, 0).otherwise(flag).cast("int").alias("deleted_flg"),
        day.alias("seen"),
        F.when(changed, F.concat(ended, F.array(_spell(state["rows"], start, day, flag)))).otherwise(ended).alias("spells"),
    )


def _as_written_versions(snapshots: DataFrame, days: list) -> DataFrame:
    """Versions of all terminals with an id: one fold over each terminal's listings, in order."""
    calendar = snapshots.sparkSession.createDataFrame([(i, d) for i, d in enumerate(days)], "day int, snapshot_date date")
    listings = (
        snapshots.where(F.col(KEY).isNotNull()).join(F.broadcast(calendar), "snapshot_date")
        .groupBy(KEY, "day").agg(F.collect_list(F.struct(*ATTRS, F.lit(1).alias("copies"))).cast(_ROWS).alias("listed"))
        .groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("day", "listed"))).alias("listings"))
    )
    first = F.element_at("listings", 1)
    # A last event without rows makes up for the days on which the terminal was missing at the end.
    end = F.struct(F.lit(len(days)).alias("day"), F.array().cast(_ROWS).alias("listed"))
    events = F.concat(F.slice("listings", F.lit(2), F.size("listings")), F.array(end))
    begin = F.struct(first["listed"].alias("rows"), first["day"].alias("start"), F.lit(0).alias("deleted_flg"),
                     first["day"].alias("seen"), F.array().cast(_SPELLS).alias("spells"))
    spells = F.aggregate(events, begin, _next_list, lambda s: F.concat(
        s["spells"], F.array(_spell(s["rows"], s["start"], F.lit(None), s["deleted_flg"]))))
    dates = F.lit(days)
    return (
        listings.select(KEY, F.explode(spells).alias("_s"))
        .select(KEY, F.explode("_s.rows").alias("_r"), "_s")
        .select(KEY, *[F.col(f"_r.{a}") for a in ATTRS],
                batch_ts(F.get(dates, F.col("_s.start"))).alias("start_dttm"),
                F.coalesce(close_ts(batch_ts(F.get(dates, F.col("_s.stop")))), open_end()).alias("end_dttm"),
                F.col("_s.deleted_flg").alias("deleted_flg"), F.col("_r.copies").alias("copies"))
    )


def rebuild_as_written_history(snapshots: DataFrame, days: list) -> DataFrame:
    """The original merge's history after ``days`` (sorted list days), in one pass.

    Terminals with an id take a fold over each one's listings. List rows with a null key never match anything, so each stays open and is
    copied as a tombstone on every later day: a row first listed on day i with k
    identical copies has, on the j-th later day, a tombstone with k * 2^(j-1)
    copies. That chain is computed directly against the calendar. Counts are
    64-bit, so the chain is exact for up to 62 later days.
    """
    spark = snapshots.sparkSession
    keyed = _as_written_versions(snapshots, days)
    without_id = snapshots.where(F.col(KEY).isNull()).groupBy("snapshot_date", *TERMINAL_COLUMNS).agg(F.count("*").alias("n"))
    calendar = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "day_index int, day date")
    origins = without_id.join(
        F.broadcast(calendar.withColumnRenamed("day", "snapshot_date")), "snapshot_date"
    )
    first_rows = origins.select(
        *TERMINAL_COLUMNS, batch_ts(F.col("snapshot_date")).alias("start_dttm"),
        open_end().alias("end_dttm"), F.lit(0).alias("deleted_flg"), F.col("n").cast("long").alias("copies"),
    )
    later = calendar.select(F.col("day_index").alias("j"), F.col("day").alias("later_day"))
    chain = origins.join(F.broadcast(later), F.col("j") > F.col("day_index"), "inner").select(
        *TERMINAL_COLUMNS, batch_ts(F.col("later_day")).alias("start_dttm"),
        open_end().alias("end_dttm"), F.lit(1).alias("deleted_flg"),
        F.when(F.col("j") - F.col("day_index") > 62, F.raise_error(F.lit(
            "a terminal without an id doubles every day and passes the largest count after 62 days")).cast("long"))
        .otherwise(F.col("n") * F.expr("shiftleft(1L, greatest(j - day_index - 1, 0))")).alias("copies"),
    )
    return keyed.unionByName(first_rows).unionByName(chain)
