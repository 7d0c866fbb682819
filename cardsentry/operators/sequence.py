"""Per-key ordered lags that stay parallel when one key holds a large share of rows.

A plain ``lag(...) OVER (PARTITION BY card ORDER BY time)`` sends every row of
a card to one task, and adaptive execution does not split window partitions.
``busy_keys`` finds the keys with more than ``most_rows`` rows and cuts their
time line where the rows are, so that a burst is cut as finely as a quiet year.
``with_lags`` then gives each slice a window of its own. Only the first ``depth``
rows of a slice look back further. They take their lags from a second window over the
first and last ``depth`` rows of all slices of the key, which always holds the
``depth`` rows before them. So the result equals the unsplit window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key handled by one window task before the key is split.
HOT_ROWS = 500_000

_SLICE = "_seq_slice"
_PLACE = "_seq_place"
_LAST = "_seq_last"


def looked_up(table: DataFrame) -> DataFrame:
    """``table`` as the side of a join in which keys are looked up, at most a few rows per key.

    The other side then passes by unsorted. So a task needs memory for its part of
    ``table`` only, also where one card or terminal has a large share of all transactions.
    """
    return table.hint("shuffle_hash")



class BusyKey(NamedTuple):
    """A key with very many rows, and the times at which its rows are cut."""

    key: object
    cuts: list


def busy_keys(rows: DataFrame, key: str, time: str, most_rows: int = HOT_ROWS) -> list[BusyKey]:
    """Keys with more than ``most_rows`` rows, with cuts about ``most_rows`` rows apart.

    ``rows`` is best a stored table: only its key column is read to count, and
    times are read only for busy keys. There are at most (rows / ``most_rows``)
    busy keys, which bounds what the driver receives.
    """
    busy = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > most_rows).collect()
    if not busy:
        return []
    slices = math.ceil(max(r["n"] for r in busy) / most_rows)
    shares = [i / slices for i in range(1, slices)]
    named = rows.sparkSession.createDataFrame([(r[key],) for r in busy], rows.select(key).schema)
    cuts = (
        rows.select(key, time)
        .join(F.broadcast(named.withColumnRenamed(key, "_busy")), F.col(key).eqNullSafe(F.col("_busy")))
        .groupBy(key)
        .agg(F.percentile_approx(time, shares, 100 * slices).alias("cuts"))
    )
    return [BusyKey(r[key], sorted(set(r["cuts"] or []))) for r in cuts.collect()]


def _sort(order: list[tuple[str, bool]], reverse: bool = False) -> list[Column]:
    out = []
    for name, nulls_last in order:
        c = F.col(name)
        if reverse:
            out.append(c.desc_nulls_first() if nulls_last else c.desc_nulls_last())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def with_lags(
    df: DataFrame,
    key: str,
    order: list[tuple[str, bool]],
    lags: dict[str, tuple[str, int]],
    busy: Sequence[BusyKey] = (),
) -> DataFrame:
    """Add ``alias = lag(column, offset)`` columns per ``key`` in ``order``.

    ``order`` lists ``(column, nulls_last)`` pairs, ascending; its first column
    must be the time that ``busy`` was cut by, and it should be a total order
    within a key for the result to be deterministic. Rows with a null key form
    one group, as in a SQL window partition. ``busy`` changes only how the work
    is split, never the result.
    """
    if not busy:
        w = Window.partitionBy(key).orderBy(*_sort(order))
        return df.withColumns({a: F.lag(c, off).over(w) for a, (c, off) in lags.items()})

    depth = max(off for _, off in lags.values())
    k = F.col(key)
    time, nulls_last = order[0]
    kinds = df.select(k.alias("_busy_key"), F.array(time).alias("_cuts")).schema
    cuts = df.sparkSession.createDataFrame([tuple(b) for b in busy], kinds)
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col(time)))
    without_time = F.size("_cuts") + 1 if nulls_last else F.lit(-1)
    tagged = (
        df.join(F.broadcast(cuts), k.eqNullSafe(F.col("_busy_key")), "left")
        .withColumn("_busy", F.col("_cuts").isNotNull())
        .withColumn(_SLICE, F.when(~F.col("_busy"), 0).when(F.col(time).isNull(), without_time).otherwise(passed))
        .drop("_busy_key", "_cuts")
    )
    ordered = _sort(order)
    in_slice = Window.partitionBy(key, _SLICE).orderBy(*ordered)
    # Both parts of the result read all columns of these rows, so that the rows are computed and shuffled once.
    placed = tagged.withColumns({_PLACE: F.row_number().over(in_slice), _LAST: F.lead(F.lit(True), depth).over(in_slice).isNull()})
    # The first rows of a slice look back into earlier slices, of which they see the last rows.
    starts = F.col("_busy") & (F.col(_PLACE) <= depth)
    inner = placed.withColumns({a: F.lag(c, off).over(in_slice) for a, (c, off) in lags.items()}).where(~starts)
    of_key = Window.partitionBy(key).orderBy(*ordered)
    edges = placed.where(starts | (F.col("_busy") & F.col(_LAST)))
    edges = edges.withColumns({a: F.lag(c, off).over(of_key) for a, (c, off) in lags.items()}).where(starts)
    return inner.unionByName(edges).drop(_SLICE, _PLACE, _LAST, "_busy")
