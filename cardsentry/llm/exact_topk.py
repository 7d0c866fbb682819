"""Exact top-k inner-product search in three phases around a shared cutoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardsentry.llm.common import stored

_ROWS_AT_ONCE = 512


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows of one matrix; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


class _Queries:
    """One bounded block of queries, as every task receives it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floats = vectors.astype(np.float64)
        #: Rounding of a product of floats; below one for usual vectors, so that it changes nothing.
        self.slack = 2.0**-48 * np.abs(self.floats).sum(axis=1)

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Candidate ids, their vectors and a score matrix (query x candidate), own rows at minus infinity."""
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(start, _ROWS_AT_ONCE)
                ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), self.vectors.shape[1])
                scores = self.floats @ vectors.T.astype(np.float64)
                at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
                own = np.flatnonzero(self.ids[at] == ids)
                scores[at[own], own] = -np.inf
                yield ids, vectors, scores


def _local_lists(vectors: DataFrame, queries: _Queries) -> DataFrame:
    """Phase one: the k best scores of each partition for each query."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((len(queries.ids), queries.k), -np.inf)
        for _, _, scores in queries.scored(batches):
            hit = np.flatnonzero(scores.max(axis=1) > top.min(axis=1))
            both = np.concatenate([top[hit], scores[hit]], axis=1)
            top[hit] = np.partition(both, both.shape[1] - queries.k, axis=1)[:, -queries.k:]
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids), pa.array(list(top), pa.list_(pa.float64()))], names=["query_id", "scores"])

    return vectors.mapInArrow(best, "query_id long, scores array<double>")


def _sufficient(vectors: DataFrame, queries: _Queries, cutoffs: np.ndarray) -> DataFrame:
    """Phases two and three: entries at or above the cutoff, with exact integer scores."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors_, scores in queries.scored(batches):
            margin = queries.slack * np.abs(vectors_).max(initial=0)
            query, row = np.nonzero((scores >= (cutoffs - 2 * margin)[:, None]) & (scores > -np.inf))
            exact = np.einsum("ij,ij->i", queries.vectors[query], vectors_[row])
            order = np.lexsort((ids[row], -exact, query))
            query, row, exact = query[order], row[order], exact[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            keep = place < queries.k
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.ids[query[keep]]), pa.array(ids[row[keep]]), pa.array(exact[keep])],
                names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(collect, "query_id long, vec_id long, score long")


def exact_top_k(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding",
                k: int = 5, scale: int = 256, block: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    A component x counts as ``floor(scale * x)``. ``is_query`` is an SQL
    condition on the id column. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id and a row never finds
    itself. Rows without an id, null vectors and vectors that hold a null, NaN
    or infinite component take no part. A shorter vector counts as if it ended
    in zeros. Of query rows that repeat an id the smallest vector asks, and none of
    them finds another; candidates that repeat an id each count.

    Queries are taken in blocks of about ``block`` rows, which bounds what is
    broadcast. Every partition reports its k best scores; the k-th best of all
    is a safe cutoff, since at least k rows reach it. Partitions then send only
    entries that reach the cutoff, scored exactly in integers.
    """
    x = F.col(vector_col)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    ints = stored(vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")), "vectors")
    asked = ints.where(is_query.replace(id_col, "id")).groupBy("id").agg(F.min("vector").alias("vector"))
    total, width = asked.count(), ints.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = -(-total // block)

    found = None
    for i in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).orderBy("id").toArrow().combine_chunks()
        ids, column = rows.column(0).to_numpy(), rows.column(1).combine_chunks()
        if not len(ids):
            continue
        queries = _Queries(ids, _matrix(column, width), k)
        merged = _local_lists(ints, queries).groupBy("query_id").agg(
            F.element_at(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), k).alias("cutoff"))
        cutoffs = merged.orderBy("query_id").toArrow().column("cutoff").to_numpy()
        part = stored(_sufficient(ints, queries, cutoffs), "sufficient")
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
