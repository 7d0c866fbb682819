"""Near-duplicate documents by MinHash: banded buckets, star-shaped candidates, exact confirmation.

Bucket members are compared with three centres, so a bucket of n members gives at most 3n
pairs. What a crowded bucket leaves open is sorted out by longer keys, under which only
members that are more alike still meet.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import stored
from cardsentry.llm.components import connected_components
from cardsentry.llm.shingles import OnePermutation, WordHashes, shingle_set

#: Longer keys per document. At 85 % a pair of texts shares about nine of them.
_FINER_KEYS = 64


def _sketches(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per document: set size, 128-bit digest of the set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, hasher = WordHashes(), OnePermutation(bands, rows)
        for batch in batches:
            sizes, high, low, keys = [], [], [], []
            for text in batch.column(1):
                hashes = shingle_set(text.as_py(), words, memo)
                digest = xxhash.xxh3_128_intdigest(hashes.tobytes())
                sizes.append(len(hashes))
                high.append((digest >> 64) - (1 << 63))
                low.append((digest & ((1 << 64) - 1)) - (1 << 63))
                keys.append(hasher.bands_of(hashes) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "high", "low", "bands"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, high long, low long, bands array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), words, memo).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "members"])

    return docs.mapInArrow(sets, "id long, members binary")


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (one, other))
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    keep.append(False)
                    continue
                shared = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "members_a", "members_b").mapInArrow(confirm, "a long, b long")


def _star_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's members with its centres, less those of one root or of too different sizes.

    Centres are the most popular member, and the first and last in a random order of the
    bucket's own. The last two are never the same, so buckets of up to three are compared in full.
    """
    order = F.xxhash64("id", "key")
    best = members.groupBy("key").agg(F.max_by("id", "popularity").alias("top"), F.min_by("id", order).alias("first"),
                                      F.max_by("id", order).alias("last"))
    centre = F.explode(F.array_distinct(F.array("top", "first", "last"))).alias("id")
    centres = stored(best.select("key", centre).join(members, ["key", "id"]).select(
        "key", *[F.col(c).alias(f"centre_{c}") for c in ("id", "root", "size")]), "centres")
    fits = 100 * F.least("size", "centre_size") >= percent * F.greatest("size", "centre_size")
    met = members.join(centres, "key").where((F.col("root") != F.col("centre_root")) & fits)
    return met.select(F.least("id", "centre_id").alias("a"), F.greatest("id", "centre_id").alias("b")).distinct()


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Members of all buckets with more than one: the bucket's size ``n``, the id, its set's size and its popularity.

    Popularity is how many others an id meets in all its buckets, ties broken by a hash. The text
    from which others were made keeps all its keys, so it leads most of its buckets.
    """
    buckets = sets.select(F.explode("bands").alias("key"), "id", "size")
    sizes = stored(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    members = stored(buckets.join(sizes, "key"), "bucket-members")
    met = F.least(F.sum("n"), F.lit(1 << 40)) * (1 << 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    popularity = stored(members.groupBy("id").agg(met.alias("popularity")), "popularity")
    return stored(members.join(popularity, "id").withColumn("root", F.col("id")), "ranked-members")


def _finer_members(members: DataFrame, groups: DataFrame, sets: DataFrame, bands: int) -> DataFrame:
    """Members of the crowded buckets that still hold several groups, in buckets of longer keys.

    A longer key joins three band keys. Pairs at the limit share many of them, and less
    similar ones, which fill a crowded bucket, few.
    """
    crowded = members.where("n > 3").drop("root").join(groups, "id", "left").withColumn("root", F.coalesce("component_id", "id"))
    crowded = stored(crowded.select("key", "id", "root", "popularity"), "crowded-members")
    several = crowded.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    unsettled = stored(crowded.join(several, "key").select("id", "root", "popularity").distinct(), "unsettled")
    draw = random.Random(_FINER_KEYS)
    chosen = [draw.sample(range(bands), min(3, bands)) for _ in range(_FINER_KEYS)]
    keys = F.array(*[F.xxhash64(F.lit(i), *[F.get("bands", F.lit(band)) for band in three]) for i, three in enumerate(chosen)])
    finer = stored(sets.join(unsettled, "id").select(F.explode(keys).alias("key"), "id", "size", "root", "popularity"), "finer-buckets")
    mixed = finer.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    return stored(finer.join(mixed.select("key"), "key"), "finer-members")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, bands: int = 32, rows: int = 4) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` similar.

    Returns one row per input row: the id, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether it is that smallest id).

    Documents with equal sets are first merged through a digest of the set.
    One of each is sketched into ``bands`` buckets, whose members are compared
    with three centres. Members of crowded buckets that still hold several
    groups meet once more under longer keys. Every candidate is confirmed on full sets.
    Null and word-less texts have no shingles and link with nothing. Rows that
    repeat an id share one component; a null id stays alone and is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, words, bands, rows), "sketches")
    filled = sketches.where("n_shingles > 0 and id is not null")

    firsts = stored(filled.groupBy("high", "low").agg(F.min("id").alias("first")), "equal-sets")
    copies = filled.select("id", "high", "low").join(firsts, ["high", "low"]).where("id != first").select("id", "first")
    distinct = stored(filled.join(firsts.select(F.col("first").alias("id"), "high", "low"), ["id", "high", "low"]).select(
        "id", F.col("n_shingles").alias("size"), "bands"), "distinct-sets")

    members = _bucket_members(distinct)
    pairs = stored(_star_candidates(members, percent), "candidates")
    involved = members.select("id").distinct()
    sets = stored(_full_sets(texts.join(stored(involved, "involved"), "id"), words), "sets")

    def links_among(pairs: DataFrame) -> DataFrame:
        with_sets = (pairs
                     .join(sets.select(F.col("id").alias("b"), F.col("members").alias("members_b")), "b")
                     .join(sets.select(F.col("id").alias("a"), F.col("members").alias("members_a")), "a"))
        return stored(_confirmed(with_sets, percent), "confirmed")

    groups = stored(connected_components(links_among(pairs).union(copies)), "components")
    finer = _finer_members(members, groups, distinct, bands)
    more = links_among(stored(_star_candidates(finer, percent).join(pairs, ["a", "b"], "left_anti"), "finer-candidates"))

    # The new links join whole groups, so only their ends' groups are walked again.
    group_of = groups.select(F.col("id").alias("a"), F.col("component_id").alias("group_a"))
    ends = more.join(group_of, "a", "left").join(group_of.toDF("b", "group_b"), "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
    merged = stored(connected_components(ends).toDF("group", "whole"), "merged-groups")

    group = F.coalesce("component_id", "id")
    result = sketches.select("id", "n_shingles").join(groups, "id", "left").withColumn("group", group).join(merged, "group", "left")
    component = F.coalesce("whole", "group")
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("id")).alias("kept"))
