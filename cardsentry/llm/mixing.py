"""Mixing sources by temperature: flatter shares, realised as passes over shuffled blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardsentry.llm.common import stored


def _bisect(holds: Callable[[float], bool], steps: int = 20) -> float:
    """The largest exponent from 0 to 1 for which ``holds`` is true; 0 if there is none."""
    if holds(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def _passes(most: int, exponent: float) -> Column:
    """How often a source is read: its weight against that of the largest source, which is read once.

    Weights are the sources' shares of all tokens to the power of ``exponent``, normalised.
    """
    return F.pow(F.lit(most) / F.col("tokens"), F.lit(1 - exponent))


def temperature(totals: DataFrame, min_entropy: float, max_passes: float) -> float:
    """The exponent for the shares of ``totals`` (column ``tokens``, one row per source).

    It is the largest one, so the mildest change, whose weights either have
    ``min_entropy`` of the highest possible entropy or let the smallest source
    be read ``max_passes`` times, whichever comes first.
    """
    most, least, sources = totals.agg(F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if sources < 2:
        return 1.0

    def far_enough(exponent: float) -> bool:
        if (most / least) ** (1 - exponent) >= max_passes:
            return True
        read = F.col("tokens") * _passes(most, exponent)
        total, weighted = totals.agg(F.sum(read), F.sum(read * F.log(read))).first()
        return math.log(total) - weighted / total >= min_entropy * math.log(sources)

    return _bisect(far_enough)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                min_entropy: float = 0.98, max_passes: float = 3.0, block_tokens: int = 1 << 17) -> DataFrame:
    """Repeat documents so that the sources' token shares meet temperature weights.

    The largest source is read once and every other one as often as its weight
    asks for, so no document is left out. Returns all columns of ``docs`` and

    * ``mix_pass``: 0 for the first reading of the document, then 1, 2, ...
    * ``mix_position``: from 0 to 1, the place of its block within the source's
      budget. Sorting by it interleaves the sources at their weights.
    * ``mix_weight``: the source's share of all tokens.

    A source is cut into blocks of about ``block_tokens`` words by a hash of the
    id, and each pass takes the blocks in a new random order. The last pass ends
    with the budget; the block where it ends gives a matching part of its
    documents. A null source is a source of its own; documents without words are
    read once per whole pass, and a source without any words is read once. Columns
    of ``docs`` with the names of the new ones are replaced. Rows that repeat an id are
    read together.
    """
    tokens = F.size(F.filter(F.split(F.coalesce(text_col, F.lit("")), r"\s+"), lambda w: w != "")).cast("long")
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), tokens.alias("tokens"))
    slots = stored(sizes.groupBy("source", F.pmod(F.xxhash64("id"), F.lit(1 << 20)).alias("slot"))
                   .agg(F.sum("tokens").alias("tokens")), "slot-tokens")
    totals = stored(slots.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")

    exponent = temperature(totals.where("tokens > 0"), min_entropy, max_passes)
    most = totals.agg(F.max("tokens")).first()[0] or 1
    passes = F.when(F.col("tokens") > 0, F.least(_passes(most, exponent), F.lit(max_passes))).otherwise(1.0)
    everything = totals.agg(F.sum(F.col("tokens") * passes)).first()[0] or 1.0
    plan = stored(totals.select(F.col("source").alias("__source"), (F.col("tokens") * passes / everything).alias("mix_weight"),
                                passes.alias("passes"), F.col("tokens").alias("all_tokens"),
                                F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(1)).alias("blocks")), "mix-plan")

    blocks = (slots.join(plan, F.col("source").eqNullSafe(F.col("__source")))
              .groupBy("__source", "mix_weight", "passes", "all_tokens", "blocks",
                       (F.col("slot") % F.col("blocks")).alias("block"))
              .agg(F.sum("tokens").alias("tokens"))
              .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), (F.ceil("passes") - 1).cast("int")))))
    order = Window.partitionBy("__source", "mix_pass").orderBy(F.xxhash64("block", "mix_pass"), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = (F.col("passes") - F.col("mix_pass")) * F.greatest("all_tokens", F.lit(1)) - F.col("before")
    last = F.col("mix_pass") + 1 > F.col("passes")
    part = F.when(last, F.least(left / F.greatest("tokens", F.lit(1)), F.lit(1.0))).otherwise(1.0)
    readings = stored(
        blocks.withColumn("before", before).withColumn("part", part).where("part > 0").select(
            "__source", F.col("block").alias("__block"), F.col("part").alias("__part"), F.col("mix_pass").alias("__pass"),
            F.col("mix_weight").alias("__weight"),
            ((F.col("mix_pass") + F.col("before") / F.greatest("all_tokens", F.lit(1))) / F.col("passes")).alias("__position")),
        "readings")

    key, source = F.xxhash64(id_col), F.col(source_col)
    known = plan.select("__source", F.col("blocks").alias("__blocks"))
    placed = docs.join(known, source.eqNullSafe(F.col("__source"))).withColumn(
        "__own", F.pmod(F.pmod(key, F.lit(1 << 20)), F.col("__blocks"))).drop("__source", "__blocks")
    chance = F.pmod(F.xxhash64(key, "__pass"), F.lit(1 << 30)) / (1 << 30)
    new = {"mix_pass": "__pass", "mix_position": "__position", "mix_weight": "__weight"}
    return (placed.join(readings, source.eqNullSafe(F.col("__source")) & (F.col("__own") == F.col("__block")))
            .where(chance < F.col("__part"))
            .select(*[c for c in docs.columns if c not in new], *[F.col(c).alias(name) for name, c in new.items()]))
