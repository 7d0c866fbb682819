"""Removal of lines that many sites share, counted with HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import stored


def _line_keys(text: Column) -> Column:
    """One hash per line, in order; null for lines without a letter."""
    def key(line: Column) -> Column:
        plain = F.lower(F.btrim(line, F.lit(" \t\v\f\r")))
        return F.when(plain.rlike(r"\p{L}"), F.xxhash64(plain))

    return F.transform(F.split(text, "\n"), key)


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                        min_sites: int = 5, log_size: int = 10) -> DataFrame:
    """Drop lines that occur on at least ``min_sites`` distinct sites.

    Lines are compared without case and outer blanks, short menu and button
    lines like long ones. Lines without a letter, such as rules and closing
    brackets, are layout and always stay. Returns all columns of ``docs``, with the cleaned
    text, and ``n_removed``, which replaces a column of that name. Null texts stay
    null, a null site counts for nothing, and rows that repeat an id, or have none,
    share their decisions.

    A HyperLogLog sketch of the sites is built for each line that occurs often
    enough to matter, and sketches merge by aggregation. Lines whose estimate
    lies within four standard errors of the limit are counted exactly.
    """
    sites = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
                        F.explode(F.array_distinct(_line_keys(F.col(text_col)))).alias("line"))
    sites = sites.where("line is not null and site is not null")
    repeated = stored(sites.groupBy("line").count().where(F.col("count") >= min_sites).select("line"), "repeated-lines")
    shared = stored(sites.join(repeated, "line"), "shared-lines")

    spread = stored(shared.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", log_size)).alias("n")),
                    "line-spread")
    margin = 4 * 1.04 / 2 ** (log_size / 2) * min_sites + 1
    unsure = F.abs(F.col("n") - min_sites) <= margin
    exact = (shared.join(spread.where(unsure).select("line"), "line").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    boilerplate = stored(spread.where(~unsure & (F.col("n") > min_sites)).select("line").union(exact), "boilerplate")

    hits = (shared.join(boilerplate, "line").groupBy("id").agg(F.collect_set("line").alias("lines"))
            .select(F.col("id").alias("__id"), F.col("lines").alias("__lines")))
    # The hits grow with the texts, so they are never broadcast: the plan is the same at every size.
    found = docs.join(stored(hits, "line-hits").hint("merge"), F.col(id_col).eqNullSafe(F.col("__id")), "left")
    lines = F.split(F.col(text_col), "\n")
    pairs = F.arrays_zip(lines.alias("line"), _line_keys(F.col(text_col)).alias("key"))
    stay = F.filter(pairs, lambda p: p["key"].isNull() | ~F.array_contains("__lines", F.coalesce(p["key"], F.lit(0))))
    kept = F.when(F.col("__lines").isNull(), lines).otherwise(F.transform(stay, lambda p: p["line"]))
    columns = [F.array_join("__kept", "\n").alias(text_col) if c == text_col else F.col(c)
               for c in docs.columns if c != "n_removed"]
    return found.withColumn("__kept", kept).select(
        *columns, F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)).alias("n_removed"))
