"""License phrases and notices in texts, found by votes of word pairs on diagonals."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardsentry.llm.common import ascii_lower, stored

#: Characters between words: ASCII other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: Exact phrases must stand word for word; notices may differ in some words.
    exact: bool = False

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(BETWEEN_WORDS, self.text.lower()) if w]


PHRASES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
)
#: Opening sentences of common public licenses and notices.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc", "licensed under CC BY"),
    Template("cc", "licensed under a Creative Commons Attribution"),
)


def words_of(text: Column) -> Column:
    """Lower-cased words; null gives none."""
    return F.filter(F.split(ascii_lower(text), BETWEEN_WORDS), lambda w: w != "")


def _pair_hashes(words: Column) -> Column:
    """Hash of each word with the next one; the last word stands alone and matches nothing."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _template_positions(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = [(i, t.label, t.exact, t.words) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, words array<string>")
    pairs = F.posexplode(F.slice(_pair_hashes(F.col("words")), 1, F.size("words") - 1)).alias("at", "pair")
    return table.select("template", "label", "exact", (F.size("words") - 1).alias("pairs"), pairs)


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[Template, ...] = PHRASES + NOTICES, min_share: float = 0.7,
                  drift: int = 2) -> DataFrame:
    """Places where a template's words stand in a text.

    Every pair of adjacent words votes for the diagonal (its place less the
    place in the template) on which it matches. Exact phrases need all votes on
    one diagonal. For notices, diagonals up to ``drift`` words apart are merged,
    so that added or missing words do not split a match; the span must hold at
    least ``min_share`` of the pairs and be at most half as long again as the
    template. Returns the id, ``label``, ``exact``, ``first_word`` (from 0) and
    ``share``. A place in a template votes once per diagonal, so rows that repeat an
    id and text find the same as one of them, and rows without an id count as
    one document.

    The table of templates is an argument of the program, so it is broadcast.
    """
    if any(len(t.words) > 64 for t in templates):
        raise ValueError("a template has at most 64 words")
    pairs = docs.select(F.col(id_col).alias("id"),
                        F.posexplode(_pair_hashes(words_of(F.col(text_col)))).alias("place", "pair"))
    hits = pairs.join(F.broadcast(_template_positions(docs.sparkSession, templates)), "pair")
    diagonals = stored(
        hits.groupBy("id", "template", "label", "exact", "pairs", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.bit_count(F.bit_or(F.expr("shiftleft(1L, at)"))).alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")), "diagonals")

    phrases = diagonals.where("exact and votes = pairs").select(
        "id", "label", "exact", F.col("diagonal").cast("long").alias("first_word"), F.lit(1.0).alias("share"))

    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True))
    merged = (diagonals.where("not exact").withColumn("apart", apart.cast("int"))
              .withColumn("run", F.sum("apart").over(along))
              .groupBy("id", "template", "label", "exact", "pairs", "run")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    notices = merged.where((share >= min_share) & (F.col("last") - F.col("first") + 1 <= 1.5 * F.col("pairs"))).select(
        "id", "label", "exact", F.col("first").cast("long").alias("first_word"), share.alias("share"))
    return phrases.union(notices).withColumnRenamed("id", id_col)


def _joined(labels: Column) -> Column:
    return F.coalesce(F.array_join(F.sort_array(labels), ","), F.lit(""))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its license labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the exact
    phrases; ``labels`` adds those of notices, and ``score`` is the best share of
    a template found. Texts without any have no places, empty labels and 0.
    """
    spans = license_spans(docs, id_col, text_col)
    base = F.when(F.col("exact"), F.col("first_word"))
    found = spans.groupBy(F.col(id_col).alias("__id")).agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base"), F.collect_set("label").alias("all"),
        F.max("share").alias("score"))
    sizes = docs.select(id_col, F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    return sizes.join(found, F.col(id_col).eqNullSafe(F.col("__id")), "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        _joined(F.col("base")).alias("base_labels"), _joined(F.col("all")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
