"""Language identification by rank-order n-gram profiles and out-of-place distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all letter n-grams of one to three characters.

    Runs of other characters count as one blank, at both ends too. A code packs
    the characters' code points, 21 bits each. Codes come in ascending order.
    """
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = not letter[0] and bool(letter[1])
    points = np.where(letter, points, 32)[keep]
    pairs = (points[:-1] << 21) | points[1:]
    grams = np.concatenate([points[points != 32], pairs, (pairs[:-1] << 21) | points[2:]])
    return np.unique(grams, return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   per_language: int = 500, size: int = 300) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    ``per_language`` bounds the training documents of one language. They are
    spread over the whole table: the documents are hashed into that many slots
    and each slot gives the one whose second hash is smallest.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("id is not null and text is not null and lang is not null")
    slot = F.pmod(F.xxhash64("id"), F.lit(per_language))
    chosen = rows.groupBy("lang", slot.alias("slot")).agg(
        F.min_by("id", F.xxhash64("id", F.lit("draw"))).alias("id")).select("id", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                codes, counts = ngram_counts(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                    names=["lang", "gram", "n"])

    counts = (rows.join(chosen, ["id", "lang"]).select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles: dict[str, list[int]] = {}
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    for row in sorted(best.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class RankMatcher:
    """Compares a text's ranked n-grams with all language profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p] or [0], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), column] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        top = ranked(*ngram_counts(text), self.size)
        if not len(top) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        at[self.grams[at] != top] = len(self.grams)
        ranks = self.ranks[at]
        moved = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(moved.argmin())
        return self.languages[best], float(1 - moved[best] / (self.size * len(top)))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
                      text_col: str = "text", size: int = 300) -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred`` and ``score``: one minus the out-of-place
    distance as a share of the largest possible one. A text that is null or has
    no letters, or any text when there are no profiles, gives ``und`` and 0.
    Ties go to the language that sorts first.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = RankMatcher(profiles, size)
        for batch in batches:
            found = [matcher.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
