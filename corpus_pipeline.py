"""From raw documents to token files for training, in five stages.

Rows that repeat an id share every decision. A null text goes in the first stage, and rows
without an id are never taken for copies. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import read, stored
from cardsentry.llm.decontamination import benchmark_matches
from cardsentry.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from cardsentry.llm.mixing import mix_sources
from cardsentry.llm.near_duplicates import near_duplicates
from cardsentry.llm.token_planes import read_token_files, write_token_files


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``removed``; rows without an id stay.

    The list grows with the documents, so it is never broadcast.
    """
    gone = stored(removed.select("doc_id").distinct(), "removed").hint("merge")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labels teach: null texts and texts without letters."""
    found = identify_language(docs, learn_profiles(docs))
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, copied or reworded."""
    return _without(docs, benchmark_matches(docs, read(spark, sf_dir, "benchmark")))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of smaller sources until the sources' shares are nearly even."""
    return mix_sources(docs).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, and return each document's place and checksum as read back from them.

    The documents are written in a random order, in which sources alternate at their shares and
    copies of a document lie apart.
    """
    return read_token_files(write_token_files(docs, shuffled=True)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", balance_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each reading what the last one stored."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
