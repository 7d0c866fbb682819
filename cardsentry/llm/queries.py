"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.backoff_lm import backoff_scores
from cardsentry.llm.boilerplate_lines import remove_shared_lines
from cardsentry.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from cardsentry.llm.common import read
from cardsentry.llm.decontamination import benchmark_matches
from cardsentry.llm.exact_topk import exact_top_k
from cardsentry.llm.fill_in_middle import fill_in_middle, original_text
from cardsentry.llm.language_id import identify_language, learn_profiles
from cardsentry.llm.license_scan import scan_licenses
from cardsentry.llm.mixing import mix_sources
from cardsentry.llm.near_duplicates import near_duplicates
from cardsentry.llm.periodic_runs import periodic_runs
from cardsentry.llm.token_planes import read_token_files, write_token_files
from cardsentry.llm.warc import read_archives, write_archives


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), words=3, percent=85)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    documents = read_token_files(write_token_files(read(spark, data_dir, "documents")))
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_top_k(read(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(F.lit(2))
    found = identify_language(documents, learn_profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def without_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that five or more sources share."""
    return remove_shared_lines(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and describe each record."""
    records = read_archives(write_archives(read(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every document in a mixture with nearly even sources."""
    return mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix_pass", "mix_position", "mix_weight")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram scores of every document under counts of all documents."""
    return backoff_scores(read(spark, data_dir, "documents"))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode the ids, and give checksums of both."""
    coded = decode_byte_pairs(encode_byte_pairs(read(spark, data_dir, "documents")))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, restore them, and give checksums of both texts."""
    moved = fill_in_middle(read(spark, data_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document: how often it repeats itself at once, its longest run, and checksums of all runs and the rest."""
    found = periodic_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("best.shortness")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"),
        F.col("best.period").alias("period"), F.floor(length * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
