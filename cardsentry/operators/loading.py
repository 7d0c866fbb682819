"""Validation and loading of daily transaction and blacklist files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.integrity import over_long_rows
from cardsentry.schemas import BLACKLIST_FACT, TRANSACTIONS, text_columns

TX_COLUMNS = [f.name for f in TRANSACTIONS.fields]
TX_TEXT = text_columns(TRANSACTIONS)


def file_status(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per batch_date (one file): counts of rows on unknown cards and of over-long rows.

    ``reason`` is null for a valid file, and ``first_event`` is its earliest transaction time. Rows with a null card or an unknown
    terminal are accepted. Rows are counted per (file, card) before the card
    check, so a hot card reaches the join as one row per file.
    """
    known = cards.where(F.col("card_num").isNotNull()).select(F.col("card_num").alias("_kc")).distinct()
    per_card = (
        transactions.groupBy("batch_date", "card_num")
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(over_long_rows(transactions, TX_TEXT), 1)).alias("_long"),
             F.min("transaction_date").alias("_first"))
        .join(known, F.col("card_num") == F.col("_kc"), "left")
    )
    per = per_card.groupBy("batch_date").agg(
        F.coalesce(F.sum(F.when(F.col("card_num").isNotNull() & F.col("_kc").isNull(), F.col("_n"))), F.lit(0))
        .alias("n_unknown_card"),
        F.sum("_long").alias("n_long_text"),
        F.min("_first").alias("first_event"),
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("n_unknown_card") > 0, F.concat(F.col("n_unknown_card"), F.lit(" rows on unknown cards"))),
        F.when(F.col("n_long_text") > 0, F.concat(F.col("n_long_text"), F.lit(" rows with text over 128 characters"))),
    )
    return per.withColumn("reason", F.when(reason != "", reason))


def first_deliveries(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id with the values and batch_date of its first delivery."""
    w = Window.partitionBy("transaction_id").orderBy("batch_date")
    return (
        transactions.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*TX_COLUMNS)
    )


def id_ranges(transactions: DataFrame) -> list[list]:
    """Smallest and largest transaction_id per day of the transactions and length of the id.

    Ids rise with time, so these ranges are narrow; a few of them describe a file.
    """
    size = F.length("transaction_id")
    ranges = transactions.where(size.isNotNull()).groupBy(F.to_date("transaction_date").alias("_day"), size.alias("n")).agg(
        F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high"))
    return [[r["n"], r["low"], r["high"]] for r in ranges.collect()]


def days_that_may_share_ids(ranges: list[list], stored: dict[dt.date, list[list]]) -> list[dt.date]:
    """Stored days with a range of ids that meets one of ``ranges``. No other day can hold the same ids."""
    return sorted(day for day, theirs in stored.items() if any(
        n == m and low <= top and bottom <= high for n, low, high in ranges for m, bottom, top in theirs))


def blacklist_rows(blacklist: DataFrame) -> DataFrame:
    """Blacklist file rows renamed to the warehouse columns, nothing removed."""
    return blacklist.select(
        F.col("date").alias("date_bl"), F.col("passport").alias("passport_num"), "batch_date"
    )


def blacklist_first(blacklist_fact: DataFrame) -> DataFrame:
    """Each passport's earliest listing (non-null passports only)."""
    return (
        blacklist_fact.where(F.col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(F.min("date_bl").alias("date_bl"), F.min("batch_date").alias("batch_date"))
        .select(*[f.name for f in BLACKLIST_FACT.fields])
    )
