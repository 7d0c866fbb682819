"""Data-quality queries: key, reference and length checks, and per-file quarantine counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.integrity import key_violations, long_text, orphan_references
from cardsentry.schemas import SOURCE_TABLES, text_columns
from cardsentry.sources.tables import BankTables


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys in the source tables and within each day's terminal list."""
    t = BankTables(spark, data_dir)
    parts = []
    for name, key in (("bank_clients", "client_id"), ("accounts", "account"), ("cards", "card_num")):
        parts.append(
            key_violations(getattr(t, name), key).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("snapshot_date"),
                "key_value", "n_rows", "n_distinct_rows",
            )
        )
    parts.append(
        key_violations(t.snapshots, "terminal_id", ["snapshot_date"]).select(
            F.lit("terminal_snapshots").alias("table_name"), "snapshot_date", "key_value", "n_rows", "n_distinct_rows"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null references without a parent: client of accounts, account of cards, card of transactions."""
    t = BankTables(spark, data_dir)
    checks = [
        ("accounts", orphan_references(t.accounts, "client", t.clients, "client_id")),
        ("cards", orphan_references(t.cards, "account", t.accounts, "account")),
        ("card_transactions", orphan_references(t.transactions, "card_num", t.cards, "card_num", "batch_date")),
    ]
    out = None
    for name, df in checks:
        df = df.select(F.lit(name).alias("table_name"), "ref_value", "n_rows", "first_batch_date")
        out = df if out is None else out.unionByName(df)
    return out


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than 128 characters, per table and column."""
    t = BankTables(spark, data_dir)
    out = None
    for name, schema in SOURCE_TABLES.items():
        df = long_text(getattr(t, name), text_columns(schema)).select(
            F.lit(name).alias("table_name"), "column_name", "n_rows", "max_length"
        )
        out = df if out is None else out.unionByName(df)
    return out


def file_checks(transactions: DataFrame, cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per transaction file: row counts that validation would reject or flag.

    Rows are counted per (file, card) and per (file, terminal) before the
    reference checks, so a card or terminal with very many rows reaches the
    join as one row per file.
    """
    known_cards = cards.where(F.col("card_num").isNotNull()).select(F.col("card_num").alias("_kc")).distinct()
    known_terms = snapshots.where(F.col("terminal_id").isNotNull()).select(F.col("terminal_id").alias("_kt")).distinct()
    by_card = (
        transactions.groupBy("batch_date", "card_num").agg(F.count(F.lit(1)).alias("_n"))
        .join(known_cards, F.col("card_num") == F.col("_kc"), "left")
        .groupBy("batch_date")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("card_num").isNull(), F.col("_n"))), F.lit(0)).alias("n_null_card"),
            F.coalesce(
                F.sum(F.when(F.col("card_num").isNotNull() & F.col("_kc").isNull(), F.col("_n"))), F.lit(0)
            ).alias("n_unknown_card"),
        )
    )
    by_terminal = (
        transactions.groupBy("batch_date", "terminal").agg(F.count(F.lit(1)).alias("_n"))
        .join(known_terms, F.col("terminal") == F.col("_kt"), "left")
        .groupBy("batch_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("terminal").isNull(), F.col("_n"))), F.lit(0)).alias("n_null_terminal"),
            F.coalesce(
                F.sum(F.when(F.col("terminal").isNotNull() & F.col("_kt").isNull(), F.col("_n"))), F.lit(0)
            ).alias("n_unknown_terminal"),
        )
    )
    first_file = transactions.groupBy("transaction_id").agg(F.min("batch_date").alias("_first"))
    new_ids = first_file.groupBy(F.col("_first").alias("batch_date")).agg(F.count(F.lit(1)).alias("_new_ids"))
    return by_card.join(by_terminal, "batch_date").join(new_ids, "batch_date", "left").select(
        "batch_date", "n_rows", "n_null_card", "n_unknown_card", "n_null_terminal", "n_unknown_terminal",
        (F.col("n_rows") - F.coalesce(F.col("_new_ids"), F.lit(0))).alias("n_repeated"),
        (F.col("n_unknown_card") > 0).alias("file_rejected"),
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction file: rows validation would reject or flag, and whether the file is rejected."""
    t = BankTables(spark, data_dir)
    return file_checks(t.transactions, t.cards, t.snapshots)


# Reference SQL (DuckDB) for the checks above.
KEY_VIOLATIONS_SQL = """
SELECT 'bank_clients' AS table_name, CAST(NULL AS DATE) AS snapshot_date, client_id AS key_value,
       COUNT(*) AS n_rows, COUNT(DISTINCT c) AS n_distinct_rows
FROM bank_clients c GROUP BY client_id HAVING client_id IS NULL OR COUNT(*) >= 2
UNION ALL
SELECT 'accounts', NULL, account, COUNT(*), COUNT(DISTINCT a) FROM accounts a
GROUP BY account HAVING account IS NULL OR COUNT(*) >= 2
UNION ALL
SELECT 'cards', NULL, card_num, COUNT(*), COUNT(DISTINCT k) FROM cards k
GROUP BY card_num HAVING card_num IS NULL OR COUNT(*) >= 2
UNION ALL
SELECT 'terminal_snapshots', snapshot_date, terminal_id, COUNT(*), COUNT(DISTINCT s) FROM terminal_snapshots s
GROUP BY snapshot_date, terminal_id HAVING terminal_id IS NULL OR COUNT(*) >= 2
"""
ORPHAN_REFERENCES_SQL = """
SELECT 'accounts' AS table_name, client AS ref_value, COUNT(*) AS n_rows, CAST(NULL AS DATE) AS first_batch_date
FROM accounts a WHERE client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client)
GROUP BY client
UNION ALL
SELECT 'cards', account, COUNT(*), NULL FROM cards k
WHERE account IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account = k.account) GROUP BY account
UNION ALL
SELECT 'card_transactions', card_num, COUNT(*), MIN(batch_date) FROM card_transactions t
WHERE card_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards k WHERE k.card_num = t.card_num) GROUP BY card_num
"""
FILE_QUARANTINE_SQL = """
WITH first_file AS (SELECT transaction_id, MIN(batch_date) AS first_batch FROM card_transactions GROUP BY 1),
new_ids AS (SELECT first_batch AS batch_date, COUNT(*) AS n FROM first_file GROUP BY 1)
SELECT t.batch_date, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE t.card_num IS NULL) AS n_null_card,
  COUNT(*) FILTER (WHERE t.card_num IS NOT NULL AND t.card_num NOT IN (SELECT card_num FROM cards WHERE card_num IS NOT NULL)) AS n_unknown_card,
  COUNT(*) FILTER (WHERE t.terminal IS NULL) AS n_null_terminal,
  COUNT(*) FILTER (WHERE t.terminal IS NOT NULL AND t.terminal NOT IN (SELECT terminal_id FROM terminal_snapshots WHERE terminal_id IS NOT NULL)) AS n_unknown_terminal,
  COUNT(*) - COALESCE(ANY_VALUE(n.n), 0) AS n_repeated,
  COUNT(*) FILTER (WHERE t.card_num IS NOT NULL AND t.card_num NOT IN (SELECT card_num FROM cards WHERE card_num IS NOT NULL)) > 0 AS file_rejected
FROM card_transactions t LEFT JOIN new_ids n ON n.batch_date = t.batch_date
GROUP BY t.batch_date
"""
