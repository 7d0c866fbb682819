"""Warehouse loads: dimensions with their violations, transaction and blacklist facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import batch_ts
from cardsentry.operators.history import join_live_version, with_version_keys
from cardsentry.operators.integrity import over_long_rows
from cardsentry.operators.loading import (
    TX_COLUMNS,
    blacklist_first,
    blacklist_rows,
    file_status,
    first_deliveries,
)
from cardsentry.plans.terminals import strict_history
from cardsentry.schemas import BLACKLIST_FACT, TRANSACTIONS, text_columns
from cardsentry.session import new_run_dir
from cardsentry.sources.sinks import stored, write_partitions, write_replace
from cardsentry.sources.tables import BankTables

DIMENSIONS = (
    ("bank_clients", "client_id", None),
    ("accounts", "account", ("client", "bank_clients", "client_id")),
    ("cards", "card_num", ("account", "accounts", "account")),
)


def dimension_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, rule) for key, reference and length violations of the dimensions."""
    out = None
    for name, key, ref in DIMENSIONS:
        df = tables[name]
        counts = df.groupBy(key).count()
        pk = counts.where(F.col(key).isNull() | (F.col("count") >= 2)).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), F.lit("primary_key").alias("rule")
        )
        parts = [pk]
        if ref is not None:
            col, parent, parent_key = ref
            keys = tables[parent].select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
            fk = (
                df.where(F.col(col).isNotNull())
                .join(keys, F.col(col) == F.col("_pk"), "left_anti")
                .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), F.lit("foreign_key").alias("rule"))
            )
            parts.append(fk)
        long = df.where(over_long_rows(df, text_columns(df.schema))).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), F.lit("length").alias("rule")
        )
        parts.append(long)
        for p in parts:
            out = p if out is None else out.unionByName(p)
    return out.distinct()


def load_dimensions_to(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the three dimensions and their violations under ``root``; return the violations."""
    t = BankTables(spark, data_dir)
    tables = {name: getattr(t, name) for name, _, _ in DIMENSIONS}
    for name, df in tables.items():
        write_replace(df, f"{root}/dim_{name}")
    copies = {name: spark.read.schema(df.schema).parquet(f"{root}/dim_{name}") for name, df in tables.items()}
    write_replace(dimension_violations(copies), f"{root}/dim_violations")
    return spark.read.parquet(f"{root}/dim_violations")


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy clients, accounts and cards into the warehouse; report every violation."""
    return load_dimensions_to(spark, data_dir, new_run_dir(spark, "warehouse"))


def _tx_days(status: DataFrame) -> list:
    # One row per batch file, so this is bounded by the number of days.
    return sorted((r["batch_date"], r["reason"]) for r in status.collect())


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append files in date order, stopping at the first invalid file, as originally done."""
    t = BankTables(spark, data_dir)
    root = new_run_dir(spark, "facts")
    days = _tx_days(file_status(t.transactions, t.cards))
    accepted = []
    for day, reason in days:
        if reason is not None:
            spark.createDataFrame([(day, reason)], "batch_date date, reason string").write.mode("append").parquet(
                f"{root}/failed_file"
            )
            break
        accepted.append(day)
    rows = t.transactions.where(F.col("batch_date").isin(accepted)) if accepted else t.transactions.limit(0)
    write_partitions(rows, f"{root}/fact_transactions", ["batch_date"])
    return spark.read.schema(TRANSACTIONS).parquet(f"{root}/fact_transactions").select(*TX_COLUMNS)


def load_transactions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip invalid files (recorded with reason); store each transaction once, first delivery kept."""
    t = BankTables(spark, data_dir)
    root = new_run_dir(spark, "facts-strict")
    status = stored(file_status(t.transactions, t.cards), "file-status")
    write_replace(status.where(F.col("reason").isNotNull()).select("batch_date", "reason"), f"{root}/rejected_files")
    ok = status.where(F.col("reason").isNull()).select("batch_date")
    rows = first_deliveries(t.transactions.join(ok, "batch_date", "left_semi"))
    write_partitions(rows, f"{root}/fact_transactions", ["batch_date"])
    return spark.read.schema(TRANSACTIONS).parquet(f"{root}/fact_transactions").select(*TX_COLUMNS)


def facts_with_terminal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded transaction with the key of the terminal version that it used, and that version's start.

    The version is the live one at the transaction's time as far as its own file's
    day knew, so a transaction dated after its file takes the version of that
    day's list. Keys and rows of earlier days stay the same when later days are loaded.
    """
    root = new_run_dir(spark, "keyed-facts")
    write_partitions(with_version_keys(strict_history(spark, data_dir)).withColumn("batch_date", F.to_date("start_dttm")),
                     f"{root}/terminal_versions", ["batch_date"])
    versions = spark.read.parquet(f"{root}/terminal_versions")
    known = load_transactions_strict(spark, data_dir).select(
        "transaction_id", "batch_date", "terminal", F.least("transaction_date", batch_ts(F.col("batch_date"))).alias("_at"))
    keyed = join_live_version(known, versions, "terminal", "_at", values=("terminal_key",)).drop("_at")
    write_partitions(keyed, f"{root}/facts", ["batch_date"])
    return spark.read.schema(keyed.schema).parquet(f"{root}/facts").select(
        "transaction_id", "batch_date", "terminal", "terminal_key", "start_dttm")


def load_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blacklist row appended with renamed columns, partitioned by file day."""
    t = BankTables(spark, data_dir)
    root = new_run_dir(spark, "blacklist")
    write_partitions(blacklist_rows(t.blacklist), f"{root}/fact_blacklist", ["batch_date"])
    return spark.read.schema(BLACKLIST_FACT).parquet(f"{root}/fact_blacklist").select("date_bl", "passport_num", "batch_date")


def load_blacklist_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed passport: earliest listing date and earliest file."""
    t = BankTables(spark, data_dir)
    root = new_run_dir(spark, "blacklist-strict")
    write_replace(blacklist_first(blacklist_rows(t.blacklist)), f"{root}/fact_blacklist")
    return spark.read.schema(BLACKLIST_FACT).parquet(f"{root}/fact_blacklist")


def write_replace_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cards as a table, then replace it with the cards that have an account."""
    t = BankTables(spark, data_dir)
    path = f"{new_run_dir(spark, 'tables')}/cards_copy"
    write_replace(t.cards, path)
    write_replace(t.cards.where(F.col("account").isNotNull()), path)
    return spark.read.schema(t.cards.schema).parquet(path)


def write_append_query(spark: SparkSession, data_dir: str, rerun_day: str = "2021-03-10") -> DataFrame:
    """Append each day's transactions as its own partition, then rerun one day in place."""
    t = BankTables(spark, data_dir)
    path = f"{new_run_dir(spark, 'tables')}/transactions_by_day"
    # Each batch_date lands in its own partition folder.
    write_partitions(t.transactions, path, ["batch_date"])
    # A rerun of one day replaces that day's partition only.
    write_partitions(t.transactions.where(F.col("batch_date") == F.lit(rerun_day).cast("date")), path, ["batch_date"])
    return spark.read.schema(TRANSACTIONS).parquet(path).select(*TX_COLUMNS)


# Reference SQL (DuckDB) for the loads that have a closed form.
BLACKLIST_APPEND_SQL = "SELECT date AS date_bl, passport AS passport_num, batch_date FROM passport_blacklist"
BLACKLIST_FIRST_SQL = """
SELECT MIN(date) AS date_bl, passport AS passport_num, MIN(batch_date) AS batch_date
FROM passport_blacklist WHERE passport IS NOT NULL GROUP BY passport
"""
_BAD_FILES = """
bad AS (
  SELECT DISTINCT batch_date FROM card_transactions t
  WHERE (t.card_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards k WHERE k.card_num = t.card_num))
     OR length(transaction_id) > 128 OR length(amount) > 128 OR length(card_num) > 128
     OR length(oper_type) > 128 OR length(oper_result) > 128 OR length(terminal) > 128)
"""
TRANSACTIONS_UNTIL_FIRST_BAD_FILE_SQL = "WITH " + _BAD_FILES + """
SELECT * FROM card_transactions
WHERE batch_date < COALESCE((SELECT MIN(batch_date) FROM bad), DATE '9999-12-31')
"""
TRANSACTIONS_ONCE_FROM_GOOD_FILES_SQL = "WITH " + _BAD_FILES + """
SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, batch_date
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date) AS rn
      FROM card_transactions WHERE batch_date NOT IN (SELECT batch_date FROM bad))
WHERE rn = 1
"""
DIMENSION_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bank_clients' AS table_name, client_id AS key_value, 'primary_key' AS rule FROM bank_clients
  GROUP BY client_id HAVING client_id IS NULL OR COUNT(*) >= 2
  UNION ALL SELECT 'accounts', account, 'primary_key' FROM accounts GROUP BY account HAVING account IS NULL OR COUNT(*) >= 2
  UNION ALL SELECT 'cards', card_num, 'primary_key' FROM cards GROUP BY card_num HAVING card_num IS NULL OR COUNT(*) >= 2
  UNION ALL SELECT 'accounts', account, 'foreign_key' FROM accounts a
    WHERE client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client)
  UNION ALL SELECT 'cards', card_num, 'foreign_key' FROM cards k
    WHERE account IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account = k.account)
  UNION ALL SELECT 'bank_clients', client_id, 'length' FROM bank_clients
    WHERE length(client_id) > 128 OR length(last_name) > 128 OR length(first_name) > 128
       OR length(patronymic) > 128 OR length(passport_num) > 128 OR length(phone) > 128
  UNION ALL SELECT 'accounts', account, 'length' FROM accounts WHERE length(account) > 128 OR length(client) > 128
  UNION ALL SELECT 'cards', card_num, 'length' FROM cards WHERE length(card_num) > 128 OR length(account) > 128)
"""
