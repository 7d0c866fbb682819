"""Single-operator queries over the bank tables: projections, filters, joins, windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.functions import amount_value, batch_ts, full_name, seconds_between
from cardsentry.operators.rules import transactions_once
from cardsentry.operators.sequence import HOT_ROWS, BusyKey, busy_keys, looked_up, with_lags
from cardsentry.sources.tables import BankTables, read_table

AS_OF = dt.date(2021, 3, 28)
_ORDER = [("transaction_date", True), ("transaction_id", True)]


def _t(spark: SparkSession, data_dir: str) -> BankTables:
    return BankTables(spark, data_dir)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions reshaped into report columns with constant labels."""
    return _t(spark, data_dir).transactions.select(
        "transaction_id",
        F.col("transaction_date").alias("event_ts"),
        F.to_date("transaction_date").alias("event_dt"),
        "card_num",
        "terminal",
        F.lit("transaction").alias("event_type"),
        F.lit(str(AS_OF)).cast("date").alias("report_dt"),
    )


def filter_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that expired before the cutoff (null expiry never qualifies)."""
    return _t(spark, data_dir).accounts.where(F.col("valid_to") < F.lit(str(AS_OF)).cast("date"))


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected operations that are not deposits, or have no terminal; three-valued logic."""
    t = _t(spark, data_dir).transactions
    return t.where(
        (F.col("oper_result") == "REJECT")
        & ((F.col("oper_type") != "DEPOSIT") | F.col("terminal").isNull())
    )


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose passport expiry is known."""
    return _t(spark, data_dir).clients.where(F.col("passport_valid_to").isNotNull())


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts paired with their owners; only matched pairs."""
    t = _t(spark, data_dir)
    return t.accounts.join(t.clients, F.col("client") == F.col("client_id"), "inner").select(
        "account", "valid_to", "client_id", "passport_num", "passport_valid_to"
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its card's account; transactions without a card kept."""
    t = _t(spark, data_dir)
    cards = t.cards.select(F.col("card_num").alias("_c"), "account")
    return t.transactions.join(looked_up(cards), F.col("card_num") == F.col("_c"), "left").select(
        "transaction_id", "batch_date", "card_num", "account"
    )


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions at terminals that appear in no terminal list."""
    t = _t(spark, data_dir)
    known = t.snapshots.select(F.col("terminal_id").alias("terminal")).distinct()
    return t.transactions.where(F.col("terminal").isNotNull()).join(known, "terminal", "left_anti").select(
        *t.transactions.columns
    )


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with at least one transaction (each card row at most once)."""
    t = _t(spark, data_dir)
    # Distinct cards first: the aggregate combines map-side, so a hot card is one row.
    used = t.transactions.select("card_num").distinct()
    return t.cards.join(used, "card_num", "left_semi")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows without repeats, ignoring the file they came in."""
    return _t(spark, data_dir).transactions.drop("batch_date").distinct()


def count_distinct_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose transactions touched terminals of more than one city."""
    t = _t(spark, data_dir)
    # Distinct (card, terminal) first: a map-side combine that also collapses a hot card.
    used = t.transactions.where(F.col("card_num").isNotNull()).select("card_num", "terminal").distinct()
    cities = t.snapshots.where(F.col("terminal_city").isNotNull()).select(
        F.col("terminal_id").alias("terminal"), "terminal_city"
    ).distinct()
    return (
        used.join(cities, "terminal", "inner")
        .groupBy("card_num")
        .agg(F.count_distinct("terminal_city").alias("n_cities"))
        .where(F.col("n_cities") > 1)
    )


def _once(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _t(spark, data_dir).transactions
    return transactions_once(
        tx.select("transaction_id", "transaction_date", "card_num", "oper_result", "terminal", "batch_date")
    )


def _busy(spark: SparkSession, data_dir: str, most_rows: int) -> list[BusyKey]:
    rows = _t(spark, data_dir).transactions.where(F.col("card_num").isNotNull())
    return busy_keys(rows, "card_num", "transaction_date", most_rows)


def lag_previous(spark: SparkSession, data_dir: str, most_rows: int = HOT_ROWS) -> DataFrame:
    """Time, result and terminal of the previous transaction on the same card."""
    lagged = with_lags(
        _once(spark, data_dir), "card_num", _ORDER,
        {"prev_date": ("transaction_date", 1), "prev_result": ("oper_result", 1), "prev_terminal": ("terminal", 1)},
        _busy(spark, data_dir, most_rows),
    )
    return lagged.select("transaction_id", "card_num", "transaction_date", "prev_date", "prev_result", "prev_terminal")


def lag_offset(spark: SparkSession, data_dir: str, most_rows: int = HOT_ROWS) -> DataFrame:
    """Results two and three transactions back and the time three back, per card."""
    lagged = with_lags(
        _once(spark, data_dir), "card_num", _ORDER,
        {"result_2": ("oper_result", 2), "result_3": ("oper_result", 3), "date_3": ("transaction_date", 3)},
        _busy(spark, data_dir, most_rows),
    )
    return lagged.select("transaction_id", "card_num", "result_2", "result_3", "date_3")


def timestamp_diff(spark: SparkSession, data_dir: str, most_rows: int = HOT_ROWS) -> DataFrame:
    """Signed seconds since the previous transaction on the same card."""
    lagged = with_lags(_once(spark, data_dir), "card_num", _ORDER, {"_p": ("transaction_date", 1)},
                       _busy(spark, data_dir, most_rows))
    return lagged.select(
        "transaction_id", "card_num", seconds_between(F.col("transaction_date"), F.col("_p")).alias("gap_seconds")
    )


def interval_compare(spark: SparkSession, data_dir: str, most_rows: int = HOT_ROWS) -> DataFrame:
    """Whether the previous transaction is under an hour back and the third back under 30 minutes."""
    lagged = with_lags(
        _once(spark, data_dir), "card_num", _ORDER,
        {"_p1": ("transaction_date", 1), "_p3": ("transaction_date", 3)}, _busy(spark, data_dir, most_rows),
    )
    return lagged.select(
        "transaction_id",
        (seconds_between(F.col("transaction_date"), F.col("_p1")) < 3600).alias("within_hour"),
        (seconds_between(F.col("transaction_date"), F.col("_p3")) < 1800).alias("within_30_min"),
    )


def full_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client names in both orders the rules use."""
    return _t(spark, data_dir).clients.select(
        "client_id",
        full_name("last_name", "first_name", "patronymic").alias("fio_lfp"),
        full_name("first_name", "last_name", "patronymic").alias("fio_flp"),
    )


def batch_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch time and report date of each batch day, from the file date."""
    days = _t(spark, data_dir).transactions.select("batch_date").distinct()
    return days.select("batch_date", batch_ts(F.col("batch_date")).alias("batch_ts"), F.col("batch_date").alias("report_dt"))


def assign_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction date cut to a day and amount text read as DECIMAL(18,2)."""
    return _t(spark, data_dir).transactions.select(
        "transaction_id", "batch_date", F.to_date("transaction_date").alias("event_dt"),
        amount_value("amount").alias("amount_value"),
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that arrived in a later day's file than the day they happened."""
    t = _t(spark, data_dir).transactions
    return (
        t.where(F.col("batch_date") > F.to_date("transaction_date"))
        .groupBy("transaction_id", "batch_date")
        .agg(F.any_value("transaction_date").alias("transaction_date"))
        .select(
            "transaction_id", "transaction_date", "batch_date",
            F.datediff("batch_date", F.to_date("transaction_date")).cast("int").alias("days_late"),
        )
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, in one file or in several."""
    t = _t(spark, data_dir).transactions.select("transaction_id", "batch_date")
    # Nearly all ids are held by one row. These rows leave before anything is kept per id.
    holders = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    # Rows this narrow would be put together by their size until a task had many millions of them.
    parts = t.count() // HOT_ROWS + 1
    return (
        t.repartition(parts, "transaction_id").withColumn("_holders", holders).where(F.col("_holders") >= 2)
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("batch_date").alias("n_files"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
    )


def blacklist_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed passport: first listing, how often listed, and whether a client holds it."""
    t = _t(spark, data_dir)
    held = t.clients.where(F.col("passport_num").isNotNull()).select(
        F.col("passport_num").alias("_held")
    ).distinct()
    return (
        t.blacklist.where(F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(
            F.min("date").alias("first_date"),
            F.min("batch_date").alias("first_batch"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("batch_date").alias("n_files"),
        )
        .join(held, F.col("passport") == F.col("_held"), "left")
        .select(
            "passport", "first_date", "first_batch", "n_rows", "n_files",
            F.col("_held").isNotNull().alias("has_client"),
        )
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accounts row with its declared types."""
    return read_table(spark, data_dir, "accounts")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# queries above return.
PROJECT_SQL = """
SELECT transaction_id, transaction_date AS event_ts, CAST(transaction_date AS DATE) AS event_dt, card_num,
       terminal, 'transaction' AS event_type, DATE '2021-03-28' AS report_dt
FROM card_transactions
"""
FILTER_EXPIRED_SQL = "SELECT * FROM accounts WHERE valid_to < DATE '2021-03-28'"
FILTER_BOOLEAN_SQL = """
SELECT * FROM card_transactions
WHERE oper_result = 'REJECT' AND (oper_type <> 'DEPOSIT' OR terminal IS NULL)
"""
FILTER_NULL_SQL = "SELECT * FROM bank_clients WHERE passport_valid_to IS NOT NULL"
JOIN_INNER_SQL = """
SELECT a.account, a.valid_to, c.client_id, c.passport_num, c.passport_valid_to
FROM accounts a JOIN bank_clients c ON a.client = c.client_id
"""
JOIN_LEFT_SQL = """
SELECT t.transaction_id, t.batch_date, t.card_num, k.account
FROM card_transactions t LEFT JOIN cards k ON t.card_num = k.card_num
"""
JOIN_ANTI_SQL = """
SELECT * FROM card_transactions t
WHERE t.terminal IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM terminal_snapshots s WHERE s.terminal_id = t.terminal)
"""
JOIN_SEMI_SQL = """
SELECT * FROM cards k WHERE EXISTS (SELECT 1 FROM card_transactions t WHERE t.card_num = k.card_num)
"""
DISTINCT_ROWS_SQL = """
SELECT DISTINCT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
FROM card_transactions
"""
CARDS_IN_SEVERAL_CITIES_SQL = """
SELECT t.card_num, COUNT(DISTINCT s.terminal_city) AS n_cities
FROM card_transactions t JOIN terminal_snapshots s ON s.terminal_id = t.terminal
WHERE t.card_num IS NOT NULL AND s.terminal_city IS NOT NULL
GROUP BY t.card_num HAVING COUNT(DISTINCT s.terminal_city) > 1
"""
_ONCE = """
WITH tx AS (
  SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date) AS rn FROM card_transactions)
  WHERE rn = 1 AND card_num IS NOT NULL)
"""
PREVIOUS_TRANSACTION_SQL = _ONCE + """
SELECT transaction_id, card_num, transaction_date,
       lag(transaction_date) OVER w AS prev_date, lag(oper_result) OVER w AS prev_result,
       lag(terminal) OVER w AS prev_terminal
FROM tx WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
"""
EARLIER_RESULTS_SQL = _ONCE + """
SELECT transaction_id, card_num, lag(oper_result, 2) OVER w AS result_2, lag(oper_result, 3) OVER w AS result_3,
       lag(transaction_date, 3) OVER w AS date_3
FROM tx WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
"""
GAP_SECONDS_SQL = _ONCE + """
SELECT transaction_id, card_num,
       date_diff('second', lag(transaction_date) OVER w, transaction_date) AS gap_seconds
FROM tx WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
"""
GAP_LIMITS_SQL = _ONCE + """
SELECT transaction_id,
       date_diff('second', lag(transaction_date) OVER w, transaction_date) < 3600 AS within_hour,
       date_diff('second', lag(transaction_date, 3) OVER w, transaction_date) < 1800 AS within_30_min
FROM tx WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
"""
FULL_NAMES_SQL = """
SELECT client_id, concat_ws(' ', last_name, first_name, patronymic) AS fio_lfp,
       concat_ws(' ', first_name, last_name, patronymic) AS fio_flp
FROM bank_clients
"""
BATCH_CLOCK_SQL = """
SELECT DISTINCT batch_date, CAST(batch_date AS TIMESTAMP) AS batch_ts, batch_date AS report_dt FROM card_transactions
"""
AMOUNT_CASTS_SQL = """
SELECT transaction_id, batch_date, CAST(transaction_date AS DATE) AS event_dt,
       CASE WHEN regexp_matches(amount, '^-?[0-9]+([.,][0-9]{1,2})?$')
            THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS amount_value
FROM card_transactions
"""
LATE_DELIVERIES_SQL = """
SELECT DISTINCT transaction_id, transaction_date, batch_date,
       CAST(batch_date - CAST(transaction_date AS DATE) AS INTEGER) AS days_late
FROM card_transactions WHERE batch_date > CAST(transaction_date AS DATE)
"""
REPEATED_DELIVERIES_SQL = """
SELECT transaction_id, COUNT(*) AS n_rows, COUNT(DISTINCT batch_date) AS n_files,
       MIN(batch_date) AS first_batch, MAX(batch_date) AS last_batch
FROM card_transactions GROUP BY transaction_id HAVING COUNT(*) >= 2
"""
FIRST_LISTINGS_SQL = """
SELECT b.passport, MIN(b.date) AS first_date, MIN(b.batch_date) AS first_batch, COUNT(*) AS n_rows,
       COUNT(DISTINCT b.batch_date) AS n_files,
       EXISTS (SELECT 1 FROM bank_clients c WHERE c.passport_num = b.passport) AS has_client
FROM passport_blacklist b WHERE b.passport IS NOT NULL GROUP BY b.passport
"""
SCAN_ACCOUNTS_SQL = "SELECT * FROM accounts"
