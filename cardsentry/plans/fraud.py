"""Fraud rule queries over the source tables, one evaluation with cutoff 2021-03-28."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import rules as R
from cardsentry.operators.history import join_live_version
from cardsentry.operators.owners import card_owner as _card_owner
from cardsentry.operators.owners import owner_paths
from cardsentry.operators.sequence import busy_keys, looked_up
from cardsentry.plans.terminals import as_written_history, strict_history
from cardsentry.schemas import REPORT, STRICT_REPORT
from cardsentry.session import new_run_dir
from cardsentry.sources.sinks import write_append
from cardsentry.sources.tables import BankTables

AS_OF = dt.date(2021, 3, 28)


def _append_report(spark: SparkSession, rows: DataFrame, name: str, schema=REPORT) -> DataFrame:
    """Append rule rows to a report table partitioned by report_dt and read them back."""
    path = new_run_dir(spark, name)
    write_append(rows, path, ["report_dt"])
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


# ---------------------------------------------------------------- as written


def passport_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return R.fraud_passport(t.clients, t.accounts, t.cards, t.transactions, t.blacklist, as_of)


def account_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return R.fraud_account(t.clients, t.accounts, t.cards, t.transactions, as_of)


def city_rows(spark: SparkSession, data_dir: str, report_dt=AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return R.fraud_city(t.clients, t.accounts, t.cards, t.transactions, as_written_history(spark, data_dir), report_dt,
                        busy=R.busy_cards(t.transactions))


def rejects_rows(spark: SparkSession, data_dir: str, report_dt=AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    # Rows without a card form one group here, so it is counted like a card.
    busy = busy_keys(t.transactions, "card_num", "transaction_date")
    return R.fraud_rejects(t.clients, t.accounts, t.cards, t.transactions, report_dt, busy=busy)


def fraud_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of clients with an expired or listed passport, as originally written."""
    return _append_report(spark, passport_rows(spark, data_dir), "report-passport")


def fraud_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions on accounts expired at the cutoff, as originally written."""
    return _append_report(spark, account_rows(spark, data_dir), "report-account")


def fraud_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive uses of a card in different cities, as originally written."""
    return _append_report(spark, city_rows(spark, data_dir), "report-city")


def fraud_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """A transaction after three rejected ones on its card, as originally written."""
    return _append_report(spark, rejects_rows(spark, data_dir), "report-rejects")


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four as-written rules as one report (bag union), written partitioned by report_dt."""
    rows = (
        passport_rows(spark, data_dir)
        .unionByName(account_rows(spark, data_dir))
        .unionByName(city_rows(spark, data_dir))
        .unionByName(rejects_rows(spark, data_dir))
    )
    return _append_report(spark, rows, "report")


# -------------------------------------------------------------------- strict


# Transaction columns the strict rules read; the rest are pruned at the scan.
RULE_COLUMNS = ["transaction_id", "transaction_date", "card_num", "terminal", "oper_result", "batch_date"]


def _strict_inputs(spark: SparkSession, data_dir: str, columns=RULE_COLUMNS):
    t = BankTables(spark, data_dir)
    return t, R.transactions_once(t.transactions.select(*columns))


def fraud_passport_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions after the owner's passport expired or was first listed; one alert per owner."""
    t, tx = _strict_inputs(spark, data_dir)
    return R.fraud_passport_strict(t.clients, t.accounts, t.cards, tx, t.blacklist, AS_OF)


def fraud_account_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions after their card's account expired; one alert per owner."""
    t, tx = _strict_inputs(spark, data_dir)
    return R.fraud_account_strict(t.clients, t.accounts, t.cards, tx, AS_OF)


def fraud_city_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Another city within an hour of the previous located transaction on the card."""
    t, tx = _strict_inputs(spark, data_dir)
    return R.fraud_city_strict(t.clients, t.accounts, t.cards, tx, strict_history(spark, data_dir), AS_OF,
                               busy=R.busy_cards(t.transactions))


def fraud_rejects_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """A transaction after three rejections within less than 30 minutes on its card."""
    t, tx = _strict_inputs(spark, data_dir)
    return R.fraud_rejects_strict(t.clients, t.accounts, t.cards, tx, AS_OF, busy=R.busy_cards(t.transactions))


def strict_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strict rules over shared inputs.

    The deduplicated transactions and the owner lookup feed all four rules,
    so both are written once to the checkpoint folder (which also cuts their
    lineage) instead of being recomputed per rule.
    """
    t, tx = _strict_inputs(spark, data_dir)
    tx = tx.checkpoint()
    owners = owner_paths(t.cards, t.accounts, t.clients).checkpoint()
    history = strict_history(spark, data_dir)
    busy = R.busy_cards(t.transactions)
    c, a, p = t.clients, t.accounts, t.cards
    return (
        R.fraud_passport_strict(c, a, p, tx, t.blacklist, AS_OF, owners=owners)
        .unionByName(R.fraud_account_strict(c, a, p, tx, AS_OF, owners=owners))
        .unionByName(R.fraud_city_strict(c, a, p, tx, history, AS_OF, busy, owners))
        .unionByName(R.fraud_rejects_strict(c, a, p, tx, AS_OF, busy, owners))
    )


def fraud_report_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strict rules as one report, written partitioned by report_dt."""
    return _append_report(spark, strict_report_rows(spark, data_dir), "report-strict", STRICT_REPORT)


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expiry dates, listings and earlier transactions behind the alerts of the strict report."""
    t, tx = _strict_inputs(spark, data_dir)
    owners = owner_paths(t.cards, t.accounts, t.clients).checkpoint()
    return R.alert_reasons(tx.checkpoint(), t.blacklist, strict_history(spark, data_dir), owners, R.busy_cards(t.transactions))


def alert_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict alerts per transaction day and alert type: rows and distinct transactions."""
    return strict_report_rows(spark, data_dir).groupBy("event_dt", "event_type").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("transaction_id").alias("n_transactions")
    )


def client_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported passport: distinct transactions per alert type and the alert time span."""
    from cardsentry.schemas import LABEL_ACCOUNT, LABEL_CITY, LABEL_PASSPORT, LABEL_REJECTS

    rows = strict_report_rows(spark, data_dir).where(F.col("passport").isNotNull())
    per_type = {
        "n_invalid_passport": LABEL_PASSPORT,
        "n_invalid_account": LABEL_ACCOUNT,
        "n_suspicious_location": LABEL_CITY,
        "n_suspicious_sum": LABEL_REJECTS,
    }
    return rows.groupBy("passport").agg(
        *[
            F.count_distinct(F.when(F.col("event_type") == label, F.col("transaction_id"))).alias(name)
            for name, label in per_type.items()
        ],
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def card_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared card-to-owner lookup."""
    t = BankTables(spark, data_dir)
    return _card_owner(t.cards, t.accounts, t.clients)


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its owners and the city of its terminal's live version."""
    t, tx = _strict_inputs(spark, data_dir, RULE_COLUMNS + ["oper_type"])
    located = join_live_version(
        tx.select("transaction_id", "transaction_date", "card_num", "oper_type", "oper_result", "terminal"),
        strict_history(spark, data_dir), "terminal", "transaction_date",
    ).drop("start_dttm")
    owners = _card_owner(t.cards, t.accounts, t.clients).select(
        F.col("card_num").alias("_o_card"), "client_id", "passport_num", "fio"
    )
    return (
        located.join(looked_up(owners), F.col("card_num") == F.col("_o_card"), "left")
        .select(
            "transaction_id", "transaction_date", "card_num", "oper_type", "oper_result", "terminal",
            "terminal_city", "client_id", "passport_num", "fio",
        )
        .distinct()
    )


def join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row with every as-written history row of its terminal, ignoring validity."""
    from cardsentry.operators.history import expand_copies

    t = BankTables(spark, data_dir)
    h = expand_copies(
        as_written_history(spark, data_dir)
        .where(F.col("terminal_id").isNotNull())
        .select(F.col("terminal_id").alias("_t"), "terminal_city", "start_dttm", "deleted_flg", "copies")
    )
    return t.transactions.join(h, F.col("terminal") == F.col("_t"), "left").select(
        "transaction_id", "transaction_date", "card_num", "terminal_city", "start_dttm", "deleted_flg"
    )


def join_history_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction (once) with the city and start of its terminal's live version."""
    t = BankTables(spark, data_dir)
    once = R.first_delivery(t.transactions.select("transaction_id", "transaction_date", "card_num", "terminal", "batch_date"))
    return join_live_version(once, strict_history(spark, data_dir), "terminal", "transaction_date").select(
        "transaction_id", "transaction_date", "card_num", "terminal_city", "start_dttm"
    )


def join_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with a passport expired at the cutoff or on the blacklist (first step of the passport rule)."""
    t = BankTables(spark, data_dir)
    return R.listed_or_expired(t.clients, t.blacklist, AS_OF)


# Reference SQL (DuckDB) for the rules. Those on cities also read the terminal history after
# all days, as written or strict, from a table terminal_history.
_CUTOFF = "DATE '2021-03-28'"
PASSPORT_RULE_AS_WRITTEN_SQL = f"""
WITH flagged AS (
  SELECT * FROM bank_clients
  WHERE (passport_valid_to < {_CUTOFF}
         OR passport_num IN (SELECT passport FROM passport_blacklist WHERE passport IS NOT NULL))
    AND passport_valid_to IS NOT NULL)
SELECT CAST(transaction_date AS DATE) AS event_dt, passport_num AS passport, fio, phone,
       'invalid passport' AS event_type, {_CUTOFF} AS report_dt
FROM (SELECT DISTINCT f.passport_num, concat_ws(' ', f.last_name, f.first_name, f.patronymic) AS fio, f.phone,
             t.transaction_date
      FROM flagged f JOIN accounts a ON a.client = f.client_id JOIN cards k ON k.account = a.account
      JOIN card_transactions t ON t.card_num = k.card_num)
"""
ACCOUNT_RULE_AS_WRITTEN_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS event_dt, passport_num AS passport, fio, phone,
       'invalid account' AS event_type, {_CUTOFF} AS report_dt
FROM (SELECT DISTINCT c.passport_num, concat_ws(' ', c.last_name, c.first_name, c.patronymic) AS fio, c.phone,
             t.transaction_date
      FROM accounts a LEFT JOIN bank_clients c ON a.client = c.client_id
      JOIN cards k ON k.account = a.account JOIN card_transactions t ON t.card_num = k.card_num
      WHERE a.valid_to < {_CUTOFF})
"""
REJECTS_RULE_AS_WRITTEN_SQL = f"""
WITH l AS (
  SELECT *, lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
         lag(transaction_date, 3) OVER w AS t3
  FROM card_transactions WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id))
SELECT CAST(l.transaction_date AS DATE) AS event_dt, c.passport_num AS passport,
       concat_ws(' ', c.first_name, c.last_name, c.patronymic) AS fio, c.phone,
       'suspicious sum' AS event_type, {_CUTOFF} AS report_dt
FROM l LEFT JOIN cards k ON k.card_num = l.card_num LEFT JOIN accounts a ON a.account = k.account
LEFT JOIN bank_clients c ON c.client_id = a.client
WHERE r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT' AND date_diff('second', t3, l.transaction_date) <> 1800
"""
CITY_RULE_AS_WRITTEN_SQL = f"""
WITH triples AS (
  SELECT DISTINCT t.card_num, t.transaction_date, h.terminal_city
  FROM card_transactions t LEFT JOIN terminal_history h ON h.terminal_id = t.terminal WHERE t.card_num IS NOT NULL),
l AS (SELECT *, lag(terminal_city) OVER (PARTITION BY card_num ORDER BY transaction_date, terminal_city NULLS LAST) AS previous
      FROM triples)
SELECT CAST(l.transaction_date AS DATE) AS event_dt, c.passport_num AS passport,
       concat_ws(' ', c.first_name, c.last_name, c.patronymic) AS fio, c.phone,
       'suspicious location' AS event_type, {_CUTOFF} AS report_dt
FROM l LEFT JOIN cards k ON k.card_num = l.card_num LEFT JOIN accounts a ON a.account = k.account
LEFT JOIN bank_clients c ON c.client_id = a.client
WHERE terminal_city <> previous
"""
REPORT_AS_WRITTEN_SQL = " UNION ALL ".join(f"SELECT * FROM ({sql})" for sql in (
    PASSPORT_RULE_AS_WRITTEN_SQL, ACCOUNT_RULE_AS_WRITTEN_SQL, CITY_RULE_AS_WRITTEN_SQL, REJECTS_RULE_AS_WRITTEN_SQL))
_STRICT_OWNERS = """
tx AS (SELECT transaction_id, transaction_date, card_num, oper_result, terminal
       FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date) AS rn FROM card_transactions)
       WHERE rn = 1 AND card_num IS NOT NULL),
owners AS (
  SELECT DISTINCT k.card_num, a.valid_to, c.client_id, c.passport_num, c.passport_valid_to, c.phone,
         concat_ws(' ', c.last_name, c.first_name, c.patronymic) AS fio
  FROM (SELECT DISTINCT card_num, account FROM cards WHERE card_num IS NOT NULL) k
  LEFT JOIN (SELECT DISTINCT account, valid_to, client FROM accounts) a ON a.account = k.account
  LEFT JOIN (SELECT DISTINCT * FROM bank_clients) c ON c.client_id = a.client)
"""
_STRICT_OUT = f"""
SELECT DISTINCT h.transaction_id, h.transaction_date AS event_ts, CAST(h.transaction_date AS DATE) AS event_dt,
       h.passport_num AS passport, COALESCE(h.fio, '') AS fio, h.phone, '{{label}}' AS event_type,
       {_CUTOFF} AS report_dt
FROM hits h
"""
PASSPORT_RULE_STRICT_SQL = "WITH " + _STRICT_OWNERS + """,
listed AS (SELECT passport, MIN(date) AS first_listed FROM passport_blacklist
           WHERE date IS NOT NULL AND passport IS NOT NULL GROUP BY passport),
hits AS (
  SELECT t.transaction_id, t.transaction_date, o.passport_num, o.fio, o.phone
  FROM tx t JOIN owners o ON o.card_num = t.card_num LEFT JOIN listed l ON l.passport = o.passport_num
  WHERE o.client_id IS NOT NULL
    AND (CAST(t.transaction_date AS DATE) > o.passport_valid_to OR CAST(t.transaction_date AS DATE) >= l.first_listed))
""" + _STRICT_OUT.replace("{label}", "invalid passport")
ACCOUNT_RULE_STRICT_SQL = "WITH " + _STRICT_OWNERS + """,
hits AS (
  SELECT t.transaction_id, t.transaction_date, o.passport_num, o.fio, o.phone
  FROM tx t JOIN owners o ON o.card_num = t.card_num
  WHERE o.valid_to < CAST(t.transaction_date AS DATE))
""" + _STRICT_OUT.replace("{label}", "invalid account")
REJECTS_RULE_STRICT_SQL = "WITH " + _STRICT_OWNERS + """,
l AS (
  SELECT *, lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
         lag(transaction_date, 3) OVER w AS t3
  FROM tx WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)),
hits AS (
  SELECT l.transaction_id, l.transaction_date, o.passport_num, o.fio, o.phone
  FROM l LEFT JOIN owners o ON o.card_num = l.card_num
  WHERE r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT' AND date_diff('second', t3, l.transaction_date) < 1800)
""" + _STRICT_OUT.replace("{label}", "suspicious sum")
CITY_RULE_STRICT_SQL = "WITH " + _STRICT_OWNERS + """,
l AS (
  SELECT tx.*, h.terminal_city, lag(h.terminal_city) OVER w AS previous, lag(transaction_date) OVER w AS before
  FROM tx JOIN terminal_history h ON h.terminal_id = tx.terminal AND h.deleted_flg = 0
    AND transaction_date BETWEEN h.start_dttm AND h.end_dttm
  WHERE h.terminal_city IS NOT NULL
  WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)),
hits AS (
  SELECT l.transaction_id, l.transaction_date, o.passport_num, o.fio, o.phone
  FROM l LEFT JOIN owners o ON o.card_num = l.card_num
  WHERE terminal_city <> previous AND date_diff('second', before, l.transaction_date) < 3600)
""" + _STRICT_OUT.replace("{label}", "suspicious location")
REPORT_STRICT_SQL = " UNION ALL ".join(f"SELECT * FROM ({sql})" for sql in (
    PASSPORT_RULE_STRICT_SQL, ACCOUNT_RULE_STRICT_SQL, CITY_RULE_STRICT_SQL, REJECTS_RULE_STRICT_SQL))
ALERT_EVIDENCE_SQL = "WITH " + _STRICT_OWNERS.replace("k.card_num, a.valid_to", "k.card_num, k.account, a.valid_to") + """,
listed AS (SELECT passport, MIN(date) AS first_listed FROM passport_blacklist
           WHERE date IS NOT NULL AND passport IS NOT NULL GROUP BY passport),
moves AS (
  SELECT tx.*, h.terminal_city, lag(h.terminal_city) OVER w AS previous, lag(transaction_id) OVER w AS item,
         lag(transaction_date) OVER w AS since
  FROM tx JOIN terminal_history h ON h.terminal_id = tx.terminal AND h.deleted_flg = 0
    AND transaction_date BETWEEN h.start_dttm AND h.end_dttm
  WHERE h.terminal_city IS NOT NULL
  WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY transaction_date, transaction_id) AS n FROM tx),
refused AS (
  SELECT t.card_num, t.transaction_id, r.transaction_id AS item, r.transaction_date AS since,
         count(*) OVER (PARTITION BY t.transaction_id) AS rejected,
         min(r.transaction_date) OVER (PARTITION BY t.transaction_id) AS first, t.transaction_date
  FROM numbered t JOIN numbered r ON r.card_num = t.card_num AND r.n BETWEEN t.n - 3 AND t.n - 1
  WHERE r.oper_result = 'REJECT')
SELECT DISTINCT transaction_id, 'invalid passport' AS event_type, passport_num, 'expired' AS reason, NULL AS item,
       CAST(passport_valid_to AS TIMESTAMP) AS since
FROM tx JOIN owners USING (card_num) WHERE client_id IS NOT NULL AND passport_valid_to < CAST(transaction_date AS DATE)
UNION SELECT transaction_id, 'invalid passport', passport_num, 'listed', NULL, CAST(first_listed AS TIMESTAMP)
FROM tx JOIN owners USING (card_num) JOIN listed ON passport = passport_num WHERE first_listed <= CAST(transaction_date AS DATE)
UNION SELECT transaction_id, 'invalid account', passport_num, 'expired', account, CAST(valid_to AS TIMESTAMP)
FROM tx JOIN owners USING (card_num) WHERE valid_to < CAST(transaction_date AS DATE)
UNION SELECT transaction_id, 'suspicious location', passport_num, 'other city', item, since
FROM moves LEFT JOIN owners USING (card_num)
WHERE terminal_city <> previous AND date_diff('second', since, transaction_date) < 3600
UNION SELECT transaction_id, 'suspicious sum', passport_num, 'rejected', item, since
FROM refused LEFT JOIN owners USING (card_num) WHERE rejected = 3 AND date_diff('second', first, transaction_date) < 1800
"""
ALERTS_BY_DAY_SQL = f"""
SELECT event_dt, event_type, count(*) AS n_alerts, count(DISTINCT transaction_id) AS n_transactions
FROM ({REPORT_STRICT_SQL}) GROUP BY ALL
"""
ALERTS_BY_PASSPORT_SQL = f"""
SELECT passport, count(DISTINCT transaction_id) FILTER (event_type = 'invalid passport'),
       count(DISTINCT transaction_id) FILTER (event_type = 'invalid account'),
       count(DISTINCT transaction_id) FILTER (event_type = 'suspicious location'),
       count(DISTINCT transaction_id) FILTER (event_type = 'suspicious sum'), min(event_ts), max(event_ts)
FROM ({REPORT_STRICT_SQL}) WHERE passport IS NOT NULL GROUP BY passport
"""
CARD_OWNERS_SQL = """
SELECT DISTINCT k.card_num, k.account, c.client_id, c.passport_num,
       concat_ws(' ', c.last_name, c.first_name, c.patronymic) AS fio, c.phone
FROM cards k LEFT JOIN accounts a ON a.account = k.account LEFT JOIN bank_clients c ON c.client_id = a.client
WHERE k.card_num IS NOT NULL
"""
LISTED_OR_EXPIRED_SQL = """
SELECT * FROM bank_clients
WHERE passport_valid_to < DATE '2021-03-28'
   OR passport_num IN (SELECT passport FROM passport_blacklist WHERE passport IS NOT NULL)
"""
