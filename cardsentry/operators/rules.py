"""The four fraud rules, as originally written and in strict form.

As-written rules reproduce the original report: expiry is compared with one
cutoff date, the city rule has no working time limit, the rejection rule
flags any gap but exactly 30 minutes, and rows are kept with their original
repetitions. Strict rules compare with each transaction's own date, use the
terminal version live at the transaction's time, apply the time limits, and
emit one alert per transaction, rule and owner.

All rules are lazy plans over DataFrames. Dimension joins are plain
equi-joins, so adaptive execution broadcasts a side only when its measured
size is under the broadcast threshold and otherwise shuffles, splitting
skewed partitions. Per-card ordering uses ``with_lags``; ``busy`` names the
cards with very many rows (see ``busy_cards``), which it splits across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import batch_ts, full_name, seconds_between
from cardsentry.operators.history import join_live_version
from cardsentry.operators.owners import owner_paths
from cardsentry.operators.sequence import BusyKey, busy_keys, looked_up, with_lags
from cardsentry.schemas import (
    LABEL_ACCOUNT,
    LABEL_CITY,
    LABEL_PASSPORT,
    LABEL_REJECTS,
    REJECT,
    REPORT_COLUMNS,
    STRICT_REPORT_COLUMNS,
)

HOUR = 3600
HALF_HOUR = 1800


def _date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(str(d)).cast("date")


def first_delivery(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id: the values of its earliest delivery (smallest batch_date).

    Rows sharing a transaction_id and batch_date are copies, so the pick is
    deterministic. Ranked per transaction_id after one shuffle by id, so the
    sort runs in parallel; ids are nearly unique, so no partition is hot. The
    rows are dealt out explicitly, because Spark would otherwise also sort each
    part of the source to drop repeats there, which needs memory for all of it.
    """
    w = Window.partitionBy("transaction_id").orderBy("batch_date")
    return transactions.repartition("transaction_id").withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def busy_cards(transactions: DataFrame) -> list[BusyKey]:
    """Cards with so many stored transactions that the ordered rules must split them."""
    return busy_keys(transactions.where(F.col("card_num").isNotNull()), "card_num", "transaction_date")


def transactions_once(transactions: DataFrame) -> DataFrame:
    """First deliveries of transactions, those without a card dropped."""
    return first_delivery(transactions).where(F.col("card_num").isNotNull())


def _as_written_report(rows: DataFrame, label: str, report_dt) -> DataFrame:
    return rows.select(
        F.to_date("transaction_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.lit(label).alias("event_type"),
        _date(report_dt).alias("report_dt"),
    ).select(*REPORT_COLUMNS)


def _strict_report(rows: DataFrame, label: str | Column, report_dt) -> DataFrame:
    return (
        rows.select(
            "transaction_id",
            F.col("transaction_date").alias("event_ts"),
            F.to_date("transaction_date").alias("event_dt"),
            F.col("passport_num").alias("passport"),
            "fio",
            "phone",
            F.lit(label).alias("event_type"),
            _date(report_dt).alias("report_dt"),
        )
        .distinct()
        .select(*STRICT_REPORT_COLUMNS)
    )


# ---------------------------------------------------------------- as written


def listed_or_expired(clients: DataFrame, blacklist: DataFrame, as_of) -> DataFrame:
    """Clients whose passport expired before ``as_of`` or appears on the blacklist.

    The blacklist side is reduced to distinct passports first, so a passport
    listed many times does not multiply its client's rows (an existence test).
    """
    listed = blacklist.where(F.col("passport").isNotNull()).select(F.col("passport").alias("_listed")).distinct()
    return (
        clients.join(listed, F.col("passport_num") == F.col("_listed"), "left")
        .where((F.col("passport_valid_to") < _date(as_of)) | F.col("_listed").isNotNull())
        .drop("_listed")
    )


def fraud_passport(clients, accounts, cards, transactions, blacklist, as_of, report_dt=None) -> DataFrame:
    """Transactions of clients with a passport expired at ``as_of`` or listed, as written."""
    flagged = listed_or_expired(clients, blacklist, as_of).where(F.col("passport_valid_to").isNotNull())
    owners = (
        flagged.select(
            "client_id", "passport_num", "phone",
            full_name("last_name", "first_name", "patronymic").alias("fio"),
        )
        .join(accounts.select("account", F.col("client").alias("client_id")), "client_id", "inner")
        .join(cards.select("card_num", "account"), "account", "inner")
        .select("card_num", "passport_num", "fio", "phone")
        .distinct()
    )
    hits = transactions.select("card_num", "transaction_date").join(looked_up(owners), "card_num", "inner")
    rows = hits.select("passport_num", "fio", "phone", "transaction_date").distinct()
    return _as_written_report(rows, LABEL_PASSPORT, report_dt or as_of)


def fraud_account(clients, accounts, cards, transactions, as_of, report_dt=None) -> DataFrame:
    """Transactions on accounts expired at ``as_of``, as written."""
    expired = accounts.where(F.col("valid_to") < _date(as_of))
    owners = (
        expired.join(
            clients.select(
                "client_id", "passport_num", "phone",
                full_name("last_name", "first_name", "patronymic").alias("fio"),
            ),
            F.col("client") == F.col("client_id"),
            "left",
        )
        .select("account", F.coalesce(F.col("fio"), F.lit("")).alias("fio"), "passport_num", "phone")
        .join(cards.select("card_num", "account"), "account", "inner")
        .select("card_num", "passport_num", "fio", "phone")
        .distinct()
    )
    hits = transactions.select("card_num", "transaction_date").join(looked_up(owners), "card_num", "inner")
    rows = hits.select("passport_num", "fio", "phone", "transaction_date").distinct()
    return _as_written_report(rows, LABEL_ACCOUNT, report_dt or as_of)


def _owners_as_written(cards, accounts, clients) -> DataFrame:
    return owner_paths(cards, accounts, clients, distinct=False).select(
        F.col("card_num").alias("_o_card"), "passport_num", F.col("fio_flp").alias("fio"), "phone"
    )


def _attach_owners_as_written(flagged: DataFrame, cards, accounts, clients, paths=None) -> DataFrame:
    """One row per flagged row and owner path; no path gives null owner values.

    ``paths`` is a stored ``owner_paths(..., distinct=False)`` lookup, if any.
    """
    if paths is not None:
        owners = paths.select(F.col("card_num").alias("_o_card"), "passport_num", F.col("fio_flp").alias("fio"), "phone")
    else:
        owners = _owners_as_written(cards, accounts, clients)
    j = flagged.join(looked_up(owners), F.col("card_num") == F.col("_o_card"), "left")
    return j.withColumn("fio", F.coalesce(F.col("fio"), F.lit("")))


def fraud_city(clients, accounts, cards, transactions, history, report_dt, busy=(), paths=None) -> DataFrame:
    """Consecutive uses of a card in different cities, as written (no working time limit).

    Each transaction is paired with every history row of its terminal,
    whatever the validity; the distinct (card, time, city) triples are ordered
    by time, then city with nulls last.
    """
    cities = history.where(F.col("terminal_id").isNotNull()).select(
        F.col("terminal_id").alias("_t"), "terminal_city"
    ).distinct()
    triples = (
        transactions.where(F.col("card_num").isNotNull())
        .select("card_num", "transaction_date", "terminal")
        .distinct()
        .join(looked_up(cities), F.col("terminal") == F.col("_t"), "left")
        .select("card_num", "transaction_date", "terminal_city")
        .distinct()
    )
    lagged = with_lags(
        triples, "card_num", [("transaction_date", True), ("terminal_city", True)],
        {"_prev_city": ("terminal_city", 1)}, busy,
    )
    flagged = lagged.where(
        F.col("terminal_city").isNotNull()
        & F.col("_prev_city").isNotNull()
        & (F.col("terminal_city") != F.col("_prev_city"))
    ).select("card_num", "transaction_date")
    rows = _attach_owners_as_written(flagged, cards, accounts, clients, paths)
    return _as_written_report(rows, LABEL_CITY, report_dt)


def reject_lags(df: DataFrame, busy=()) -> DataFrame:
    """Results, times and ids one, two and three rows back, per card."""
    return with_lags(
        df, "card_num", [("transaction_date", True), ("transaction_id", True)],
        {f"_{name}{i}": (column, i) for i in (1, 2, 3)
         for name, column in (("r", "oper_result"), ("t", "transaction_date"), ("id", "transaction_id"))},
        busy,
    )


def _three_rejects() -> F.Column:
    return (F.col("_r1") == REJECT) & (F.col("_r2") == REJECT) & (F.col("_r3") == REJECT)


def fraud_rejects(clients, accounts, cards, transactions, report_dt, busy=(), paths=None) -> DataFrame:
    """A row following three rejected rows on its card, span not exactly 30 minutes, as written.

    Every row counts, repeats included, and rows with a null card form one group.
    """
    lagged = reject_lags(
        transactions.select("transaction_id", "transaction_date", "card_num", "oper_result"), busy
    )
    gap = seconds_between(F.col("transaction_date"), F.col("_t3"))
    flagged = lagged.where(_three_rejects() & (gap != HALF_HOUR)).select("card_num", "transaction_date")
    rows = _attach_owners_as_written(flagged, cards, accounts, clients, paths)
    return _as_written_report(rows, LABEL_REJECTS, report_dt)


# -------------------------------------------------------------------- strict


def _owners_strict(cards, accounts, clients) -> DataFrame:
    return owner_paths(cards, accounts, clients).withColumnRenamed("card_num", "_o_card")


def _owners(owners, cards, accounts, clients) -> DataFrame:
    """A stored owner lookup (``owner_paths`` output) if given, else computed from the dimensions."""
    if owners is not None:
        return owners.withColumnRenamed("card_num", "_o_card")
    return _owners_strict(cards, accounts, clients)


def _attach_owners_strict(flagged: DataFrame, cards, accounts, clients, owners=None) -> DataFrame:
    owners = _owners(owners, cards, accounts, clients).select("_o_card", "passport_num", "fio", "phone")
    j = flagged.join(looked_up(owners), F.col("card_num") == F.col("_o_card"), "left")
    return j.withColumn("fio", F.coalesce(F.col("fio"), F.lit("")))


def first_listing(blacklist: DataFrame) -> DataFrame:
    """Earliest listing date per passport (rows with null date or passport ignored)."""
    return (
        blacklist.where(F.col("date").isNotNull() & F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(F.min("date").alias("first_listed"))
    )


def fraud_passport_strict(clients, accounts, cards, tx_once, blacklist, report_dt, owners=None) -> DataFrame:
    """Transactions made after the owner's passport expired, or on or after its first listing."""
    owners = (
        _owners(owners, cards, accounts, clients)
        .where(F.col("client_id").isNotNull())
        .join(first_listing(blacklist), F.col("passport_num") == F.col("passport"), "left")
        .where(F.col("passport_valid_to").isNotNull() | F.col("first_listed").isNotNull())
        .select("_o_card", "passport_num", "fio", "phone", "passport_valid_to", "first_listed")
    )
    d = F.to_date("transaction_date")
    hits = tx_once.join(looked_up(owners), F.col("card_num") == F.col("_o_card"), "inner").where(
        (d > F.col("passport_valid_to")) | (d >= F.col("first_listed"))
    )
    return _strict_report(hits, LABEL_PASSPORT, report_dt)


def fraud_account_strict(clients, accounts, cards, tx_once, report_dt, owners=None) -> DataFrame:
    """Transactions made after their card's account had expired."""
    owners = (
        _owners(owners, cards, accounts, clients)
        .where(F.col("valid_to").isNotNull())
        .select("_o_card", "valid_to", "passport_num", "fio", "phone")
    )
    hits = tx_once.join(looked_up(owners), F.col("card_num") == F.col("_o_card"), "inner").where(
        F.col("valid_to") < F.to_date("transaction_date")
    )
    return _strict_report(hits, LABEL_ACCOUNT, report_dt)


def _before(number: str, time: str) -> Column:
    """An earlier transaction that a rule looked at."""
    return F.struct(F.col(number).alias("item"), F.col(time).alias("since"))


def alert_reasons(tx_once: DataFrame, blacklist: DataFrame, history: DataFrame, owners: DataFrame, busy=()) -> DataFrame:
    """The facts behind each strict alert: an expiry date, a listing, or the earlier transactions that set off the rule.

    Distinct rows of transaction_id, event_type, passport, ``reason``, ``item`` (the account or
    the earlier transaction) and ``since``. ``owners`` are the distinct ``owner_paths``.
    """
    day, no_item = F.to_date("transaction_date"), F.lit(None).cast("string")

    def reasons(rows: DataFrame, label: str, *found: tuple[Column, str, Column, Column]) -> DataFrame:
        each = [F.when(holds, F.struct(F.lit(reason).alias("reason"), item.alias("item"), since.cast("timestamp_ntz").alias("since")))
                for holds, reason, item, since in found]
        return rows.select("transaction_id", F.lit(label).alias("event_type"), F.col("passport_num").alias("passport"),
                           F.explode(F.array_compact(F.array(*each))).alias("_r")).select(
            "transaction_id", "event_type", "passport", "_r.*").distinct()

    of_card = tx_once.select("transaction_id", "transaction_date", "card_num").join(looked_up(owners), "card_num")
    listed = of_card.where(F.col("client_id").isNotNull()).join(
        looked_up(first_listing(blacklist)), F.col("passport_num") == F.col("passport"), "left").drop("passport")
    passports = owners.select("card_num", "passport_num").distinct()
    moved = city_changes(tx_once, history, busy).where(F.col("gap_seconds") < HOUR).join(looked_up(passports), "card_num", "left")
    refused = rejects_before(tx_once, busy).where(F.col("gap_seconds") < HALF_HOUR).join(looked_up(passports), "card_num", "left")
    always = F.lit(True)
    return (
        reasons(listed, LABEL_PASSPORT, (day > F.col("passport_valid_to"), "expired", no_item, F.col("passport_valid_to")),
                (day >= F.col("first_listed"), "listed", no_item, F.col("first_listed")))
        .unionByName(reasons(of_card, LABEL_ACCOUNT, (F.col("valid_to") < day, "expired", F.col("account"), F.col("valid_to"))))
        .unionByName(reasons(moved, LABEL_CITY, (always, "other city", F.col("previous.item"), F.col("previous.since"))))
        .unionByName(reasons(refused, LABEL_REJECTS, *[
            (always, "rejected", F.col("rejected")[i]["item"], F.col("rejected")[i]["since"]) for i in range(3)]))
    )


def transactions_with_city(tx_once: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with the city of its terminal's version live at its time (or null)."""
    return join_live_version(tx_once, history, "terminal", "transaction_date")


def city_changes(tx_once: DataFrame, history: DataFrame, busy=()) -> DataFrame:
    """Transactions in another city than the card's previous located one, with that one and the seconds between them."""
    located = transactions_with_city(
        tx_once.select("transaction_id", "transaction_date", "card_num", "terminal"), history
    ).where(F.col("terminal_city").isNotNull())
    lagged = with_lags(
        located, "card_num", [("transaction_date", True), ("transaction_id", True)],
        {"_prev_city": ("terminal_city", 1), "_prev_ts": ("transaction_date", 1), "_prev_id": ("transaction_id", 1)}, busy,
    )
    return lagged.where(F.col("terminal_city") != F.col("_prev_city")).select(
        "transaction_id", "transaction_date", "card_num", _before("_prev_id", "_prev_ts").alias("previous"),
        seconds_between(F.col("transaction_date"), F.col("_prev_ts")).alias("gap_seconds"))


def rejects_before(tx_once: DataFrame, busy=()) -> DataFrame:
    """Transactions that follow three rejections on their card, with these and the seconds since the first."""
    lagged = reject_lags(tx_once.select("transaction_id", "transaction_date", "card_num", "oper_result"), busy)
    return lagged.where(_three_rejects()).select(
        "transaction_id", "transaction_date", "card_num",
        F.array(*[_before(f"_id{i}", f"_t{i}") for i in (1, 2, 3)]).alias("rejected"),
        seconds_between(F.col("transaction_date"), F.col("_t3")).alias("gap_seconds"))


def fraud_city_strict(clients, accounts, cards, tx_once, history, report_dt, busy=(), owners=None,
                      limit_seconds: int = HOUR) -> DataFrame:
    """A card used in another city less than ``limit_seconds`` after its previous located transaction."""
    flagged = city_changes(tx_once, history, busy).where(F.col("gap_seconds") < limit_seconds)
    rows = _attach_owners_strict(flagged, cards, accounts, clients, owners)
    return _strict_report(rows, LABEL_CITY, report_dt)


def fraud_rejects_strict(clients, accounts, cards, tx_once, report_dt, busy=(), owners=None,
                         limit_seconds: int = HALF_HOUR) -> DataFrame:
    """A transaction following three rejections on its card within less than ``limit_seconds``."""
    flagged = rejects_before(tx_once, busy).where(F.col("gap_seconds") < limit_seconds)
    rows = _attach_owners_strict(flagged, cards, accounts, clients, owners)
    return _strict_report(rows, LABEL_REJECTS, report_dt)


# ------------------------------------------------------- strict, day by day


def _known_listings(blacklist: DataFrame) -> DataFrame:
    """Per passport, each file's earliest listing date: at most one entry per file."""
    per_file = (
        blacklist.where(F.col("date").isNotNull() & F.col("passport").isNotNull())
        .groupBy("passport", F.col("batch_date").alias("file"))
        .agg(F.min("date").alias("listed"))
    )
    return per_file.groupBy("passport").agg(F.collect_list(F.struct("file", "listed")).alias("listings"))


#: Hours of a card that are moved together.
_HOURS = 6


def _around(facts: DataFrame, first) -> DataFrame:
    """Facts near those loaded from ``first`` on, on the same card, as far as they were loaded at the time.

    Time is cut into hours. Each fact is judged in a group of its card, its
    load day (``seen_on``) and its hour (``target``), which also holds the hour
    before. That covers the longest time limit of the rules, and a card with very
    many rows is spread over all of its hours. Rows move by card and six hours, and
    only then take their places in these groups.
    """
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("transaction_date"))
    part = lambda h: F.floor(h / _HOURS)
    group = Window.partitionBy("card_num", "_part", "target")
    own = F.col("_hour") == F.col("target")
    return (
        facts.withColumn("_hour", hour)
        .withColumn("_part", F.explode(F.array_distinct(F.array(part(F.col("_hour")), part(F.col("_hour") + 1)))))
        .repartition("card_num", "_part")
        .withColumn("target", F.explode(F.filter(F.array(F.col("_hour"), F.col("_hour") + 1), lambda h: part(h) == F.col("_part"))))
        .withColumn("_days", F.collect_set(F.when(own & (F.col("batch_date") >= _date(first)), F.col("batch_date"))).over(group))
        .withColumn("seen_on", F.explode("_days")).drop("_days")
        .where(F.col("batch_date") <= F.col("seen_on"))
        .withColumn("_judged", own & (F.col("batch_date") == F.col("seen_on")))
    )


def alerts_by_load_day(facts: DataFrame, blacklist: DataFrame, history: DataFrame, owners: DataFrame,
                       first: dt.date, last: dt.date) -> DataFrame:
    """Strict alerts on the facts loaded from ``first`` to ``last``, each as its load day saw it.

    An alert on a transaction loaded on day d uses only facts, listings and
    terminal lists of files up to d, and has d as its report_dt. ``facts`` holds
    each transaction once, ``blacklist`` all listings with their batch_date,
    ``history`` the strict terminal history after any day from ``last`` on, and
    ``owners`` the distinct ``owner_paths``. All days are computed in one pass.
    """
    timed = F.col("card_num").isNotNull() & F.to_date("transaction_date").isNotNull()
    facts = facts.where(timed & (F.col("batch_date") <= _date(last))).select(
        "transaction_id", "transaction_date", "card_num", "terminal", "oper_result", "batch_date")
    batch = facts.where(F.col("batch_date") >= _date(first))
    loaded = F.col("batch_date")
    day = F.to_date("transaction_date")

    listed = owners.join(_known_listings(blacklist), F.col("passport_num") == F.col("passport"), "left").where(
        F.col("client_id").isNotNull() & (F.col("passport_valid_to").isNotNull() | F.col("listings").isNotNull()))
    on_list = F.exists("listings", lambda x: (x["file"] <= loaded) & (x["listed"] <= day))
    passport = batch.join(looked_up(listed), "card_num").where((day > F.col("passport_valid_to")) | on_list)
    account = batch.join(looked_up(owners.where(F.col("valid_to").isNotNull())), "card_num").where(F.col("valid_to") < day)

    in_group = Window.partitionBy("card_num", "_part", "target", "seen_on")
    order = in_group.orderBy("transaction_date", "transaction_id")
    steps = {f"_r{i}": F.lag("oper_result", i).over(order) for i in (1, 2, 3)}
    refused = F.col("_judged") & _three_rejects() & (seconds_between(F.col("transaction_date"), F.col("_t3")) < HALF_HOUR)
    near = (
        _around(facts, first)
        .withColumns({**steps, "_t3": F.lag("transaction_date", 3).over(order), "_n": F.count("*").over(in_group)})
        # Most transactions have no other one near them, so that no rule can flag them.
        .where(F.col("_n") > 1).withColumn("_refused", F.coalesce(refused, F.lit(False)))
        # A later list could still change the terminal of a transaction dated after its file.
        .withColumn("_as_of", F.least("transaction_date", batch_ts(F.col("seen_on"))))
        .drop("_n", "_t3", *steps)
    )
    place = F.when(F.col("terminal_city").isNotNull(), F.struct("terminal_city", "transaction_date"))
    before = F.last(place, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    moved = (F.col("_judged") & (F.col("terminal_city") != F.col("_before.terminal_city"))
             & (seconds_between(F.col("transaction_date"), F.col("_before.transaction_date")) < HOUR))
    labels = F.array_compact(F.array(F.when(moved, F.lit(LABEL_CITY)), F.when(F.col("_refused"), F.lit(LABEL_REJECTS))))
    flagged = join_live_version(near, history, "terminal", "_as_of").withColumn("_before", before).select(
        "transaction_id", "transaction_date", "card_num", "batch_date", F.explode(labels).alias("_label"))
    sequences = _attach_owners_strict(flagged, None, None, None, owners)
    return (
        _strict_report(passport, LABEL_PASSPORT, loaded)
        .unionByName(_strict_report(account, LABEL_ACCOUNT, loaded))
        .unionByName(_strict_report(sequences, F.col("_label"), loaded))
    )
