"""The card → account → client walk shared by every rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import full_name


def owner_paths(cards: DataFrame, accounts: DataFrame, clients: DataFrame, distinct: bool = True) -> DataFrame:
    """Every path card → account → client, by left joins on exact text.

    Cards with a null number are skipped; a missing account or client gives
    nulls (and an empty full name). With ``distinct`` identical source rows
    count once; without it every matching source row yields its own path, as
    the original report joins do. Columns: card_num, account, valid_to,
    client_id, passport_num, passport_valid_to, phone, fio (last first
    patronymic) and fio_flp (first last patronymic).
    """
    c = cards.where(F.col("card_num").isNotNull()).select("card_num", "account")
    a = accounts.select(F.col("account").alias("_a_account"), "valid_to", "client")
    p = clients.select(
        "client_id", "passport_num", "passport_valid_to", "phone", "last_name", "first_name", "patronymic"
    )
    if distinct:
        c, a, p = c.distinct(), a.distinct(), p.distinct()
    joined = c.join(a, F.col("account") == F.col("_a_account"), "left").join(
        p, F.col("client") == F.col("client_id"), "left"
    )
    return joined.select(
        "card_num", "account", "valid_to", "client_id", "passport_num", "passport_valid_to", "phone",
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        full_name("first_name", "last_name", "patronymic").alias("fio_flp"),
    )


def card_owner(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """The distinct card-to-owner lookup: card_num, account, client_id, passport_num, fio, phone."""
    return (
        owner_paths(cards, accounts, clients)
        .select("card_num", "account", "client_id", "passport_num", "fio", "phone")
        .distinct()
    )
