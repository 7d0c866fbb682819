"""Approximate distinct counts and quantiles (sketches combined map-side, one shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import amount_value
from cardsentry.operators.history import join_live_version
from cardsentry.operators.rules import transactions_once
from cardsentry.plans.terminals import strict_history
from cardsentry.sources.tables import BankTables

# Sketches have 2**14 registers: a relative standard error of 0.8 %. Small sets
# are kept as short lists, so most groups cost a few bytes.
SKETCH_LOG_SIZE = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LOG_SIZE))


def approx_cities_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cities of each card's located transactions."""
    t = BankTables(spark, data_dir)
    tx = transactions_once(
        t.transactions.select("transaction_id", "transaction_date", "card_num", "terminal", "batch_date")
    ).drop("batch_date")
    located = join_live_version(tx, strict_history(spark, data_dir), "terminal", "transaction_date")
    return (
        located.where(F.col("terminal_city").isNotNull())
        .groupBy("card_num")
        .agg(_distinct("terminal_city").alias("n_cities_est"))
    )


def approx_cards_per_terminal_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per terminal and day."""
    t = BankTables(spark, data_dir).transactions
    return (
        t.where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
        .groupBy("terminal", F.to_date("transaction_date").alias("day"))
        .agg(_distinct("card_num").alias("n_cards_est"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, estimated median and 99th percentile of amounts per operation type."""
    t = BankTables(spark, data_dir)
    once = transactions_once(t.transactions.select("transaction_id", "card_num", "oper_type", "amount", "batch_date"))
    values = once.select("oper_type", amount_value("amount").alias("v")).where(
        F.col("v").isNotNull()
    )
    q = F.percentile_approx("v", [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        values.groupBy("oper_type")
        .agg(F.count("v").alias("n_amounts"), q.alias("_q"))
        .select(
            "oper_type", "n_amounts",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"), F.col("_q")[1].cast("decimal(18,2)").alias("p99"),
        )
    )
