"""Revenue jobs: each reads the payment tables from a data folder and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import revenue as ops
from tally.operators.churn import churn_risk
from tally.session import prepare, scratch_dir
from tally.sources.ledger import LedgerStore
from tally.sources.tables import read_table


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "game_payments")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "game_paid_users")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_month_series(ops.monthly_revenue(_payments(spark, data_dir)))


def mrr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement ledger joined to user attributes (unsorted)."""
    return ops.mrr_report(_payments(spark, data_dir), _users(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and payment count per user and calendar month."""
    return ops.monthly_revenue(_payments(spark, data_dir))


def user_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-months with paying and calendar neighbours and the regularity coefficient."""
    return _series(spark, data_dir)


def user_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying months, first and last month per user."""
    return ops.user_tenure(ops.monthly_revenue(_payments(spark, data_dir)))


def payment_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularity coefficient per user, wrapping every twelve months."""
    return ops.payment_regularity(ops.monthly_revenue(_payments(spark, data_dir)))


def mrr_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One revenue row per user-month."""
    return ops.movement(_series(spark, data_dir), "revenue")


def mrr_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """New revenue, dated the month after the first paying month."""
    return ops.movement(_series(spark, data_dir), "new_mrr")


def mrr_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn for every paying month not followed by the next calendar month."""
    return ops.movement(_series(spark, data_dir), "churned_revenue")


def mrr_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expansion rows with the whole month's revenue."""
    return ops.movement(_series(spark, data_dir), "expantion")


def mrr_contraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contraction rows with the negated whole month's revenue."""
    return ops.movement(_series(spark, data_dir), "contraction")


def mrr_reactivated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactivation rows, dated the month after a paying month that follows a gap."""
    return ops.movement(_series(spark, data_dir), "back_churned_revenue")


def movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six movement types before any user join."""
    return ops.movement_ledger(_series(spark, data_dir))


def mrr_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per movement type over the whole ledger."""
    return ops.ledger_summary(ops.movement_ledger(_series(spark, data_dir)))


def mrr_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movement totals per game, language and device flag."""
    report = mrr_report(spark, data_dir)
    return ops.ledger_summary(report, by=ops.USER_ATTRIBUTES)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying users per first-payment cohort and months since it."""
    return ops.cohort_retention(_payments(spark, data_dir))


def ledger_users_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying users the report's user join drops."""
    return ops.users_missing(_payments(spark, data_dir), _users(spark, data_dir))


def paid_user_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users listed more than once in the users table."""
    return ops.paid_user_duplicates(_users(spark, data_dir))


def payment_batches(payments: DataFrame, parts: int = 3) -> list[DataFrame]:
    """Split payments into ``parts`` arrival batches by payment date (unknown dates last).

    The cut dates are approximate quantiles computed by Spark; every row
    falls in exactly one batch.
    """
    day = F.datediff(F.col("payment_date"), F.lit("1970-01-01").cast("date"))
    probs = [i / parts for i in range(1, parts)]
    cuts = payments.agg(F.percentile_approx(day, probs, 10_000)).first()[0] or []
    batches, lower = [], None
    for cut in [*cuts, None]:
        cond = F.lit(True) if lower is None else day > F.lit(lower)
        cond = cond & (day <= F.lit(cut)) if cut is not None else cond | day.isNull()
        batches.append(payments.where(cond))
        lower = cut
    return batches


def mrr_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger after applying the payments as successive arrival batches."""
    store = LedgerStore(spark, scratch_dir(spark, "mrr_ledger_refresh"))
    for batch in payment_batches(_payments(spark, data_dir)):
        store.apply(batch)
    return store.read_ledger()


def ledger_refresh_cost(spark: SparkSession, data_dir: str, days: Sequence[str] = ("2023-12-29", "2023-12-30", "2023-12-31")) -> DataFrame:
    """What each refresh of the stored ledger writes, against the rows the ledger has by then.

    The first refresh takes the payments before the first of ``days`` and those without a date, each
    later one those from its day up to the next.
    """
    store = LedgerStore(spark, scratch_dir(spark, "ledger_refresh_cost"))
    payments = _payments(spark, data_dir)
    number = F.lit(1)
    for day in days:
        number = number + F.coalesce((F.col("payment_date") >= F.lit(day).cast("date")).cast("int"), F.lit(0))
    numbered = payments.withColumn("refresh", number)
    sizes = numbered.groupBy("refresh").agg(F.count(F.lit(1)).alias("payments"), F.count_distinct(F.struct("user_id")).alias("touched_users"))
    versions = []
    for refresh in range(1, len(days) + 2):
        version = store.apply(numbered.where(F.col("refresh") == refresh).drop("refresh"))
        versions.append((refresh, version, store.read_ledger().count()))
    refreshes = spark.createDataFrame(versions, "refresh int, version long, ledger_rows long")
    found = refreshes.join(sizes, "refresh", "left").join(store.written_rows(), "version", "left")
    return found.select(
        "refresh",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("touched_users", F.lit(0)).alias("touched_users"),
        "ledger_rows",
        F.coalesce("rows", F.lit(0)).alias("rewritten_rows"),
    )


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue from opening to closing, by new, reactivated, expanded, contracted and churned revenue."""
    return ops.revenue_bridge(_payments(spark, data_dir))


def churn_risk_model(spark: SparkSession, data_dir: str, since: str = "2023-01-01") -> DataFrame:
    """The risk that each paying user stops paying after a month, for the months from ``since`` on."""
    return churn_risk(_payments(spark, data_dir), dt.date.fromisoformat(since))
