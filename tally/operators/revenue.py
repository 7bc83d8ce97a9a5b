"""Monthly recurring revenue (MRR) movements.

The movement ledger follows these rules for a user-month ``m`` with revenue ``r``
(months of one user ascending, an unknown month last):

===================== ======== ====== ==============================================
type_r                month    amount condition
===================== ======== ====== ==============================================
revenue               m        r      always
new_mrr               m + 1    r      no previous paying month
churned_revenue       m + 1    -r     no next paying month, or it is not m + 1
expantion             m        r      previous paying month is m - 1 and r is higher
contraction           m        -r     previous paying month is m - 1 and r is lower
back_churned_revenue  m + 1    r      a previous paying month exists, not m - 1
===================== ======== ====== ==============================================

New and reactivated revenue is dated one month late, expansion and
contraction carry the whole month's revenue rather than the change, and the
expansion label keeps its historical spelling; downstream dashboards depend
on these exact values.  A comparison with an unknown value emits no row.

Plan shape: payments are summed per (user, month) with map-side partial
aggregation, so users who pay very often cost no more than others; the
per-user windows then run over at most one row per calendar month of a user,
which is bounded by the calendar span, not by the payment count.  All six
movement types come out of one pass over the series (no union re-reading it).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.revenue import age_months, month_start, next_month, previous_month

LEDGER_COLUMNS = ["period_month", "user_id", "month_revenue", "type_r", "coeff_mrr"]
USER_ATTRIBUTES = ["game_name", "language", "has_older_device_model"]
BRIDGE_PARTS = ["opening", "new_revenue", "reactivated", "expansion", "contraction", "churned", "closing"]


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Revenue per user and calendar month.

    Unknown user or date form their own groups; the sum is exact decimal
    (``decimal(28,2)``), ignores unknown amounts and counts repeated rows.
    """
    return payments.groupBy(
        "user_id", month_start("payment_date").alias("period_month")
    ).agg(
        F.sum("revenue_amount_usd").alias("month_revenue"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def _user_window() -> Window:
    return Window.partitionBy("user_id")


def _ordered_window() -> Window:
    return _user_window().orderBy(F.col("period_month").asc_nulls_last())


def coeff_mrr(user_window: Window | None = None) -> Column:
    """Paying months / (month component of the first-to-last gap + 1), a double."""
    u = user_window or _user_window()
    months = F.count("period_month").over(u)
    gap = age_months(F.max("period_month").over(u), F.min("period_month").over(u))
    return (months / (gap + F.lit(1))).cast("double")


def user_month_series(monthly: DataFrame) -> DataFrame:
    """Each user-month with its paying neighbours, calendar neighbours and coefficient."""
    o = _ordered_window()
    return monthly.select(
        "period_month",
        "user_id",
        "month_revenue",
        F.lag("month_revenue").over(o).alias("prev_pay_revenue"),
        F.lag("period_month").over(o).alias("prev_pay_month"),
        F.lead("period_month").over(o).alias("next_pay_month"),
        next_month("period_month").alias("next_calendar"),
        previous_month("period_month").alias("prev_calendar"),
        coeff_mrr().alias("coeff_mrr"),
    )


def user_tenure(monthly: DataFrame) -> DataFrame:
    """Per user: number of known paying months and the first and last of them."""
    return monthly.groupBy("user_id").agg(
        F.count("period_month").alias("paying_months"),
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("last_month"),
    )


def payment_regularity(monthly: DataFrame) -> DataFrame:
    """Per user regularity coefficient with its twelve-month wrap."""
    tenure = user_tenure(monthly)
    gap = age_months(F.col("last_month"), F.col("first_month"))
    return tenure.select(
        "user_id",
        "paying_months",
        gap.alias("gap_months"),
        (F.col("paying_months") / (gap + F.lit(1))).cast("double").alias("coeff_mrr"),
    )


def _movements() -> list[tuple[str, Column, Column, Column]]:
    """(type_r, condition, month, amount) of each movement over the series."""
    c = F.col
    return [
        ("revenue", F.lit(True), c("period_month"), c("month_revenue")),
        ("new_mrr", c("prev_pay_month").isNull(), c("next_calendar"), c("month_revenue")),
        (
            "churned_revenue",
            c("next_pay_month").isNull() | (c("next_calendar") != c("next_pay_month")),
            c("next_calendar"),
            -c("month_revenue"),
        ),
        (
            "expantion",
            (c("month_revenue") > c("prev_pay_revenue"))
            & (c("prev_pay_month") == c("prev_calendar")),
            c("period_month"),
            c("month_revenue"),
        ),
        (
            "contraction",
            (c("month_revenue") < c("prev_pay_revenue"))
            & (c("prev_pay_month") == c("prev_calendar")),
            c("period_month"),
            -c("month_revenue"),
        ),
        (
            "back_churned_revenue",
            c("prev_pay_month").isNotNull() & (c("prev_calendar") != c("prev_pay_month")),
            c("next_calendar"),
            c("month_revenue"),
        ),
    ]


MOVEMENT_TYPES = [
    "revenue",
    "new_mrr",
    "churned_revenue",
    "expantion",
    "contraction",
    "back_churned_revenue",
]


def movement(series: DataFrame, type_r: str) -> DataFrame:
    """Rows of one movement type, in ledger columns."""
    for name, cond, month, amount in _movements():
        if name == type_r:
            return series.where(cond).select(
                month.alias("period_month"),
                "user_id",
                amount.alias("month_revenue"),
                F.lit(name).alias("type_r"),
                "coeff_mrr",
            )
    raise ValueError(f"unknown movement type {type_r!r}; known: {MOVEMENT_TYPES}")


def movement_ledger(series: DataFrame, types: Iterable[str] | None = None) -> DataFrame:
    """All movement types of every user-month in one long table.

    Built as one ``inline`` over an array of conditional structs, so the
    series (and its windows) is computed once instead of once per type.
    """
    wanted = set(types) if types is not None else set(MOVEMENT_TYPES)
    entries = [
        F.when(
            cond,
            F.struct(
                month.alias("period_month"),
                amount.alias("month_revenue"),
                F.lit(name).alias("type_r"),
            ),
        )
        for name, cond, month, amount in _movements()
        if name in wanted
    ]
    exploded = series.select(
        "user_id",
        "coeff_mrr",
        F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())),
    )
    return exploded.select(*LEDGER_COLUMNS)


def enrich_ledger(ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join adding user attributes; unknown users drop, repeated ones multiply."""
    joined = ledger.join(users.select("user_id", *USER_ATTRIBUTES), "user_id", "inner")
    return joined.select(*LEDGER_COLUMNS, *USER_ATTRIBUTES)


def mrr_report(payments: DataFrame, users: DataFrame) -> DataFrame:
    """The per-user movement ledger with user attributes."""
    series = user_month_series(monthly_revenue(payments))
    return enrich_ledger(movement_ledger(series), users)


def ledger_summary(ledger: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Movement totals per month and type (and any extra keys): amount, users, rows.

    A ledger holds a user once per month and type.  With extra keys it has been joined, and may repeat users.
    """
    users = F.count_distinct("user_id") if by else F.count("user_id")
    return ledger.groupBy("period_month", "type_r", *by).agg(
        F.sum("month_revenue").cast("decimal(38,2)").alias("amount"),
        users.alias("users"),
        F.count(F.lit(1)).alias("movement_rows"),
    )


def revenue_bridge(payments: DataFrame) -> DataFrame:
    """From each month's opening to its closing revenue, by what changed since the month before.

    Every user-month enters its own month, as new, reactivated, expanded or contracted
    revenue, and the next one, as opening revenue and, if the user then pays nothing, as churn.  One
    aggregation over these entries gives months in which ``opening`` plus all changes equals ``closing``.
    Unlike in the movement ledger, amounts are changes, and new revenue counts in its own month.
    """
    monthly = monthly_revenue(payments.where(F.col("payment_date").isNotNull()))
    series = user_month_series(monthly.withColumn("month_revenue", F.coalesce("month_revenue", F.lit(0).cast("decimal(28,2)"))))
    c, zero = F.col, F.lit(0).cast("decimal(29,2)")
    amount, change = c("month_revenue"), c("month_revenue") - c("prev_pay_revenue")
    first = c("prev_pay_month").isNull()
    follows = F.coalesce(c("prev_pay_month") == c("prev_calendar"), F.lit(False))
    stays = F.coalesce(c("next_pay_month") == c("next_calendar"), F.lit(False))

    def entry(month: Column, **parts: Column) -> Column:
        return F.struct(month.alias("period_month"), *(parts.get(p, zero).cast("decimal(29,2)").alias(p) for p in BRIDGE_PARTS))

    own = entry(
        c("period_month"),
        new_revenue=F.when(first, amount).otherwise(zero),
        reactivated=F.when(~first & ~follows, amount).otherwise(zero),
        expansion=F.when(follows & (change > 0), change).otherwise(zero),
        contraction=F.when(follows & (change < 0), change).otherwise(zero),
        closing=amount,
    )
    after = entry(c("next_calendar"), opening=amount, churned=F.when(stays, zero).otherwise(-amount))
    entries = series.select(F.inline(F.array(own, after)))
    return entries.groupBy("period_month").agg(*(F.sum(p).cast("decimal(38,2)").alias(p) for p in BRIDGE_PARTS))


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Paying users per first-payment cohort and months since it.

    One shuffle: each user's distinct paying months are gathered with a
    map-side ``collect_set`` (bounded by the calendar span), the cohort is the
    smallest, and the months are exploded back out.
    """
    months = (
        payments.where(F.col("user_id").isNotNull() & F.col("payment_date").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(month_start("payment_date")).alias("months"))
    )
    per_user = months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    active = per_user.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = Window.partitionBy("cohort_month")
    cohort_users = F.max(
        F.when(F.col("months_since") == 0, F.col("active_users"))
    ).over(cohort)
    return active.select(
        "cohort_month",
        "months_since",
        "active_users",
        cohort_users.alias("cohort_users"),
        (F.col("active_users") / cohort_users).cast("double").alias("retention"),
    )


def users_missing(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Paying users absent from the users table, with their payment rows and total.

    Payments are pre-aggregated per user before the anti join, so the join
    moves one row per user rather than one per payment.
    """
    per_user = payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("revenue_amount_usd").alias("total_revenue"),
    )
    return per_user.join(users.select("user_id"), "user_id", "left_anti")


def paid_user_duplicates(users: DataFrame) -> DataFrame:
    """Users listed more than once, with the number of distinct attribute triples."""
    return (
        users.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*USER_ATTRIBUTES)).alias("variants"),
        )
        .where(F.col("copies") >= 2)
    )
