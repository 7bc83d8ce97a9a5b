"""The risk that a paying user pays nothing in the next month, learned with Spark ML.

One row stands for a user and a month with payments, and knows only what was paid up to the end of that
month: how often and how much, how late in the month, for how long the user has paid, how
many of the last months had payments, and how this month compares with the one before.  A
logistic regression learns from the months whose outcome was known at the cut, and rates the months from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.revenue import month_start, next_month
from tally.session import materialize

#: Months back over which a user's paying months are counted.
SPANS = (1, 2, 3, 6, 12)
#: Limits between the groups of payments in a month, months since the first and days since the last payment.
STEPS = {
    "payments": [1.5, 2.5, 3.5, 5.5, 8.5, 13.5, 21.5, 50.5],
    "tenure": [0.5, 1.5, 2.5, 4.5, 8.5, 14.5, 24.5],
    "idle_days": [2.5, 5.5, 9.5, 14.5, 19.5, 24.5],
}


def paying_months(payments: DataFrame) -> DataFrame:
    """User-months with what is known at their end, and whether the user ``churned`` after them.

    ``churned`` is NULL in the latest month of the table, which has no outcome yet.
    """
    known = payments.where(F.col("user_id").isNotNull() & F.col("payment_date").isNotNull())
    monthly = known.groupBy("user_id", month_start("payment_date").alias("period_month")).agg(
        F.count(F.lit(1)).cast("double").alias("payments"),
        F.count_distinct("payment_date").cast("double").alias("paying_days"),
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast("double").alias("revenue"),
        F.max("payment_date").alias("_last"),
    )
    user = Window.partitionBy("user_id").orderBy("_month")
    month = F.months_between("period_month", F.lit(dt.date(1970, 1, 1))).cast("long")
    series = monthly.withColumn("_month", month)
    recent = {f"months_{n}": F.count(F.lit(1)).over(user.rangeBetween(-n, -1)).cast("double") for n in SPANS}
    follows = F.coalesce(F.lead("period_month").over(user) == next_month("period_month"), F.lit(False))
    signed_log = lambda x: F.signum(x) * F.log1p(F.abs(x))
    return series.select(
        "user_id",
        "period_month",
        (~follows).cast("int").alias("churned"),
        "payments",
        F.log1p("payments").alias("log_payments"),
        F.log1p("paying_days").alias("log_days"),
        signed_log(F.col("revenue")).alias("log_revenue"),
        F.log1p(F.coalesce(F.max("payments").over(user.rangeBetween(-1, -1)), F.lit(0.0))).alias("log_before"),
        F.datediff(F.last_day("period_month"), "_last").cast("double").alias("idle_days"),
        (F.col("_month") - F.first("_month").over(user)).cast("double").alias("tenure"),
        *(value.alias(name) for name, value in recent.items()),
    )


def churn_pipeline(max_iter: int = 50) -> Pipeline:
    """Groups of the stepped features, one flag for each group, and a logistic regression."""
    ends = [-float("inf"), float("inf")]
    groups = Bucketizer(
        inputCols=list(STEPS), outputCols=[f"_{c}_group" for c in STEPS], splitsArray=[[ends[0], *s, ends[1]] for s in STEPS.values()]
    )
    flags = OneHotEncoder(inputCols=groups.getOutputCols(), outputCols=[f"_{c}_flags" for c in STEPS], handleInvalid="keep")
    numbers = ["log_payments", "log_days", "log_revenue", "log_before", *(f"months_{n}" for n in SPANS)]
    features = VectorAssembler(inputCols=[*numbers, *flags.getOutputCols()], outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="churned", maxIter=max_iter, regParam=1e-4)
    return Pipeline(stages=[groups, flags, features, model])


def churn_risk(payments: DataFrame, since: dt.date) -> DataFrame:
    """``p_churn`` of every user-month from ``since`` on, learned only from payments before that date.

    Without a month to learn from, the risk is one half.
    """
    before = payments.where(F.col("payment_date") < F.lit(since))
    latest_known = F.add_months(F.lit(since), -1)
    learned = materialize(paying_months(before).where(F.col("period_month") < latest_known))
    rows = paying_months(payments)
    last_month = rows.agg(F.max("period_month")).first()[0]
    outcome = F.when(F.col("period_month") < F.lit(last_month), F.col("churned"))
    asked = rows.where(F.col("period_month") >= F.lit(since))
    if learned.select("churned").distinct().count() < 2:
        return asked.select("user_id", "period_month", outcome.alias("churned"), F.lit(0.5).alias("p_churn"))
    rated = churn_pipeline().fit(learned).transform(asked)
    return rated.select("user_id", "period_month", outcome.alias("churned"), vector_to_array("probability")[1].alias("p_churn"))
