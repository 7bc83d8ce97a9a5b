import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tally import schemas
from tally.operators import revenue as ops
from tally.plans import revenue as jobs
from tally.plans import revenue_sql as sql
from tally.operators.churn import churn_risk

from .compare import assert_same_rows

D = dt.date


def _payments(spark, rows):
    return spark.createDataFrame(
        [(u, d, Decimal(str(a)) if a is not None else None) for u, d, a in rows],
        schemas.GAME_PAYMENTS,
    )


@pytest.fixture()
def golden(spark):
    payments = _payments(
        spark,
        [
            (1, D(2022, 1, 5), 10), (1, D(2022, 1, 20), 5), (1, D(2022, 2, 10), 20),
            (1, D(2022, 3, 10), 8), (1, D(2022, 6, 10), 8),
            (2, D(2022, 1, 15), 7), (2, D(2023, 1, 15), 7),
            (3, D(2022, 11, 30), 5), (3, D(2022, 12, 31), 5),
            (4, D(2022, 1, 1), 9),
        ],
    )
    users = spark.createDataFrame(
        [(1, "g", "en", True), (2, "g", "uk", False), (3, "h", "de", None)],
        schemas.GAME_PAID_USERS,
    )
    return payments, users


def test_golden_report(golden):
    payments, users = golden
    rows = ops.mrr_report(payments, users).collect()
    got = sorted(
        (r.user_id, r.type_r, r.period_month.isoformat()[:7], float(r.month_revenue), r.coeff_mrr)
        for r in rows
    )
    c1, c2, c3 = 4 / 6, 2.0, 1.0
    want = sorted(
        [
            (1, "revenue", "2022-01", 15.0, c1), (1, "revenue", "2022-02", 20.0, c1),
            (1, "revenue", "2022-03", 8.0, c1), (1, "revenue", "2022-06", 8.0, c1),
            (1, "new_mrr", "2022-02", 15.0, c1),
            (1, "churned_revenue", "2022-04", -8.0, c1), (1, "churned_revenue", "2022-07", -8.0, c1),
            (1, "expantion", "2022-02", 20.0, c1), (1, "contraction", "2022-03", -8.0, c1),
            (1, "back_churned_revenue", "2022-07", 8.0, c1),
            (2, "revenue", "2022-01", 7.0, c2), (2, "revenue", "2023-01", 7.0, c2),
            (2, "new_mrr", "2022-02", 7.0, c2),
            (2, "churned_revenue", "2022-02", -7.0, c2), (2, "churned_revenue", "2023-02", -7.0, c2),
            (2, "back_churned_revenue", "2023-02", 7.0, c2),
            (3, "revenue", "2022-11", 5.0, c3), (3, "revenue", "2022-12", 5.0, c3),
            (3, "new_mrr", "2022-12", 5.0, c3), (3, "churned_revenue", "2023-01", -5.0, c3),
        ]
    )
    assert len(rows) == 20
    assert [(a, b, c, d) for a, b, c, d, _ in got] == [(a, b, c, d) for a, b, c, d, _ in want]
    for g, w in zip(got, want):
        assert g[4] == pytest.approx(w[4])


def test_report_schema(golden):
    payments, users = golden
    df = ops.mrr_report(payments, users)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("period_month", "date"), ("user_id", "bigint"), ("month_revenue", "decimal(28,2)"),
        ("type_r", "string"), ("coeff_mrr", "double"), ("game_name", "string"),
        ("language", "string"), ("has_older_device_model", "boolean"),
    ]


def test_nulls_and_ties(spark):
    # made-up payments: a NULL month, a NULL amount, equal revenue, a NULL user
    payments = _payments(
        spark,
        [
            (7, D(2022, 1, 1), 5), (7, D(2022, 2, 1), 5), (7, None, 3),
            (8, D(2022, 1, 1), None), (8, D(2022, 2, 1), 4),
            (None, D(2022, 1, 1), 1),
        ],
    )
    series = ops.user_month_series(ops.monthly_revenue(payments))
    led = ops.movement_ledger(series).collect()
    types7 = sorted((r.type_r, str(r.period_month)) for r in led if r.user_id == 7)
    # equal revenue: no expansion/contraction; the NULL month sorts last
    assert ("expantion", "2022-02-01") not in types7
    assert ("revenue", "None") in types7 and ("churned_revenue", "None") in types7
    assert ("churned_revenue", "2022-03-01") in types7
    # NULL revenue compares as unknown: user 8 gets no expansion
    assert not [r for r in led if r.user_id == 8 and r.type_r in ("expantion", "contraction")]
    assert [r for r in led if r.user_id is None and r.type_r == "new_mrr"]


def test_ledger_properties(spark, sf01):
    payments = spark.read.schema(schemas.GAME_PAYMENTS).parquet(f"{sf01}/game_payments.parquet")
    # an unknown payment month churns without opening a run, so the identity
    # between opening and closing movements holds on dated payments only
    payments = payments.where(F.col("payment_date").isNotNull())
    series = ops.user_month_series(ops.monthly_revenue(payments))
    led = ops.movement_ledger(series)
    counts = {r.type_r: r["count"] for r in led.groupBy("type_r").count().collect()}
    assert counts["churned_revenue"] == counts["new_mrr"] + counts["back_churned_revenue"]
    users = payments.select("user_id").distinct().count()
    assert counts["new_mrr"] == users
    total = payments.agg(F.sum("revenue_amount_usd")).first()[0]
    rev = led.where("type_r = 'revenue'").agg(F.sum("month_revenue")).first()[0]
    assert rev == total


def test_movement_ledger_plan_has_no_union(spark, sf01):
    plan = jobs.movement_ledger(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan
    assert "Generate" in plan


ORACLES = [
    (jobs.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    (jobs.user_month_series, sql.USER_MONTH_SERIES_SQL),
    (jobs.user_tenure, sql.USER_TENURE_SQL),
    (jobs.payment_regularity, sql.PAYMENT_REGULARITY_SQL),
    (jobs.mrr_revenue, sql.MRR_REVENUE_SQL),
    (jobs.mrr_new, sql.MRR_NEW_SQL),
    (jobs.mrr_churned, sql.MRR_CHURNED_SQL),
    (jobs.mrr_expansion, sql.MRR_EXPANSION_SQL),
    (jobs.mrr_contraction, sql.MRR_CONTRACTION_SQL),
    (jobs.mrr_reactivated, sql.MRR_REACTIVATED_SQL),
    (jobs.movement_ledger, sql.MOVEMENT_LEDGER_SQL),
    (jobs.mrr_report, sql.MRR_REPORT_SQL),
    (jobs.mrr_monthly_summary, sql.MRR_MONTHLY_SUMMARY_SQL),
    (jobs.mrr_by_segment, sql.MRR_BY_SEGMENT_SQL),
    (jobs.cohort_retention, sql.COHORT_RETENTION_SQL),
    (jobs.ledger_users_missing, sql.LEDGER_USERS_MISSING_SQL),
    (jobs.paid_user_duplicates, sql.PAID_USER_DUPLICATES_SQL),
    (jobs.mrr_bridge, sql.MRR_BRIDGE_SQL),
]


@pytest.mark.parametrize("job,query", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, data_dir), query, data_dir)
    assert n > 0


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _whole_ledger(payments):
    return _sorted_rows(ops.movement_ledger(ops.user_month_series(ops.monthly_revenue(payments))).select(*ops.LEDGER_COLUMNS))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_cost_counts_touched_users_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cost = jobs.ledger_refresh_cost(spark, data_dir).cache()
    assert_same_rows(cost, sql.LEDGER_REFRESH_SIZES_SQL, data_dir, ["refresh", "payments", "touched_users"])
    ledger = jobs.movement_ledger(spark, data_dir)
    last = spark.read.parquet(f"{data_dir}/game_payments.parquet").where("payment_date >= '2023-12-31'").select("user_id").distinct()
    touched = ledger.join(last, ledger.user_id.eqNullSafe(last.user_id), "left_semi").count()
    row = cost.where("refresh = 4").first()
    assert (row.ledger_rows, row.rewritten_rows) == (ledger.count(), touched)


def test_bridge_adds_up(spark, sf01):
    bridge = jobs.mrr_bridge(spark, sf01)
    changes = sum(F.col(c) for c in ops.BRIDGE_PARTS[1:-1])
    assert bridge.where(F.col("opening") + changes != F.col("closing")).isEmpty()


def test_churn_risk_ranks_and_does_not_look_ahead(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    since = D(2023, 1, 1)
    payments = spark.read.parquet(f"{sf01}/game_payments.parquet")
    rated = churn_risk(payments, since).cache()
    known = rated.where("churned is not null")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_churn", labelCol="churned").evaluate(known)
    base = known.agg(F.avg("churned")).first()[0]
    error, constant = known.agg(F.avg((F.col("p_churn") - F.col("churned")) ** 2), F.avg((F.lit(base) - F.col("churned")) ** 2)).first()
    assert auc > 0.6 and error < constant
    # later payments change neither the model nor earlier months' risks
    early = churn_risk(payments.where("payment_date < '2023-04-01'"), since)
    pairs = early.alias("e").join(rated.alias("r"), ["user_id", "period_month"]).select(F.abs(F.col("e.p_churn") - F.col("r.p_churn")).alias("d"))
    assert pairs.count() == early.count() and pairs.agg(F.max("d")).first()[0] < 1e-6
    assert {r.p_churn for r in churn_risk(payments.where("payment_date >= '2023-11-01'"), since).collect()} == {0.5}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ledger_refresh_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.mrr_ledger_refresh(spark, data_dir), sql.MOVEMENT_LEDGER_SQL, data_dir)
