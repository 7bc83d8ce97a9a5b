import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tally import schemas
from tally.operators import web as ops
from tally.operators.as_of import with_latest
from tally.plans import web as jobs
from tally.plans import web_sql as sql

from .compare import assert_same_rows

SRC = ("google", "organic")


def _micros(y, mo, d, h, mi):
    return int(dt.datetime(y, mo, d, h, mi, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _event(user, session, when, name, page=None, engaged=None, msec=None, extra=()):
    params = [("ga_session_id", (None, session, None, None))]
    if page is not None:
        params.append(("page_location", ("https://shop.example" + page, None, None, None)))
    if engaged is not None:
        kind, v = engaged
        params.append(("session_engaged", (str(v), None, None, None) if kind == "str" else (None, v, None, None)))
    if msec is not None:
        params.append(("engagement_time_msec", (None, msec, None, None)))
    params.extend(extra)
    ts = _micros(*when)
    suffix = dt.datetime.fromtimestamp(ts / 1e6, dt.timezone.utc).strftime("%Y%m%d")
    return (ts, name, user, SRC, params, suffix)


@pytest.fixture()
def golden_events(spark):
    rows = [
        _event("u1", 100, (2021, 1, 5, 23, 50), "session_start", page="/a/b?x=1"),
        _event("u1", 100, (2021, 1, 5, 23, 55), "page_view", engaged=("int", 1), msec=1000),
        _event("u1", 100, (2021, 1, 6, 0, 5), "purchase", engaged=("int", 1), msec=3000),
        _event("u2", 200, (2021, 1, 5, 10, 0), "session_start", page="/a/b"),
        _event("u2", 200, (2021, 1, 5, 10, 1), "add_to_cart", engaged=("str", 1), msec=500),
        _event("u3", 300, (2021, 1, 5, 11, 0), "session_start", page="/"),
        _event("u3", 300, (2021, 1, 5, 11, 1), "session_start", page="/"),
        _event("u3", 300, (2021, 1, 5, 11, 2), "purchase", msec=200),
        _event("u4", 400, (2021, 1, 5, 12, 0), "purchase", msec=900),
        _event("u5", 500, (2020, 12, 31, 12, 0), "session_start", page="/old"),
    ]
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def test_golden_report(golden_events):
    events = ops.filter_shards(golden_events, *ops.REPORT_SHARD_RANGE)
    rows = {r.page: r for r in ops.landing_page_report(events).collect()}
    assert set(rows) == {"a/b", None}
    ab, root = rows["a/b"], rows[None]
    assert (ab.count_of_session, ab.purchase_count) == (2, 1)
    assert ab.corr_engage == pytest.approx(0.654654, abs=1e-6)
    assert ab.corr_purchase == pytest.approx(0.981981, abs=1e-6)
    assert (root.count_of_session, root.purchase_count) == (1, 2)
    assert root.corr_engage is None and root.corr_purchase is None


def test_golden_segments_split_at_midnight(golden_events):
    events = ops.filter_shards(golden_events, *ops.REPORT_SHARD_RANGE)
    segs = ops.session_segments(events).where("user_pseudo_id = 'u1'").collect()
    assert sorted(str(s.event_date) for s in segs) == ["2021-01-05", "2021-01-06"]
    u2 = ops.session_segments(events).where("user_pseudo_id = 'u2'").first()
    assert u2.session_engaged == 0.0 and u2.add_to_cart == 1 and u2.engagement_time_msec == 500


def test_repeated_read_key_fails(spark):
    dup = ("campaign", ("c1", None, None, None))
    rows = [_event("u9", 900, (2021, 2, 1, 10, 0), "page_view", extra=(dup, dup))]
    events = spark.createDataFrame(rows, schemas.WEB_EVENTS)
    with pytest.raises(Exception, match="more than once"):
        ops.session_segments(events).collect()
    # an unread key may repeat freely
    title = ("page_title", ("t", None, None, None))
    rows = [_event("u9", 900, (2021, 2, 1, 10, 0), "page_view", extra=(title, title))]
    assert ops.session_segments(spark.createDataFrame(rows, schemas.WEB_EVENTS)).count() == 1


def test_page_path_rules(spark):
    urls = [
        ("https://x.example/a/b?q=1", "a/b"),
        ("http://x.example/a/", "a/"),
        ("https://x.example/p#frag?x", "p#frag"),
        ("https://x.example/", None),
        ("https://x.example", None),
        ("ftp://x.example/a", None),
        ("https://x.example/Ünï/Path", "Ünï/Path"),
    ]
    df = spark.createDataFrame([(u,) for u, _ in urls], "u string")
    got = [r[0] for r in df.select(ops.page_path(F.col("u"))).collect()]
    assert got == [p for _, p in urls]


def test_shard_range_reads_text_partitions(spark, tmp_dir, golden_events):
    path = f"{tmp_dir}/events"
    golden_events.write.partitionBy("table_suffix").parquet(path)
    from tally.sources.shards import scan_date_shards

    df = scan_date_shards(spark, path, *ops.REPORT_SHARD_RANGE)
    assert df.count() == 9
    # plan text truncates long metadata (the filter list grows with expression ids)
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "PartitionFilters" in plan and "2021231" in plan


def test_approx_sessions_close_to_exact(spark, sf01):
    exact = {r.page: r for r in jobs.landing_page_report(spark, sf01).collect()}
    approx = jobs.approx_landing_page_sessions(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.page]
        assert r.purchase_count == e.purchase_count
        if e.count_of_session < 100:
            assert r.approx_sessions == e.count_of_session
        assert abs(r.approx_sessions - e.count_of_session) <= 0.05 * e.count_of_session


def test_quantiles_within_rank_tolerance(spark, sf01):
    events = jobs.report_events(spark, sf01)
    joined = ops.landing_join(events).select("page", "engagement_time_msec").collect()
    by_page = {}
    for r in joined:
        by_page.setdefault(r.page, []).append(r.engagement_time_msec)
    for r in jobs.engagement_quantiles_by_page(spark, sf01).collect():
        vals = sorted(by_page[r.page])
        n = len(vals)
        assert r.joined_rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


ORACLES = [
    (jobs.scan_shards, sql.SCAN_DATE_SHARDS_SQL),
    (jobs.session_segments, sql.SESSION_SEGMENTS_SQL),
    (jobs.landing_pages, sql.LANDING_PAGES_SQL),
    (jobs.landing_page_report, sql.LANDING_PAGE_REPORT_SQL),
    (jobs.landing_page_conversion, sql.LANDING_PAGE_CONVERSION_SQL),
    (jobs.funnel_summary, sql.FUNNEL_SUMMARY_SQL),
    (jobs.campaign_performance, sql.CAMPAIGN_PERFORMANCE_SQL),
    (jobs.engagement_correlation_by_source, sql.ENGAGEMENT_CORRELATION_BY_SOURCE_SQL),
    (jobs.daily_traffic, sql.DAILY_TRAFFIC_SQL),
    (jobs.session_rollup, sql.SESSION_ROLLUP_SQL),
    (jobs.event_params_flat, sql.EVENT_PARAMS_FLAT_SQL),
    (jobs.param_key_conflicts, sql.PARAM_KEY_CONFLICTS_SQL),
    (jobs.page_path, sql.PAGE_PATH_SQL),
    (jobs.web_events_quality, sql.WEB_EVENTS_QUALITY_SQL),
    (jobs.purchase_attribution, sql.PURCHASE_ATTRIBUTION_SQL),
    (jobs.rebuild_event_shards, sql.REBUILD_EVENT_SHARDS_SQL),
]


@pytest.mark.parametrize("job,query", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, data_dir), query, data_dir)
    assert n > 0


def _auc(df, score):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = df.select(F.col(score).cast("double").alias("s"), F.col("purchase").cast("double").alias("y"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y").evaluate(rows)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_propensity_ranks_and_calibrates(spark, request, which):
    data_dir = request.getfixturevalue(which)
    scored = jobs.purchase_propensity_model(spark, data_dir).cache()
    segments = jobs.session_segments(spark, data_dir)
    assert scored.count() == segments.count()
    stats = scored.agg(
        F.avg("p_purchase"), F.avg("purchase"), F.min("p_purchase"), F.max("p_purchase")
    ).first()
    assert abs(stats[0] - stats[1]) <= 0.01
    assert 0.0 <= stats[2] and stats[3] <= 1.0
    assert _auc(scored, "p_purchase") >= _auc(segments, "engagement_time_msec") - 0.01


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_latest_entry_equals_brute_force(spark, block):
    rng = random.Random(block)
    entries = {(rng.choice("ab"), rng.randrange(200)): f"v{i}" for i in range(40)}
    rows = [(rng.choice(["a", "b", "c", None]), rng.randrange(-5, 205), i) for i in range(150)]
    found = with_latest(
        spark.createDataFrame(rows, "k string, t long, i int"),
        spark.createDataFrame([(k, t, v) for (k, t), v in entries.items()], "k string, t long, v string"),
        "k", "t", "v", block,
    )
    latest = lambda k, t: max(((at, v) for (key, at), v in entries.items() if key == k and at <= t), default=(0, None))[1]
    assert {r.i: r.v for r in found.collect()} == {i: latest(k, t) for k, t, i in rows}


def test_repeated_key_fails_reports_that_drop_its_value(spark):
    twice = [("engagement_time_msec", (None, 5, None, None))]
    events = spark.createDataFrame([_event("u", 1, (2021, 1, 5, 1, 0), "page_view", msec=4, extra=twice)], schemas.WEB_EVENTS)
    with pytest.raises(Exception, match="more than once"):
        ops.campaign_performance(ops.session_segments(events)).collect()


def test_rebuilding_the_rebuilt_store_changes_nothing(spark, odd, tmp_dir):
    jobs.rebuild_event_shards(spark, odd, f"{tmp_dir}/web_events.parquet").collect()
    again = jobs.rebuild_event_shards(spark, tmp_dir)
    assert again.where("events != source_rows or moved_rows > 0").isEmpty()
    stored, rebuilt = (ops.distinct_events(jobs.all_events(spark, d)) for d in (tmp_dir, odd))
    assert stored.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(stored).isEmpty()


def test_events_are_dealt_by_day_and_frequent_copies_apart(spark, sf001):
    events = jobs.all_events(spark, sf001)
    copied = events.unionByName(events.limit(1).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("_n"))
    same = [c for c in events.columns if c != "table_suffix"]
    once = ops.distinct_events(copied, rows_at_once=500)
    assert once.select(*same).exceptAll(events.select(*same).distinct()).isEmpty()
    assert once.count() == events.select(*same).distinct().count()
    # one shuffle by day and part of the day for all events but the copied one
    shuffles = once._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(")[1:]
    wide = [s for s in shuffles if "event_params" in s.partition("REPARTITION")[0].partition("\n")[0]]
    assert any(s.startswith("table_suffix") and "_part" in s.partition(")")[0] for s in shuffles)
    assert len(wide) == 1
