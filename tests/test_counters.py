import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tally import schemas
from tally.operators import catalog as cat
from tally.operators import counters as ops
from tally.plans import counters as jobs
from tally.plans import counters_sql as sql
from tally.operators.rolling import with_trailing_copies
from tally.session import Staging, small_scans
from tally.sources.tables import read_or_empty
from tally.sources.logs import latest_samples, number_lines, read_counter_logs, read_log_lines
from tally.operators.stats import exact_median
from tally.sources.tables import read_table as read_table_for
from tally.sources.warehouse import CounterWarehouse

from .compare import assert_same_rows

HEADER = (
    '"Time","\\\\SRV1\\Server Jobs(Main)\\Open Jobs",'
    '"\\\\SRV1\\Server Jobs(Main)\\Submission Rate/min","\\\\SRV1\\Memory\\Used.KB"'
)
CATALOG = [
    ("jobs", "Server Jobs(Main)/Open Jobs", "open_jobs", "open_jobs_avg", "avg(open_jobs)", "window"),
    ("jobs", "Server Jobs(Main)/Submission Rate_min", "submit_rate", "NULL", "NULL", None),
    ("memory", "Memory/Used_KB", "used_kb", "used_kb_delta", "used_kb", "delta"),
    ("disk", "Disk/Reads", "reads", None, None, None),
]


def _values(ts, *vals):
    return ",".join(f'"{v}"' for v in (ts, *vals))


def _samples(spark, rows, start=1):
    data = [(start + i, "10.0.0.1 ", HEADER, v) for i, v in enumerate(rows)]
    return spark.createDataFrame(data, schemas.COUNTER_SAMPLES)


@pytest.fixture()
def golden(spark, tmp_dir):
    spec = cat.compile_catalog(spark.createDataFrame(CATALOG, schemas.ETL_FIELDS))
    wh = CounterWarehouse(spark, tmp_dir, spec)
    rows = [
        _values("01/31/2024 00:00:07", 10, 1, 100),
        _values("01/31/2024 00:00:40", 99, 9, 999),
        _values("01/31/2024 10:10:05", 20, 2, 150),
        _values("01/31/2024 10:11:00", 40, 3, 120),
        _values("01/31/2024 20:22:00", 5, 4, 200),
        _values("01/31/2024 20:23:00", 7, 1),
        _values("junk", 1, 1, 1),
        _values("01/31/2024 20:24:00", "x", 1, 1),
    ]
    return wh, _samples(spark, rows)


def _derived(wh, table, col):
    rows = wh.read_facts(table).select("label_yyyy_mm_dd_hh_mm", col).collect()
    return {r[0][-5:]: r[1] for r in rows}


def test_golden_load(golden):
    wh, samples = golden
    statuses = {r.arrival_seq: r.status for r in wh.load(samples, load_id=1).statuses.collect()}
    assert statuses == {
        1: "ok", 2: "duplicate key", 3: "ok", 4: "ok", 5: "ok",
        6: "incorrect counts of headers and values", 7: "bad_timestamp", 8: "bad_value",
    }
    assert _derived(wh, "jobs", "open_jobs_avg") == {"00:00": 10, "10:10": 15, "10:11": 30, "20:22": 5}
    assert _derived(wh, "memory", "used_kb_delta") == {"00:00": None, "10:10": 50, "10:11": -30, "20:22": None}
    assert wh.read_facts("jobs").count() == 4 and wh.read_facts("memory").count() == 4
    assert wh.read_facts("disk").count() == 0
    assert wh.read_time().count() == 4 and wh.read_hosts().count() == 1
    errors = wh.read_errors().collect()
    assert sorted(e.error_code for e in errors) == ["bad_timestamp", "bad_value"]
    assert all(e.host == "10.0.0.1 " for e in errors)
    assert errors[0].error_message.startswith('""Time"')


def test_replay_changes_nothing(golden):
    wh, samples = golden
    first = sorted(wh.load(samples, load_id=1).statuses.collect())
    again = sorted(wh.load(samples, load_id=1).statuses.collect())
    assert first == again
    assert wh.read_facts("jobs").count() == 4 and wh.read_time().count() == 4
    assert wh.read_errors().count() == 2
    # the same samples under a new load are all duplicates of stored rows
    later = {r.arrival_seq: r.status for r in wh.load(samples, load_id=2).statuses.collect()}
    assert [later[i] for i in (1, 2, 3, 4, 5)] == ["duplicate key"] * 5
    assert wh.read_facts("jobs").count() == 4


def test_late_sample_sees_history_and_leaves_stored_rows(golden, spark):
    wh, samples = golden
    wh.load(samples, load_id=1)
    late = _samples(spark, [_values("01/31/2024 10:09:00", 30, 1, 110)], start=100)
    assert [r.status for r in wh.load(late, load_id=2).statuses.collect()] == ["ok"]
    avg = _derived(wh, "jobs", "open_jobs_avg")
    delta = _derived(wh, "memory", "used_kb_delta")
    assert avg["10:09"] == 20 and delta["10:09"] == 10
    assert avg["10:10"] == 15 and avg["10:11"] == 30 and delta["10:10"] == 50


def test_empty_catalog_rejected(spark):
    with pytest.raises(ValueError, match="empty"):
        cat.compile_catalog(spark.createDataFrame([], schemas.ETL_FIELDS))


def test_counter_name_rules(spark):
    df = spark.createDataFrame([("a/b/c",), ("x",), ("a//b",), ("",)], "p string")
    got = [r[0] for r in df.select(ops.fx.counter_name(F.col("p"))).collect()]
    assert got == ["b/c", "/x", "a/b", "/"]


def _brute_force_pairs(lines):
    out = []
    by_path = {}
    for path, no, line in lines:
        by_path.setdefault(path, []).append((no, line))
    for path, rows in by_path.items():
        header = None
        for no, line in sorted(rows):
            parts = line.split(",")
            if len(parts) > 1 and parts[1].startswith('"\\\\'):
                header = line
            elif header is not None:
                out.append((path, no, header, line))
    return sorted(out)


def test_log_pairing_blocked_matches_brute_force(spark):
    # made-up log lines: a value line before any header, a restart header mid-file
    h1, h2 = '"T","\\\\S\\A\\B"', '"T","\\\\S\\C\\D","\\\\S\\C\\E"'
    lines = [("/l/host_name=h1/a.csv", 1, "orphan")]
    lines += [("/l/host_name=h1/a.csv", 2, h1)]
    lines += [("/l/host_name=h1/a.csv", n, f'"01/01/2024 00:{n:02d}:00","{n}"') for n in range(3, 20)]
    lines += [("/l/host_name=h1/a.csv", 20, h2)]
    lines += [("/l/host_name=h1/a.csv", n, f'"01/01/2024 01:{n:02d}:00","1","2"') for n in range(21, 40)]
    lines += [("/l/host_name=h2/b.csv", 1, h2), ("/l/host_name=h2/b.csv", 2, ""), ("/l/host_name=h2/b.csv", 3, "x")]
    df = spark.createDataFrame(lines, schemas.PERF_LOG_LINES)
    for block in (2, 5, 1000):
        got = sorted(
            (r.log_path, r.line_no, r.header, r["values"])
            for r in read_counter_logs(df, block_lines=block).collect()
        )
        assert got == _brute_force_pairs(lines)
    latest = {r.log_path: r.line_no for r in latest_samples(read_counter_logs(df)).collect()}
    assert latest == {"/l/host_name=h1/a.csv": 39}


def test_text_logs_numbered_across_splits(spark, tmp_dir):
    root = os.path.join(tmp_dir, "logs", "host_name=10.1.1.1")
    os.makedirs(root)
    lines = [f"line {i} " + "x" * (i % 7) for i in range(1, 400)]
    with open(os.path.join(root, "pc_1.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_log_lines(spark, os.path.join(tmp_dir, "logs", "*", "*.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(lines, start=1))


ORACLES = [
    (jobs.clean_counter_lines, sql.CLEAN_COUNTER_LINES_SQL),
    (jobs.parse_counter_samples, sql.PARSE_COUNTER_SAMPLES_SQL),
    (jobs.sample_identity, sql.SAMPLE_IDENTITY_SQL),
    (jobs.zip_counters, sql.ZIP_COUNTERS_SQL),
    (jobs.sample_time_keys, sql.SAMPLE_TIME_KEYS_SQL),
    (jobs.match_catalog, sql.MATCH_CATALOG_SQL),
    (jobs.counter_etl, sql.COUNTER_ETL_SQL),
    (jobs.pivot_counters, sql.PIVOT_COUNTERS_SQL),
    (jobs.reject_duplicates, sql.REJECT_DUPLICATES_SQL),
    (jobs.ingest_status_summary, sql.INGEST_STATUS_SUMMARY_SQL),
    (jobs.time_dimension, sql.TIME_DIMENSION_SQL),
    (jobs.host_dimension, sql.HOST_DIMENSION_SQL),
    (jobs.counter_fact_rows, sql.COUNTER_FACT_ROWS_SQL),
    (jobs.target_tables, sql.TARGET_TABLES_SQL),
    (jobs.derived_field_specs, sql.DERIVED_FIELD_SPECS_SQL),
    (jobs.validate_catalog, sql.VALIDATE_CATALOG_SQL),
    (jobs.read_counter_log_samples, sql.READ_COUNTER_LOGS_SQL),
    (jobs.latest_counter_samples, sql.LATEST_COUNTER_SAMPLES_SQL),
]


@pytest.mark.parametrize("job,query", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, data_dir), query, data_dir)
    assert n > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_errors_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    errors = jobs.counter_errors(spark, data_dir)
    assert_same_rows(errors, sql.COUNTER_ERRORS_SQL, data_dir, ["host", "error_code", "error_message"])


def _naive_derived_sql(table, spec, lookback_s):
    """Plain windows over a whole host (or the whole fleet): the definition, without buckets."""
    host = "partition by server_name, host_name order by secs"
    cols = []
    for d in spec.derived[table]:
        if d.kind == "window":
            expr = f"{d.formula} over ({host} range between {lookback_s} preceding and current row)"
        elif d.kind == "delta":
            prev = f"last_value({d.formula}) over ({host} range between {lookback_s} preceding and 1 preceding)"
            expr = f"{d.formula} - {prev}"
        elif d.kind == "fleet":
            expr = f"{d.formula} over (order by secs range between {lookback_s} preceding and current row)"
        else:
            expr = d.formula
        cols.append(
            f"case when list_contains(matched, '{d.source_field}') then ({expr}) end as {d.name}"
        )
    return f"select server_name, host_name, date_time_key, {', '.join(cols)} from facts"


def _matched_keys(*results):
    out = None
    for r in results:
        part = r.facts.select(
            "table_name", "date_time_key", "server_name", "host_name", F.map_keys("metrics").alias("matched")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _check_against_naive(wh, matched, context_loads=None, checked_loads=None):
    """Compare stored derived values with plain windows over the stored rows of ``context_loads``."""
    import duckdb

    spec = wh.spec
    checked = 0
    for table in spec.tables:
        if not spec.derived[table]:
            continue
        names = [d.name for d in spec.derived[table]]
        stored = wh.read_facts(table).join(
            matched.where(F.col("table_name") == table).drop("table_name"),
            ["date_time_key", "server_name", "host_name"],
        )
        if context_loads is not None:
            stored = stored.where(F.col("load_id").isin(context_loads))
        facts = stored.withColumn("secs", F.unix_seconds("date_time_key")).toPandas()
        got = {
            (r.server_name, r.host_name, r.date_time_key): ([getattr(r, n) for n in names], r.load_id)
            for r in facts.itertuples()
        }
        con = duckdb.connect()
        con.register("facts", facts)
        want = con.execute(_naive_derived_sql(table, spec, 610 * 60)).fetchall()
        assert len(want) == len(got)
        for server, host, key, *values in want:
            have, load = got[(server, host, key)]
            if checked_loads is not None and load not in checked_loads:
                continue
            for n, a, b in zip(names, values, have):
                if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
                    assert (a is None) == (b is None or math.isnan(b)), (table, n, key, a, b)
                else:
                    assert math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9), (table, n, key, a, b)
                checked += 1
    return checked


def test_first_arrivals_carry_only_their_own_tables_values(spark, sf001):
    """The duplicate check sorts a row for each sample and table, so none may hold the sample's whole list of counters."""
    samples = read_table_for(spark, sf001, "counter_samples")
    spec = cat.compile_catalog(read_table_for(spark, sf001, "etl_fields"))
    winners = ops.plan_load(samples, spec, once=True).winners
    plan = winners._jdf.queryExecution().optimizedPlan().toString()
    sorted_rows = plan.partition("Aggregate")[2].partition("Generate")[0]
    assert "_order" in sorted_rows
    assert "matched" not in sorted_rows
    assert "lambda" not in sorted_rows


def test_samples_are_compared_whole_before_they_are_split_by_table(spark):
    """Made-up samples of one minute: the second feeds a table more than the first, the third repeats the second."""
    fact = lambda table, value: (table, ["x"], [value])
    rows = [(1, ["a"], [fact("a", 1.0)]), (2, ["b", "a"], [fact("b", 2.0), fact("a", 2.0)]), (3, ["b", "a"], [fact("b", 3.0), fact("a", 3.0)])]
    pivot = "array<struct<table_name:string,fields:array<string>,values:array<double>>>"
    samples = spark.createDataFrame(rows, f"arrival_seq long, tables array<string>, pivot {pivot}")
    minute = F.lit("2024-01-01 00:00:00").cast("timestamp").alias("date_time_key")
    loadable = samples.select("*", F.struct("arrival_seq").alias("_order"), minute, F.lit("s").alias("server_name"), F.lit("h").alias("host_name"))
    firsts = ops.first_arrivals(loadable, ["arrival_seq"], ["a", "b"])
    assert "Generate" not in firsts._jdf.queryExecution().optimizedPlan().toString()
    won = ops.arrivals_by_table(firsts, ["arrival_seq"], ["a", "b"]).select("table_name", "arrival_seq", "metrics", "rejected")
    assert sorted(tuple(r) for r in won.collect()) == [("a", 1, {"x": 1.0}, 2), ("b", 2, {"x": 2.0}, 1)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rolling_metrics_match_unbucketed_windows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wh, result = jobs.load_counter_samples(spark, data_dir, "rolling-check", keep_staged=True)
    assert _check_against_naive(wh, _matched_keys(result)) > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_second_load_sees_history_and_first_load_stays(spark, request, tmp_dir, which):
    data_dir = request.getfixturevalue(which)
    samples = read_table_for(spark, data_dir, "counter_samples")
    spec = cat.compile_catalog(read_table_for(spark, data_dir, "etl_fields"))
    wh = CounterWarehouse(spark, tmp_dir, spec)
    median = exact_median(samples, "arrival_seq")
    first = wh.load(samples.where(F.col("arrival_seq") <= median), load_id=1, keep_staged=True)
    second = wh.load(samples.where(F.col("arrival_seq") > median), load_id=2, keep_staged=True)
    matched = _matched_keys(first, second)
    assert _check_against_naive(wh, matched, context_loads=[1], checked_loads=[1]) > 0
    assert _check_against_naive(wh, matched, context_loads=None, checked_loads=[2]) > 0
    loaded = {r[0]: r[1] for r in wh.read_statuses([samples.schema["arrival_seq"]]).groupBy("load_id").count().collect()}
    assert sum(loaded.values()) == samples.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rollups_match_brute_force(spark, request, which):
    import duckdb

    data_dir = request.getfixturevalue(which)
    _, result = jobs.load_counter_samples(spark, data_dir, "rollup-check", keep_staged=True)
    values = jobs.fact_values(result.facts).cache()
    long = values.toPandas()
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    con.register("v", long)
    hourly = con.execute(
        "select table_name, field_name, server_name, host_name, date_trunc('hour', date_time_key) h, "
        "count(value), avg(value), min(value), max(value) from v where value is not null group by all"
    ).fetchall()
    want = {tuple(r[:5]): r[5:] for r in hourly}
    got = ops.hourly_rollup(values).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.table_name, r.field_name, r.server_name, r.host_name, r.date_time_hour_key)]
        assert r.minutes == w[0] and r.min_value == w[2] and r.max_value == w[3]
        assert math.isclose(r.avg_value, w[1], rel_tol=1e-9, abs_tol=1e-9)

    accuracy = 10000
    for r in ops.daily_percentiles(values, accuracy).collect():
        day = con.execute(
            "select list(value) from v where value is not null and table_name = ? and field_name = ? "
            "and date_trunc('day', date_time_key) = ?",
            [r.table_name, r.field_name, r.date_time_day_key],
        ).fetchone()[0]
        assert len(day) == r.n
        slack = r.n / accuracy + 1
        for q, p in ((0.5, r.p50), (0.95, r.p95)):
            assert sum(x <= p for x in day) >= q * r.n - slack
            assert sum(x < p for x in day) <= q * r.n + slack


def _host(path):
    import re

    m = re.search(r"host_name=([^/]*)", path)
    return m.group(1) or None if m else None


def _brute_force_latest(pairs):
    best = {}
    for path, no, header, values in pairs:
        first = values.split(",")[0].replace('"', "")[:19]
        try:
            ts = dt.datetime.strptime(first, "%m/%d/%Y %H:%M:%S")
        except ValueError:
            continue
        if path not in best or (ts, no) > best[path][0]:
            best[path] = ((ts, no), (path, no, header, values))
    return sorted(v[1] for v in best.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_loads_match_brute_force_pairing(spark, request, tmp_dir, which):
    data_dir = request.getfixturevalue(which)
    lines = [tuple(r) for r in read_table_for(spark, data_dir, "perf_log_lines").collect()]
    pairs = _brute_force_pairs(lines)
    spec = cat.compile_catalog(read_table_for(spark, data_dir, "etl_fields"))
    schema = "log_path string, line_no bigint, host_name string, header string, values string"
    for i, (chosen, job) in enumerate(
        [(pairs, jobs.counter_log_etl), (_brute_force_latest(pairs), jobs.counter_snapshot_etl)]
    ):
        samples = spark.createDataFrame([(p, n, _host(p), h, v) for p, n, h, v in chosen], schema)
        wh = CounterWarehouse(spark, os.path.join(tmp_dir, str(i)), spec)
        want = wh.load(
            jobs.with_arrival_text(samples), load_id=0, ids=jobs.LOG_IDS, order=jobs.LOG_ORDER
        ).statuses
        cols = ["log_path", "line_no", "status"]
        got = sorted(tuple(r) for r in job(spark, data_dir).select(*cols).collect())
        assert got == sorted(tuple(r) for r in want.select(*cols).collect())
        assert len(got) == len(chosen)


@pytest.mark.parametrize(
    "job,query",
    [
        (jobs.counter_outages, sql.COUNTER_OUTAGES_SQL),
        (jobs.counter_log_etl, sql.COUNTER_LOG_ETL_SQL),
        (jobs.counter_log_backfill, sql.COUNTER_LOG_BACKFILL_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_outages_and_log_loads_match_reference_sql(spark, odd, job, query):
    assert assert_same_rows(job(spark, odd), query, odd) > 0


def test_loads_leave_no_staged_files(spark, sf001):
    root = spark.conf.get("spark.checkpoint.dir")
    jobs.counter_etl(spark, sf001).count()
    staged = os.path.join(root, "tally", "counter-load")
    before = set(os.listdir(staged))
    jobs.counter_etl(spark, sf001).count()
    assert set(os.listdir(staged)) == before


def test_tasks_that_sort_staged_rows_read_little(spark):
    staging = Staging(spark, "test")
    rows = staging.keep(spark.range(0, 1_000_000, 1, 1).select(F.rand(1).alias("x")), group_bytes=1 << 20)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with small_scans(spark, 1 << 20):
        most = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    staging.close()
    assert most < 400_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_trailing_copies_and_empty_tables_need_no_second_read(spark, tmp_dir):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    rows = spark.range(5).select((F.col("id") * 30).alias("t"))
    copies = with_trailing_copies(rows, F.col("t"), 20, 60)
    assert "Union" not in plan(copies)
    got = sorted(tuple(r) for r in copies.select("t", "_bucket", "_copy").collect())
    assert got == [(0, 0, False), (30, 0, False), (60, 1, False), (90, 1, False), (120, 2, False)]
    late = with_trailing_copies(rows.where("t = 30"), F.col("t"), 30, 60).select("_bucket", "_copy")
    assert sorted(tuple(r) for r in late.collect()) == [(0, False), (1, True)]
    stored = read_or_empty(spark, os.path.join(tmp_dir, "absent"), rows.schema)
    assert "Join" not in plan(rows.join(stored, "t", "left_anti"))


def test_shuffles_of_a_load_grow_with_its_samples(spark, tmp_dir, monkeypatch):
    """However few shuffle partitions a session has, one task must not sort a share of all samples."""
    monkeypatch.setattr("tally.sources.warehouse.SORTED_ROWS", 10)
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        spec = cat.compile_catalog(spark.createDataFrame(CATALOG, schemas.ETL_FIELDS))
        rows = [_values(f"01/31/2024 {m // 60:02}:{m % 60:02}:00", m, 1, 1) for m in range(100)]
        result = CounterWarehouse(spark, tmp_dir, spec).load(_samples(spark, rows), load_id=0, keep_staged=True)
        assert len(result.arrivals.inputFiles()) > 5
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
        result.discard()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_lines_are_numbered_without_a_shuffle(spark):
    """Made-up lines of one file, too many to broadcast, and the few offsets of its splits."""
    staging, name = Staging(spark, "test"), "spark.sql.autoBroadcastJoinThreshold"
    lines = spark.range(20_000).select(F.lit("a.csv").alias("log_path"), F.lit(0).alias("_split"), F.sha2(F.col("id").cast("string"), 256).alias("line"))
    before = spark.conf.get(name)
    spark.conf.set(name, "100000")
    try:
        plan = number_lines(lines, staging.keep)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
        staging.close()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
