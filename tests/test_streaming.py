"""Stream jobs: several micro-batches, restarts from the checkpoint and batch replays."""

import os

import pytest
from pyspark.sql import functions as F

from tally import schemas
from tally.operators import web as web_ops
from tally.operators.catalog import compile_catalog
from tally.plans import counters, counters_sql, revenue, web
from tally.sources.tables import read_table
from tally.sources.warehouse import CounterWarehouse
from tally.streaming import jobs
from tally.streaming.arrivals import equal_ends, run_in_order
from tally.streaming.runner import read_batches, stream_folder, write_batch

from .compare import _norm, assert_same_rows


def _rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def _write_parts(df, folder, bounds, column):
    """Write ``df`` as one Parquet file per range of ``column`` (NULLs join the last part)."""
    lo = None
    for i, hi in enumerate([*bounds, None]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) > F.lit(lo))
        if hi is not None:
            part = part.where(F.col(column) <= F.lit(hi))
        elif lo is not None:
            part = df.where((F.col(column) > F.lit(lo)) | F.col(column).isNull())
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        lo = hi


def _move_parts(src, dst, names):
    """Publish the named parts' files into the streamed folder, as an uploader would."""
    os.makedirs(dst, exist_ok=True)
    for name in names:
        for f in sorted(os.listdir(os.path.join(src, name))):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, name, f), os.path.join(dst, f"{name}-{f}"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monthly_revenue_across_batches_and_restart(spark, request, tmp_dir, which):
    data_dir = request.getfixturevalue(which)
    payments = read_table(spark, data_dir, "game_payments")
    staged, live, state = (os.path.join(tmp_dir, x) for x in ("staged", "live", "state"))
    _write_parts(payments, staged, ["2021-06-30", "2022-06-30"], "payment_date")
    _move_parts(staged, live, ["part0", "part1"])

    def run():
        stream = stream_folder(spark, live, schemas.GAME_PAYMENTS, max_files_per_trigger=1)
        return jobs.monthly_revenue_stream(spark, stream, state)

    first = run()
    assert first.agg(F.sum("payment_count")).first()[0] < payments.count()
    _move_parts(staged, live, ["part2"])  # late rows for any month arrive after a restart
    final = run()
    assert _rows(final) == _rows(revenue.monthly_revenue(spark, data_dir), final.columns)


def test_batch_replay_replaces_its_own_rows(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    path = os.path.join(tmp_dir, "partials")
    write_batch(df, path, 0)
    write_batch(df, path, 1)
    write_batch(df, path, 1)
    assert read_batches(spark, path, df.schema).count() == 4


def test_clickstream_batches_are_not_cached(spark, sf001, tmp_dir, monkeypatch):
    """Tasks read file splits, not the unpacked rows of a cached batch."""
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before, held = set(cached().keySet()), []

    def write(rows, path, batch_id):
        write_batch(rows, path, batch_id)
        held.extend(set(cached().keySet()) - before)

    monkeypatch.setattr(jobs, "write_batch", write)
    jobs.stream_session_segments(spark, sf001, tmp_dir)
    assert held == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clickstream_streams_equal_batch_reports(spark, request, tmp_dir, which):
    data_dir = request.getfixturevalue(which)
    events = read_table(spark, data_dir, "web_events")
    staged, live, state = (os.path.join(tmp_dir, x) for x in ("staged", "live", "state"))
    # arrival order unrelated to event time: split on the user id text
    _write_parts(events, staged, ["4", "8"], "user_pseudo_id")
    _move_parts(staged, live, ["part2"])

    def run():
        stream = stream_folder(spark, live, schemas.WEB_EVENTS, max_files_per_trigger=1)
        return jobs.clickstream_stream(spark, stream, state)

    run()
    _move_parts(staged, live, ["part0", "part1"])
    segments, pages = run()
    want = web.session_segments(spark, data_dir)
    assert _rows(segments) == _rows(want, segments.columns)
    report = web_ops.report_from_parts(segments, pages)
    want_report = web.landing_page_report(spark, data_dir)
    assert _rows(report) == _rows(want_report, report.columns)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counter_stream_equals_whole_load(spark, request, tmp_dir, which):
    data_dir = request.getfixturevalue(which)
    samples = read_table(spark, data_dir, "counter_samples")
    staged, live, state = (os.path.join(tmp_dir, x) for x in ("staged", "live", "state"))
    lo, hi = samples.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
    step = (hi - lo) // 3
    _write_parts(samples, staged, [lo + step, lo + 2 * step], "arrival_seq")
    spec = compile_catalog(read_table(spark, data_dir, "etl_fields"))
    wh = CounterWarehouse(spark, os.path.join(state, "warehouse"), spec)
    for part in ["part0", "part1", "part2"]:
        _move_parts(staged, live, [part])
        stream = stream_folder(spark, live, schemas.COUNTER_SAMPLES)
        statuses = jobs.counter_ingest_stream(stream, wh, state)
    loads = wh.read_statuses([samples.schema["arrival_seq"]]).groupBy("load_id").count().collect()
    assert sorted(r[0] for r in loads) == [0, 1, 2], loads
    whole = counters.counter_etl(spark, data_dir)
    assert _rows(statuses) == _rows(whole, statuses.columns)
    facts = wh.read_facts(spec.tables[0]).count()
    wh.load(stream_source_batch(spark, live), load_id=1)  # replay of an already committed batch id
    assert wh.read_facts(spec.tables[0]).count() == facts
    replayed = wh.read_statuses([samples.schema["arrival_seq"]]).select("arrival_seq", "status")
    assert _rows(replayed) == _rows(whole, statuses.columns)


def stream_source_batch(spark, live):
    """The rows the second micro-batch held, read back as a static DataFrame."""
    files = sorted(f for f in os.listdir(live) if f.startswith("part1-"))
    return spark.read.schema(schemas.COUNTER_SAMPLES).parquet(*[os.path.join(live, f) for f in files])


@pytest.mark.parametrize("partitioned", [False, True])
def test_streams_read_tables_stored_as_folders_and_resume(spark, sf001, tmp_dir, partitioned):
    events = read_table(spark, sf001, "web_events")

    def add(first, end):
        part = events.where(f"table_suffix >= '{first}' and table_suffix < '{end}'").repartition(3)
        writer = part.write.mode("append")
        (writer.partitionBy("table_suffix") if partitioned else writer).parquet(f"{tmp_dir}/web_events.parquet")

    add("20210601", "20210701")
    before = jobs.stream_session_segments(spark, tmp_dir, f"{tmp_dir}/state").count()
    add("20210701", "20210801")
    after = jobs.stream_session_segments(spark, tmp_dir, f"{tmp_dir}/state")
    want = web.session_segments(spark, tmp_dir)
    assert 0 < before < after.count()
    assert _rows(after, want.columns) == _rows(want)


def test_batches_in_arrival_order_and_a_replay(spark, sf001):
    steps = jobs.stream_counter_ingest_multi_batch(spark, sf001)
    assert_same_rows(steps, counters_sql.STREAM_MULTI_BATCH_SQL, sf001)


def test_ordered_stream_resumes_after_its_last_batch(spark, tmp_dir):
    table = spark.range(10).withColumnRenamed("id", "n")
    seen = []
    for ends in ([3, 6], [3, 6, 9]):
        run_in_order(table, "n", ends, lambda batch, i: seen.append((i, sorted(r.n for r in batch.collect()))), tmp_dir)
    assert seen == [(0, [0, 1, 2, 3]), (1, [4, 5, 6]), (2, [7, 8, 9])]
    assert equal_ends(table, "n", 4) == [2, 5, 7, 9] and equal_ends(table.limit(0), "n", 4) == []


def test_log_file_stream_resumes_with_the_files_that_are_new(spark, odd, tmp_dir):
    """Each group of files arrives before a further start of the stream; the last start finds nothing new."""
    lines = read_table(spark, odd, "perf_log_lines").orderBy("log_path", "line_no").collect()
    paths = dict(zip("abc", sorted({r.log_path for r in lines})))
    spec = compile_catalog(read_table(spark, odd, "etl_fields"))
    wh = CounterWarehouse(spark, f"{tmp_dir}/warehouse", spec)
    for group in ["c", "ab", ""]:
        for name in group:
            path = f"{tmp_dir}/logs{paths[name]}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w") as file:
                file.writelines(f"{r.line}\n" for r in lines if r.log_path == paths[name])
        counts = jobs.log_file_stream(spark, f"{tmp_dir}/logs", wh, f"{tmp_dir}/state", files_at_once=2)
    assert assert_same_rows(counts, counters_sql.LOG_FACT_SAMPLES_SQL, odd) == wh.stored_keys().count()
