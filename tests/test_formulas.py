"""Catalog formulas, large catalogs and lasting star schemas, over small samples made up here."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tally import schemas
from tally.functions.formulas import replace_aggregates
from tally.operators import catalog as cat
from tally.operators import counters as ops
from tally.operators.stats import exact_median
from tally.plans import counters as jobs
from tally.sources.warehouse import CounterWarehouse

HEADER = '"Time","\\\\S\\Q\\Jobs","\\\\S\\Q\\Rate"'
FORMULAS = [
    ("spread", "max(jobs) - min(jobs)", "window"),
    ("ratio", "sum(jobs) / sum(rate)", "window"),
    ("share", "jobs / rate", "scalar"),
    ("fleet_spread", "max(jobs) - min(jobs)", "fleet"),
    ("fleet_ratio", "sum(jobs) / sum(rate)", "fleet"),
    ("fleet_avg", "avg(jobs)", "fleet"),
    ("fleet_busy", "count(jobs) filter (where jobs > 4)", "fleet"),
    ("fleet_distance", "jobs - max_by(jobs, rate)", "fleet"),
]


def _samples(spark, rows):
    data = [(i, host, HEADER, f'"{ts}","{a}","{b}"') for i, (host, ts, a, b) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.COUNTER_SAMPLES)


def _catalog(spark, extra=()):
    rows = [("q", "Q/Jobs", "jobs", name, formula, kind) for name, formula, kind in FORMULAS]
    return spark.createDataFrame([*rows, ("q", "Q/Rate", "rate", None, None, None), *extra], schemas.ETL_FIELDS)


def test_replacing_aggregates_keeps_the_rest():
    def window(name, rest):
        return f"{name}{rest} OVER w"

    assert replace_aggregates("max(x) - min((x + 1))", window) == "max(x) OVER w - min((x + 1)) OVER w"
    assert replace_aggregates("x / Sum (x) filter (where y = ')')", window) == "x / sum (x) filter (where y = ')') OVER w"
    assert replace_aggregates("other(x)", window) == "other(x) OVER w"
    with pytest.raises(ValueError, match="open bracket"):
        replace_aggregates("sum(x", window)


def test_formulas_of_several_aggregates(spark, tmp_dir):
    wh = CounterWarehouse(spark, tmp_dir, cat.compile_catalog(_catalog(spark)))
    rows = [
        ("a", "01/01/0001 00:00:00", 1, 0),
        ("a", "01/31/2024 00:00:00", 2, 0),
        ("b", "01/31/2024 00:00:00", 8, 4),
        ("a", "01/31/2024 10:10:00", 5, 1),
        ("b", "01/31/2024 10:11:00", 3, 2),
    ]
    assert {r.status for r in wh.load(_samples(spark, rows), load_id=1).statuses.collect()} == {"ok"}
    names = [name for name, _, _ in FORMULAS]
    facts = wh.read_facts("q").orderBy("date_time_key", "host_name").select(*names)
    assert [tuple(r) for r in facts.collect()] == [
        (0, None, None, 0, None, 1, 0, 0),
        (0, None, None, 6, 2.5, 5, 1, -6),
        (0, 2, 2, 6, 2.5, 5, 1, 0),
        (3, 7, 5, 6, 3, 5, 2, -3),
        (0, 1.5, 1.5, 2, 8 / 3, 4, 1, 0),
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_unusable_formulas_cost_only_their_column(spark, tmp_dir):
    bad = [
        ("q", "Q/Rate", "rate", "no_column", "avg(missing)", "window"),
        ("q", "Q/Jobs", "jobs", "no_syntax", "max(jobs", "window"),
        ("q", "Q/Jobs", "jobs", "no_frame", "count(distinct jobs)", "window"),
        ("q", "Q/Jobs", "jobs", "distinct_share", "approx_count_distinct(jobs) / count(jobs)", "window"),
    ]
    rows = [("a", "01/31/2024 00:00:00", 2, 1), ("a", "01/31/2024 00:01:00", 2, 1), ("a", "x", 2, 1)]
    results = []
    for name, extra in (("with", bad), ("without", [])):
        wh = CounterWarehouse(spark, f"{tmp_dir}/{name}", cat.compile_catalog(_catalog(spark, extra)))
        statuses = sorted(wh.load(_samples(spark, rows), load_id=1).statuses.collect())
        results.append((statuses, sorted(wh.read_facts("q").select("date_time_key", *(n for n, _, _ in FORMULAS)).collect())))
        if extra:
            facts = wh.read_facts("q").orderBy("date_time_key").select("no_column", "no_syntax", "no_frame", "distinct_share")
            assert [tuple(r) for r in facts.collect()] == [(None, None, None, 1), (None, None, None, 0.5)]
            errors = [(r.error_code, r.error_message.split('"')[1]) for r in wh.read_errors().collect()]
            assert sorted(errors)[:3] == [("bad_formula", f"q.{n}") for n in ("no_column", "no_frame", "no_syntax")]
            assert [code for code, _ in sorted(errors)[3:]] == ["bad_timestamp"]
    assert results[0] == results[1]


def test_formula_values_keep_rows_without_a_value(spark, sf001):
    wanted = [("srv_cpu", "busy_pct", "twice", "busy_pct * 2", "scalar"), ("srv_cpu", "busy_pct", "lost", "avg(missing)", "window")]
    got = jobs.formula_values(spark, sf001, wanted).toPandas()
    values = jobs.counter_fact_rows(spark, sf001).where("table_name = 'srv_cpu' and field_name = 'busy_pct'").toPandas()
    assert got[got.field_agg_name == "lost"].value.isna().all() and (got.field_agg_name == "lost").sum() == len(values) > 0
    assert sorted(got[got.field_agg_name == "twice"].value.dropna()) == sorted(2 * values.value.dropna())


def test_large_catalog_loads(spark, tmp_dir):
    aliases = [("q", f"Q/Alias {i}", "rate", None, None, None) for i in range(20_000)]
    wh = CounterWarehouse(spark, tmp_dir, cat.compile_catalog(_catalog(spark, aliases)))
    header = HEADER.replace("Rate", "Alias 19999")
    samples = _samples(spark, [("a", "01/31/2024 00:00:00", 2, 7)]).withColumn("header", F.lit(header))
    wh.load(samples, load_id=1)
    assert [tuple(r) for r in wh.read_facts("q").select("jobs", "rate").collect()] == [(2, 7)]


def test_samples_are_not_shuffled_by_header(spark):
    samples = _samples(spark, [("a", "01/31/2024 00:00:00", 2, 7)])
    parsed = ops.match_samples(ops.parse_samples(samples, cat.compile_catalog(_catalog(spark))))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_loads_add_to_a_lasting_star_schema(spark, sf001, tmp_dir):
    first = jobs.counter_etl(spark, sf001, tmp_dir, load_id=1)
    loaded = first.where("status = 'ok'").count()
    second = jobs.counter_etl(spark, sf001, tmp_dir, load_id=2)
    stored = {r.status: r["count"] for r in second.groupBy("status").count().collect()}
    assert loaded and stored["duplicate key"] >= loaded - stored.get("ok", 0)
    # What loads again has no counter that the catalog knows, so that nothing is stored twice.
    wh = CounterWarehouse(spark, tmp_dir, jobs._spec(spark, sf001))
    for table in wh.spec.tables:
        assert wh.read_facts(table).where("load_id = 2").isEmpty()


@pytest.mark.parametrize("accuracy", [10, 100_000])
def test_median_is_exact(spark, accuracy):
    rng = random.Random(3)
    for values in ([5], [1, 2], [7] * 50 + [1], [rng.randrange(400) for _ in range(1000)], [rng.random() for _ in range(777)]):
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
        assert exact_median(df, "x", accuracy) == statistics.median(values)
    assert exact_median(df.limit(0), "x") is None
