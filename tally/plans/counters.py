"""Counter jobs: each reads the sample, log and catalog tables from a data folder.

Jobs that load write a fresh star schema under the session's shared
checkpoint folder (``spark.checkpoint.dir``), unless they are given a lasting
one, and return what the load stored;
the others build the same plan lazily and return one of its pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import counters as fx
from tally.operators import catalog as cat
from tally.operators import counters as ops
from tally.operators.outages import counter_outages as find_outages
from tally.operators.stats import exact_median
from tally.session import prepare, scratch_dir, spread
from tally.sources.logs import LOG_IDS, LOG_ORDER, latest_samples, read_counter_logs, with_arrival_text
from tally.sources.tables import read_table
from tally.sources.warehouse import CounterWarehouse, LoadResult


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "counter_samples")


def _spread_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples, dealt over the cluster's cores for a load that parses them."""
    return spread(_samples(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "etl_fields")


def _spec(spark: SparkSession, data_dir: str) -> cat.CatalogSpec:
    return cat.compile_catalog(_catalog(spark, data_dir))


def _log_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_counter_logs(read_table(prepare(spark), data_dir, "perf_log_lines"))


def _warehouse(spark: SparkSession, data_dir: str, purpose: str, root: str | None = None) -> CounterWarehouse:
    spec = _spec(spark, data_dir)
    return CounterWarehouse(spark, root or scratch_dir(spark, purpose), spec)


def load_counter_samples(
    spark: SparkSession, data_dir: str, purpose: str, keep_staged: bool = False
) -> tuple[CounterWarehouse, LoadResult]:
    """Load the whole sample table into a fresh star schema."""
    wh = _warehouse(spark, data_dir, purpose)
    return wh, wh.load(_spread_samples(spark, data_dir), load_id=0, keep_staged=keep_staged)


# loads
def counter_etl(spark: SparkSession, data_dir: str, root: str | None = None, load_id: int = 0) -> DataFrame:
    """Load every sample; one status per sample.

    With ``root`` the load adds to the star schema stored there, which other loads, each
    with an id of its own, may have filled before.  Repeating an id replays that load.
    """
    wh = _warehouse(spark, data_dir, "counter_etl", root)
    return wh.load(_spread_samples(spark, data_dir), load_id).statuses


def counter_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every line of the raw log files, each with its own file's header."""
    wh = _warehouse(spark, data_dir, "counter_log_etl")
    samples = with_arrival_text(_log_samples(spark, data_dir))
    return wh.load(samples, load_id=0, ids=LOG_IDS, order=LOG_ORDER).statuses


def counter_log_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load each log's newest line, then every line, into one star schema; the second load's status per line.

    This completes a schema that a collector has fed with newest lines only.  Lines it has stored are duplicates.
    """
    wh = _warehouse(spark, data_dir, "counter_log_backfill", root)
    samples = _log_samples(spark, data_dir)
    for load_id, chosen in enumerate([latest_samples(samples), samples]):
        result = wh.load(with_arrival_text(chosen), load_id, ids=LOG_IDS, order=LOG_ORDER)
    return result.statuses


def counter_snapshot_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the newest line of each log, as a per-run collector would."""
    wh = _warehouse(spark, data_dir, "counter_snapshot_etl")
    samples = with_arrival_text(latest_samples(_log_samples(spark, data_dir)))
    statuses = wh.load(samples, load_id=0, ids=LOG_IDS, order=LOG_ORDER).statuses
    return statuses.select("log_path", "line_no", "status")


def incremental_counter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads split at the median arrival; derived values as stored afterwards."""
    wh = _warehouse(spark, data_dir, "incremental_counter_load")
    samples = _spread_samples(spark, data_dir)
    median = exact_median(samples, "arrival_seq")
    wh.load(samples.where(F.col("arrival_seq") <= F.lit(median)), load_id=1)
    wh.load(samples.where(F.col("arrival_seq") > F.lit(median)), load_id=2)
    return wh.derived_rows(cat.KINDS)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute dimension rows the load adds."""
    wh, _ = load_counter_samples(spark, data_dir, "time_dimension")
    return wh.read_time()


def host_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """(server, host) pairs the load adds, including those of rejected duplicates."""
    wh, _ = load_counter_samples(spark, data_dir, "host_dimension")
    return wh.read_hosts()


def counter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error log rows of quarantined samples."""
    wh, _ = load_counter_samples(spark, data_dir, "counter_errors")
    return wh.read_errors().where(F.col("error_code").isin(*ops.QUARANTINED)).drop("load_id")


def fact_values(facts: DataFrame) -> DataFrame:
    """New fact rows in long form: one row per matched metric (a text NULL gives NULL)."""
    return facts.select(
        "table_name",
        "date_time_key",
        "server_name",
        "host_name",
        F.explode("metrics").alias("field_name", "value"),
    )


def counter_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric values the load writes into the fact tables, in long form."""
    _, result = load_counter_samples(spark, data_dir, "counter_fact_rows", keep_staged=True)
    return fact_values(result.facts)


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-host derived metrics (scalar, window and delta kinds)."""
    wh, _ = load_counter_samples(spark, data_dir, "rolling_metrics")
    return wh.derived_rows(("scalar", "window", "delta"))


def fleet_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fleet-wide derived metrics."""
    wh, _ = load_counter_samples(spark, data_dir, "fleet_rolling_metrics")
    return wh.derived_rows(("fleet",))


def formula_values(
    spark: SparkSession, data_dir: str, formulas: Sequence[tuple[str, str, str, str, str]], purpose: str = "formula_values"
) -> DataFrame:
    """Load every sample with other derived columns than the catalog's, and return what was stored in them.

    Each of ``formulas`` names a table, the metric whose samples get the value, the derived column, its
    formula and its kind.  A row stands for each stored fact row that has the metric, with NULL where
    the formula gives none.
    """
    columns = ["table_name", "field_name", "field_agg_name", "field_agg_formula", "field_agg_kind"]
    wanted = spark.createDataFrame(list(formulas), ", ".join(f"{c} string" for c in columns))
    catalog = _catalog(spark, data_dir).select("field_description", "table_name", "field_name").join(wanted, columns[:2], "left")
    wh = CounterWarehouse(spark, scratch_dir(spark, purpose), cat.compile_catalog(catalog))
    facts = wh.load(_spread_samples(spark, data_dir), load_id=0, keep_staged=True).facts
    held = facts.select(*ops.FACT_KEYS, F.explode(F.map_keys("metrics")).alias("field_name"))
    asked = held.join(wanted.select("table_name", "field_name", "field_agg_name"), ["table_name", "field_name"])
    keys = [*ops.FACT_KEYS, "field_agg_name"]
    return asked.select(*keys).join(wh.derived_rows(cat.KINDS), keys, "left")


def counter_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count, average, minimum and maximum of every loaded metric per host."""
    wh, _ = load_counter_samples(spark, data_dir, "counter_hourly_rollup")
    return ops.hourly_rollup(wh.metric_rows())


def counter_daily_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th percentile of each metric over the fleet."""
    wh, _ = load_counter_samples(spark, data_dir, "counter_daily_percentiles")
    return ops.daily_percentiles(wh.metric_rows(), accuracy)


# lazy pieces of the load plan
def _plan(spark: SparkSession, data_dir: str, once: bool = False) -> ops.LoadPlan:
    return ops.plan_load(_spread_samples(spark, data_dir) if once else _samples(spark, data_dir), _spec(spark, data_dir), once=once)


def pivot_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loadable sample's matched counters as one map per target table."""
    return ops.pivot_counters(_plan(spark, data_dir).candidates)


def reject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival per fact key and the number of later samples rejected."""
    winners = _plan(spark, data_dir).winners
    return winners.select(*ops.FACT_KEYS, "arrival_seq", "rejected")


def ingest_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load outcome counts per server and host."""
    plan = _plan(spark, data_dir, once=True)
    ident = plan.matched.select("arrival_seq", "server_name", F.col("host_key").alias("host_name"))
    joined = plan.statuses.join(ident, "arrival_seq")
    return joined.groupBy("server_name", "host_name", "status").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("arrival_seq").alias("first_arrival"),
        F.max("arrival_seq").alias("last_arrival"),
    )


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches longer than the lookback in which a server stored no counters, with the samples that failed in them."""
    return find_outages(_plan(spark, data_dir).matched)


def clean_counter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and value lines normalised the way a collector prepares them for loading."""
    return ops.clean_counter_lines(_samples(spark, data_dir))


def parse_counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed header and value parts and whether their counts agree."""
    parsed = ops.parse_samples(_samples(spark, data_dir))
    return parsed.select("arrival_seq", "header_parts", "value_parts", "arity_ok")


def sample_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server and host of each sample."""
    parsed = ops.parse_samples(_samples(spark, data_dir))
    return parsed.select("arrival_seq", "server_name", F.col("host_key").alias("host_name"))


def zip_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per counter of every sample whose counts agree."""
    return ops.zip_counters(ops.parse_samples(_samples(spark, data_dir)))


def sample_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute key, coarser keys and labels of each sample."""
    samples = _samples(spark, data_dir)
    minute = fx.sample_minute(fx.value_parts("values"))
    return samples.select("arrival_seq", minute.alias("_m")).select(
        "arrival_seq", *fx.time_keys("_m"), *fx.time_labels("_m")
    )


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's counters mapped to catalog tables and columns."""
    matched = ops.match_samples(ops.parse_samples(_samples(spark, data_dir), _spec(spark, data_dir)))
    return ops.match_catalog(matched)


def read_counter_log_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the raw log files, each line with its own file's header."""
    return _log_samples(spark, data_dir)


def latest_counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest readable sample of each log."""
    return latest_samples(_log_samples(spark, data_dir))


# catalog
def target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact tables the catalog defines with their column counts."""
    return cat.target_tables(_catalog(spark, data_dir))


def derived_field_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows defining a derived column."""
    return cat.derived_field_specs(_catalog(spark, data_dir))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems found in the catalog before a load."""
    return cat.validate_catalog(_catalog(spark, data_dir))
