"""The counter star schema on Parquet, and the set-based load into it.

Layout under one root folder::

    facts/<table_name>/label_yyyy_mm_dd=<day>/   one dataset per fact table
    date_time/                                   minute dimension
    host/                                        (server, host) dimension
    etl_errors/load_id=<n>/                      quarantined samples and unusable formulas
    load_status/load_id=<n>/                     one outcome per sample

Parquet has no UPDATE or MERGE, so a load derives everything first and only
appends: new fact rows (with their derived metrics already computed against
stored history), unseen minutes and hosts.  Stored rows are never rewritten.
Errors and statuses are written per ``load_id`` with dynamic partition
overwrite, so replaying a load (for instance a streaming micro-batch after a
failure) replaces its own rows.  Fact rows carry ``load_id`` as well: a replay
treats keys it wrote itself as its own, so it returns the same statuses and
appends nothing twice.  One writer at a time is assumed.

A load parses its samples once and finds the winner of each fact key once.  Both results are
staged in the shared scratch storage, the winners with a column for each fact table, so
each table's write reads only its own values.  The tables, dimensions and logs
are then written at the same time, and the staged files are removed.

A formula of the catalog that Spark cannot evaluate over its table leaves its own column NULL
and one error row per load; everything else loads as it would without it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import schemas
from tally.operators import counters as ops
from tally.operators import rolling
from tally.operators.catalog import CatalogSpec
from tally.session import Staging, null_on_error, small_scans, small_shuffles
from tally.sources.tables import read_or_empty

DAY_PARTITION = "label_yyyy_mm_dd"
#: Tables, dimensions and logs of a load written at the same time.
WRITES_AT_ONCE = 12
#: Samples compress well, so a task that sorts them reads few bytes and rows, and few fact keys when it counts them.
SORTED_BYTES = 8 << 20
SORTED_ROWS = 100_000
COUNTED_ROWS = 500_000
#: Fact rows are a fraction of a sample, and larger tasks write fewer files.
WRITTEN_BYTES = 64 << 20


@dataclass
class LoadResult:
    """Outcome of one load: statuses as stored and, until ``discard``, the fact keys of its samples.

    ``arrivals`` has the first sample of every key that this load's valid samples hold, with its metrics by
    field, the number of others (``rejected``), and the load that had stored the key before, if
    any (``held_by``).
    """

    statuses: DataFrame
    arrivals: DataFrame
    staging: Staging

    @property
    def facts(self) -> DataFrame:
        """The fact rows that this load added, before derived metrics."""
        return self.arrivals.where(F.col("held_by").isNull())

    def discard(self) -> None:
        """Remove the staged files behind ``arrivals``."""
        self.staging.close()


def _replace_load(df: DataFrame, path: str) -> None:
    """Write the rows of one load, in place of those of an earlier attempt."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path)


def _arrivals(staged: DataFrame, table: str, ids: Sequence[str] = ()) -> DataFrame:
    """The first sample of each fact key of one table."""
    own = F.col("won")[table]
    columns = [own["metrics"].alias("metrics"), own["rejected"].alias("rejected"), F.col("held_by")[table].alias("held_by")]
    return staged.where(own.isNotNull()).select(F.lit(table).alias("table_name"), *ops.SAMPLE_KEYS, *ids, *columns)


class CounterWarehouse:
    """Fact tables, dimensions and logs of the counter load under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: CatalogSpec):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec, self.unusable = rolling.usable_formulas(spark, spec)

    # locations and schemas
    def fact_path(self, table: str) -> str:
        return f"{self.root}/facts/{table}"

    @property
    def time_path(self) -> str:
        return f"{self.root}/date_time"

    @property
    def host_path(self) -> str:
        return f"{self.root}/host"

    @property
    def errors_path(self) -> str:
        return f"{self.root}/etl_errors"

    @property
    def status_path(self) -> str:
        return f"{self.root}/load_status"

    def fact_schema(self, table: str) -> T.StructType:
        by_name = {f.name: f for f in schemas.TIME_DIMENSION.fields + schemas.HOST_DIMENSION.fields}
        fields = [by_name[c] for c in ops.KEY_AND_LABEL_COLUMNS]
        fields += [T.StructField(c, T.DoubleType()) for c in self.spec.fact_columns(table)]
        fields.append(T.StructField("load_id", T.LongType()))
        return T.StructType(fields)

    def status_schema(self, ids: Sequence[T.StructField]) -> T.StructType:
        return T.StructType([*ids, T.StructField("status", T.StringType()), T.StructField("load_id", T.LongType())])

    # readers
    def read_facts(self, table: str) -> DataFrame:
        return read_or_empty(self.spark, self.fact_path(table), self.fact_schema(table))

    def read_time(self) -> DataFrame:
        return read_or_empty(self.spark, self.time_path, schemas.TIME_DIMENSION)

    def read_hosts(self) -> DataFrame:
        return read_or_empty(self.spark, self.host_path, schemas.HOST_DIMENSION)

    def read_errors(self) -> DataFrame:
        schema = T.StructType(schemas.ETL_ERRORS.fields + [T.StructField("load_id", T.LongType())])
        return read_or_empty(self.spark, self.errors_path, schema)

    def read_statuses(self, ids: Sequence[T.StructField]) -> DataFrame:
        return read_or_empty(self.spark, self.status_path, self.status_schema(ids))

    def stored_keys(self, days: Sequence[str] | None = None) -> DataFrame:
        """Fact keys (with their load) stored on the given days (default: all), over all tables.

        Duplicate keys can only collide on the same minute, so only the
        batch's own day partitions are read (partition pruning).
        """
        parts = []
        for table in self.spec.tables:
            facts = self.read_facts(table)
            if days is not None:
                facts = facts.where(F.col(DAY_PARTITION).isin(list(days)))
            parts.append(
                facts.select(
                    F.lit(table).alias("table_name"),
                    "date_time_key",
                    "server_name",
                    "host_name",
                    "load_id",
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # the load
    def load(
        self,
        samples: DataFrame,
        load_id: int,
        ids: Sequence[str] = ("arrival_seq",),
        order: Sequence[str] = ("arrival_seq",),
        lookback_minutes: int = rolling.DEFAULT_LOOKBACK_MINUTES,
        keep_staged: bool = False,
    ) -> LoadResult:
        """Load samples; return their statuses as stored.

        ``ids`` identify a sample in the status output; ``order`` is the
        arrival order that decides which of several samples with one fact key
        wins.  With ``keep_staged`` the result's ``arrivals`` can be read until it is discarded.
        """
        staging = Staging(self.spark, "counter-load")
        try:
            result = self._load(samples, load_id, ids, order, lookback_minutes, staging)
        except BaseException:
            staging.close()
            raise
        if not keep_staged:
            result.discard()
        return result

    def _load(
        self, samples: DataFrame, load_id: int, ids: Sequence[str], order: Sequence[str], lookback_minutes: int, staging: Staging
    ) -> LoadResult:
        id_fields = [samples.schema[c] for c in ids]
        order_keys = [c if c in ids else f"_order_{i}" for i, c in enumerate(order)]
        quarantined = F.col("pre_status").isin(*ops.QUARANTINED)
        matched = staging.keep(
            ops.match_samples(ops.parse_samples(samples, self.spec, staging.keep)).select(
                *ids,
                *[F.col(c).alias(k) for c, k in zip(order, order_keys) if k not in ids],
                "date_time_key",
                "server_name",
                "host_key",
                "tables",
                "pre_status",
                "pivot",
                "host_name",
                F.when(quarantined, F.col("header")).alias("header"),
                F.when(quarantined, F.col("values")).alias("values"),
            ),
            group_bytes=SORTED_BYTES,
        )
        loadable = ops.loadable_samples(matched, ids, order_keys)
        days = [r[0] for r in loadable.select(F.date_format("date_time_key", "yyyy-MM-dd")).distinct().collect()]
        tables = self.spec.tables
        stored = self.stored_keys(days).groupBy(*ops.SAMPLE_KEYS).agg(F.collect_list(F.struct("table_name", "load_id")).alias("_held"))
        held_by = [F.get("_held.load_id", F.array_position("_held.table_name", F.lit(t)).cast("int") - 1).alias(t) for t in tables]
        winners = ops.first_arrivals(loadable, ids, tables).join(stored, ops.SAMPLE_KEYS, "left")
        partitions = 1 + matched.count() // SORTED_ROWS
        with small_scans(self.spark, SORTED_BYTES), small_shuffles(self.spark, partitions, SORTED_BYTES):
            staged = staging.keep(winners.select(*ops.SAMPLE_KEYS, *ids, "won", F.struct(*held_by).alias("held_by")))
        mine = [F.col("won")[t].isNotNull() & F.coalesce(F.col("held_by")[t] == load_id, F.lit(True)) for t in tables]
        won = staged.select(*ids, reduce(Column.__add__, [m.cast("int") for m in mine]).alias("n"))
        # a number of partitions given here is kept, where Spark would merge them by their compressed size
        won = won.repartition(1 + staged.count() // COUNTED_ROWS, *ids)

        with_load = lambda df: df.withColumn("load_id", F.lit(load_id).cast("long"))
        writes = [
            lambda table=table: self._write_facts(table, staged, days, with_load, load_id, lookback_minutes) for table in tables
        ]
        minutes = ops.time_rows(loadable).join(self.read_time().select("date_time_key"), "date_time_key", "left_anti")
        hosts = ops.host_rows(loadable).join(self.read_hosts(), ["server_name", "host_name"], "left_anti")
        errors = ops.error_rows(matched).unionByName(self._formula_errors())
        errors, statuses = with_load(errors), with_load(ops.statuses(matched, won, ids))
        writes += [
            lambda: minutes.write.mode("append").parquet(self.time_path),
            lambda: hosts.write.mode("append").parquet(self.host_path),
            lambda: _replace_load(errors, self.errors_path),
            lambda: _replace_load(statuses, self.status_path),
        ]
        # session settings are made here, as threads share them
        shuffles = small_shuffles(self.spark, partitions, WRITTEN_BYTES)
        with null_on_error(self.spark), shuffles, ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            for written in [pool.submit(write) for write in writes]:
                written.result()
        reported = self.read_statuses(id_fields).where(F.col("load_id") == F.lit(load_id))
        arrivals = [_arrivals(staged, table, ids) for table in tables]
        return LoadResult(reported.drop("load_id"), reduce(DataFrame.unionByName, arrivals), staging)

    def _write_facts(
        self, table: str, staged: DataFrame, days: Sequence[str], with_load: Callable[[DataFrame], DataFrame], load_id: int, lookback_minutes: int
    ) -> None:
        """Append one table's new rows with their derived metrics."""
        history = None
        if days and any(d.kind != "scalar" for d in self.spec.derived[table]):
            back = rolling.history_days(days, lookback_minutes)
            history = self.read_facts(table).where(F.col(DAY_PARTITION).isin(back) & (F.col("load_id") != load_id)).drop("load_id")
        facts = _arrivals(staged, table).where(F.col("held_by").isNull())
        derived = rolling.derive(ops.wide_facts(facts, self.spec, table), self.spec, table, history, lookback_minutes)
        # about one file per day when small; AQE splits a large day over tasks
        by_day = ops.with_day(derived).hint("rebalance", DAY_PARTITION)
        out = with_load(ops.with_time_columns(by_day)).select(*self.fact_schema(table).fieldNames())
        out.write.mode("append").partitionBy(DAY_PARTITION).parquet(self.fact_path(table))

    def _formula_errors(self) -> DataFrame:
        rows = [(None, ops.BAD_FORMULA, f'"{table}.{d.name}"|"{d.formula}"|"{reason}"') for table, d, reason in self.unusable]
        found = self.spark.createDataFrame(rows, "host string, error_code string, error_message string")
        return found.select(F.current_timestamp().alias("date_event"), "*")

    # long-form views of what is stored
    def derived_rows(self, kinds: Sequence[str]) -> DataFrame:
        """Every stored derived value of the given kinds, in long form."""
        derived = self.spec.derived
        return self._long_rows("field_agg_name", {t: [d.name for d in derived[t] if d.kind in kinds] for t in derived})

    def metric_rows(self) -> DataFrame:
        """Every stored metric value, in long form."""
        return self._long_rows("field_name", self.spec.fields)

    def _long_rows(self, name: str, columns: dict[str, list[str]]) -> DataFrame:
        schema = f"table_name string, date_time_key timestamp, server_name string, host_name string, {name} string, value double"
        out = self.spark.createDataFrame([], schema)
        for table, cols in columns.items():
            if not cols:
                continue
            entries = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias("value")) for c in cols])
            long = self.read_facts(table).select(
                F.lit(table).alias("table_name"), "date_time_key", "server_name", "host_name", F.inline(entries)
            )
            out = out.unionByName(long.where(F.col("value").isNotNull()))
        return out
