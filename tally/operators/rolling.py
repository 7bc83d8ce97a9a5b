"""Derived metrics over a trailing time window, evaluated with bounded partitions.

A window "per server and host over the last 610 minutes" is, naively, a
Spark window partitioned by (server, host) - one task would then sort every
row a busy host ever produced.  Instead rows are cut into time buckets of at
least the lookback's length, and each bucket also receives a copy of the
previous bucket's rows that lie within the lookback of its start.  Every
frame ``[t - lookback, t]`` then lies inside one bucket (originals plus
copies), the window is partitioned by (server, host, bucket), and only the
originals are kept.  Fact rows are unique per (minute, server, host), so a
host-day bucket holds at most 1440 rows plus its copied tail, however much
data there is.  Fleet-wide sums, counts, averages, minima and maxima are
aggregated by minute first, so their buckets are as small.  Other fleet-wide
aggregates, such as an approximate percentile, have no parts to merge: their buckets hold two
lookbacks of the fleet's rows.

A value that cannot be computed, such as a division by zero, is NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tally.functions.formulas import replace_aggregates
from tally.operators.catalog import CatalogSpec, Derived
from tally.session import null_on_error

DEFAULT_LOOKBACK_MINUTES = 610
DAY_SECONDS = 86_400
HOST_KEYS = ["server_name", "host_name"]
#: Parts by minute from which a fleet-wide aggregate is merged.
MINUTE_PARTS = {
    "sum": ["sum"], "count": ["count"], "min": ["min"], "max": ["max"], "avg": ["sum", "count"], "mean": ["sum", "count"],
}


def with_trailing_copies(
    df: DataFrame, seconds: Column, lookback_s: int, bucket_s: int
) -> DataFrame:
    """Rows tagged with ``_bucket``, plus copies (``_copy``) of each bucket's tail in the next one."""
    if lookback_s > bucket_s:
        raise ValueError("the bucket must be at least as long as the lookback")
    timed = df.withColumn("_secs", seconds)
    bucket = F.floor(F.col("_secs") / F.lit(bucket_s))
    place = lambda at, copy: F.struct(at.alias("_bucket"), F.lit(copy).alias("_copy"))
    in_tail = F.col("_secs") - bucket * F.lit(bucket_s) >= F.lit(bucket_s - lookback_s)
    both = F.array(place(bucket, False), place(bucket + F.lit(1), True))
    return timed.select("*", F.inline(F.when(in_tail, both).otherwise(F.array(place(bucket, False)))))


def _host_value(d: Derived, lookback_s: int) -> Column:
    host = f"PARTITION BY {', '.join(HOST_KEYS)}, _bucket ORDER BY _secs"
    if d.kind == "window":
        frame = f"({host} RANGE BETWEEN {lookback_s}L PRECEDING AND CURRENT ROW)"
        return F.expr(replace_aggregates(d.formula, lambda name, rest: f"{name}{rest} OVER {frame}"))
    if d.kind == "delta":
        w = Window.partitionBy(*HOST_KEYS, "_bucket").orderBy("_secs")
        expr = F.expr(d.formula)
        return expr - F.last(expr).over(w.rangeBetween(-lookback_s, -1))
    raise ValueError(d.kind)


def _with_fleet_values(rows: DataFrame, fleet: list[Derived], lookback_s: int) -> DataFrame:
    """Add the fleet's values to rows that have ``_secs``.

    Sums, counts, averages, minima and maxima are first aggregated by minute, so their
    window holds one row per minute however many hosts report.
    """
    frame = f"(PARTITION BY _bucket ORDER BY _secs RANGE BETWEEN {lookback_s}L PRECEDING AND CURRENT ROW)"
    parts: dict[str, Column] = {}
    merged: dict[str, Column] = {}
    whole: dict[str, Column] = {}

    def place(name: str, rest: str) -> str:
        column = f"_fleet_{len(merged) + len(whole)}"
        if name not in MINUTE_PARTS or "distinct" in rest.lower():
            whole[column] = F.expr(f"{name}{rest} OVER {frame}")
            return column
        for part in MINUTE_PARTS[name]:
            parts[f"{column}_{part}"] = F.expr(f"{part}{rest}")
        over = [
            F.expr(f"{part if part in ('min', 'max') else 'sum'}({column}_{part}) OVER {frame}")
            for part in MINUTE_PARTS[name]
        ]
        merged[column] = over[0] if len(over) == 1 else F.try_divide(*over)
        return column

    formulas = {d.name: replace_aggregates(d.formula, place) for d in fleet}
    if whole:
        bucketed = with_trailing_copies(rows, F.col("_secs"), lookback_s, lookback_s)
        rows = bucketed.withColumns(whole).where(~F.col("_copy")).drop("_bucket", "_copy")
    if merged:
        minutes = rows.groupBy("_secs").agg(*[part.alias(c) for c, part in parts.items()])
        bucketed = with_trailing_copies(minutes, F.col("_secs"), lookback_s, max(DAY_SECONDS, lookback_s))
        values = bucketed.withColumns(merged).where(~F.col("_copy")).select("_secs", *merged)
        rows = rows.join(values, "_secs")
    return rows.withColumns({name: F.expr(f) for name, f in formulas.items()}).drop(*merged, *whole)


def usable_formulas(spark: SparkSession, spec: CatalogSpec) -> tuple[CatalogSpec, list[tuple[str, Derived, str]]]:
    """The catalog with NULL for each formula that Spark cannot evaluate, and those formulas with the reason.

    The formulas of a table are planned over an empty table with its columns, and one by one if that fails.
    """

    def problem(table: str, derived: list[Derived]) -> str | None:
        columns = ["date_time_key timestamp", "server_name string", "host_name string", *(f"{c} double" for c in spec.fields[table])]
        rows = spark.createDataFrame([], ", ".join([*columns, "_matched array<string>"]))
        try:
            derive(rows, replace(spec, derived={table: derived}), table)
        except (AnalysisException, ValueError) as reason:
            return str(reason).partition("\n")[0]
        return None

    unusable = []
    usable = dict(spec.derived)
    for table, derived in spec.derived.items():
        if derived and problem(table, derived):
            reasons = [(d, problem(table, [d])) for d in derived]
            unusable += [(table, d, reason) for d, reason in reasons if reason]
            usable[table] = [replace(d, formula="CAST(NULL AS DOUBLE)", kind="scalar") if reason else d for d, reason in reasons]
    return replace(spec, derived=usable), unusable


def derive(
    rows: DataFrame,
    spec: CatalogSpec,
    table: str,
    history: DataFrame | None = None,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
) -> DataFrame:
    """Add the table's derived columns to new fact rows.

    ``rows`` are the new wide rows with ``_matched`` (the sample's matched
    field names); ``history`` are stored rows of the same table that serve as
    window context only and are never returned or changed.  A derived value is
    set only when its own counter matched.
    """
    with null_on_error(rows.sparkSession):
        return _derive(rows, spec, table, history, lookback_minutes)


def _derive(
    rows: DataFrame,
    spec: CatalogSpec,
    table: str,
    history: DataFrame | None,
    lookback_minutes: int,
) -> DataFrame:
    derived = spec.derived[table]
    keep = [c for c in rows.columns if c != "_matched"]
    if not derived:
        return rows.select(*keep)
    lookback_s = lookback_minutes * 60
    # whether the sample had the derived value's own counter; a flag each, as windows sort and shuffle these rows
    flags = {d.name: f"_has_{i}" for i, d in enumerate(derived)}
    has = [F.array_contains("_matched", d.source_field).alias(flags[d.name]) for d in derived]
    ctx = rows.select(*keep, *has, F.lit(True).alias("_new"))
    if history is not None:
        hist = history.select(
            *[F.col(c) for c in keep],
            *[F.lit(False).alias(flag) for flag in flags.values()],
            F.lit(False).alias("_new"),
        )
        ctx = ctx.unionByName(hist)
    seconds = F.unix_seconds(F.col("date_time_key"))
    out = ctx
    host = [d for d in derived if d.kind in ("window", "delta")]
    if host:
        bucketed = with_trailing_copies(out, seconds, lookback_s, max(DAY_SECONDS, lookback_s))
        bucketed = bucketed.withColumns({d.name: _host_value(d, lookback_s) for d in host})
        out = bucketed.where(~F.col("_copy")).drop("_secs", "_bucket", "_copy")
    fleet = [d for d in derived if d.kind == "fleet"]
    if fleet:
        out = _with_fleet_values(out.withColumn("_secs", seconds), fleet, lookback_s).drop("_secs")
    scalar = [d for d in derived if d.kind == "scalar"]
    if scalar:
        out = out.withColumns({d.name: F.expr(d.formula) for d in scalar})
    out = out.where(F.col("_new"))
    values = [
        F.when(F.col(flags[d.name]), F.col(d.name))
        .cast("double")
        .alias(d.name)
        for d in derived
    ]
    return out.select(*keep, *values)


def history_days(days: Iterable[str], lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES) -> list[str]:
    """Day labels whose stored rows can fall into the lookback of rows on ``days``."""
    back = -(-lookback_minutes // 1440)
    out = set()
    for d in days:
        day = dt.date.fromisoformat(d)
        for k in range(min(back + 1, day.toordinal())):  # dates begin with 0001-01-01
            out.add((day - dt.timedelta(days=k)).isoformat())
    return sorted(out)
