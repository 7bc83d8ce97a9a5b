"""Loading performance-counter samples through the field catalog.

A sample becomes, for every fact table the catalog maps one of its counters
to, one wide row keyed by (minute, server, host).  Its outcome is the first
that applies of:

=============================================  =====================================
``incorrect counts of headers and values``      header and value part counts differ
``bad_timestamp``                               the minute cannot be read
``bad_value``                                   a matched value is blank or not numeric
``ambiguous_counter``                           two header parts feed one column
``duplicate key``                               a table already holds its key from an
                                                earlier arrival
``ok``                                          otherwise (also when nothing matches)
=============================================  =====================================

The first three outcomes after the count check are quarantined in the error
log; nothing of a rejected sample is loaded.  Duplicates are resolved per
table, so a sample rejected by one table still loads into another.

Plan shape: the distinct header layouts, of which there are few, are split and
joined with the catalog.  Everything else up to the duplicate check is
row-local: values are split and matched with higher-order functions, so the
samples themselves are neither exploded nor shuffled.
The first arrival per minute, server, host and set of fed tables is a minimum, which Spark
aggregates map-side before the shuffle: a key repeated by a stuck log - even a third
of all rows - collapses in partial buffers instead of landing in one task.  What is left of a
minute, one row for each set of tables, then settles which sample is first in each table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import counters as fx
from tally.operators.catalog import CatalogSpec
from tally.session import materialize

STATUS_OK = "ok"
STATUS_ARITY = "incorrect counts of headers and values"
STATUS_BAD_TIMESTAMP = "bad_timestamp"
STATUS_BAD_VALUE = "bad_value"
STATUS_AMBIGUOUS = "ambiguous_counter"
STATUS_DUPLICATE = "duplicate key"
BAD_FORMULA = "bad_formula"
QUARANTINED = (STATUS_BAD_TIMESTAMP, STATUS_BAD_VALUE, STATUS_AMBIGUOUS)

SAMPLE_KEYS = ["date_time_key", "server_name", "host_name"]
FACT_KEYS = ["table_name", *SAMPLE_KEYS]
TIME_COLUMNS = [
    "date_time_key",
    "date_time_hour_key",
    "date_time_day_key",
    "date_time_month_key",
    "label_yyyy_mm_dd_hh_mm",
    "label_yyyy_mm_dd_hh",
    "label_yyyy_mm_dd",
    "label_yyyy_mm",
]
KEY_AND_LABEL_COLUMNS = [
    "date_time_key",
    "server_name",
    "host_name",
    "date_time_hour_key",
    "date_time_day_key",
    "date_time_month_key",
    "label_yyyy_mm_dd_hh_mm",
    "label_yyyy_mm_dd_hh",
    "label_yyyy_mm_dd",
    "label_yyyy_mm",
]
_TARGETS = "array<struct<position:int,table_name:string,field_name:string>>"


def clean_counter_lines(samples: DataFrame, ids: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """Header and value lines as the collecting script normalises them."""
    return samples.select(
        *ids,
        fx.clean_header("header").alias("clean_header"),
        fx.clean_values("values").alias("clean_values"),
    )


MAX_BROADCAST_LAYOUTS = 200_000
# a layout row holds its header text about four times over (text, parts, names, targets)
MAX_BROADCAST_LAYOUT_BYTES = 128 * 1024 * 1024
LAYOUT_BYTES_PER_HEADER_CHAR = 4


def header_layouts(
    samples: DataFrame, spec: CatalogSpec | None = None, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """One row per distinct header line with everything that depends on it alone.

    Headers repeat for every sample of a server layout, so splitting them,
    naming counters and matching them to the catalog happens once per layout
    instead of once per sample.  With a catalog, ``targets`` lists every
    (position, table, field) the layout feeds, ``layout_tables`` the distinct tables,
    ``feeds`` the fields and their positions by table, and ``ambiguous`` whether two positions feed one column.

    The distinct headers are stored first.  Otherwise Spark would split the header of every
    sample before it drops repeated ones, to test whether it has counters.
    """
    layouts = store(samples.select(F.col("header").alias("_layout")).distinct())
    parts = layouts.select("_layout", fx.header_parts("_layout").alias("header_parts"))
    out = parts.select(
        "_layout",
        "header_parts",
        F.size("header_parts").alias("_n_parts"),
        fx.server_name(F.col("header_parts")).alias("server_name"),
        F.transform("header_parts", lambda h: fx.counter_name(h)).alias("counter_names"),
    )
    if spec is None:
        return out
    names = out.select("_layout", F.posexplode("counter_names").alias("_at", "counter_name"))
    target = F.struct((F.col("_at") + 1).alias("position"), "table_name", "field_name")
    fed = names.join(spec.counter_targets(), "counter_name").groupBy("_layout").agg(
        F.sort_array(F.collect_list(target)).alias("targets")
    )
    out = out.join(fed, "_layout", "left").withColumn(
        "targets", F.coalesce("targets", F.array().cast(_TARGETS))
    )
    t = F.col("targets")
    placed = F.array_distinct(F.transform(t, lambda x: F.struct(x["table_name"], x["field_name"], x["position"])))
    columns = F.array_distinct(F.transform(t, lambda x: F.struct(x["table_name"], x["field_name"])))
    tables = F.array_distinct(F.transform(t, lambda x: x["table_name"]))

    def fed_fields(table: Column) -> Column:
        own = F.filter(t, lambda x: x["table_name"] == table)
        return F.array_distinct(F.transform(own, lambda x: F.struct(x["field_name"].alias("field_name"), x["position"].alias("position"))))

    return out.withColumns(
        {
            "layout_tables": tables,
            "feeds": F.transform(tables, lambda table: F.struct(table.alias("table_name"), fed_fields(table).alias("fields"))),
            "ambiguous": F.size(columns) < F.size(placed),
        }
    )


def _attach_layouts(samples: DataFrame, layouts: DataFrame) -> DataFrame:
    rows, chars = layouts.agg(F.count(F.lit(1)), F.sum(F.length("_layout"))).first()
    size = (chars or 0) * LAYOUT_BYTES_PER_HEADER_CHAR
    if rows <= MAX_BROADCAST_LAYOUTS and size <= MAX_BROADCAST_LAYOUT_BYTES:
        layouts = F.broadcast(layouts)
    joined = samples.join(layouts, F.col("header").eqNullSafe(F.col("_layout")), "left")
    return joined.drop("_layout")


def parse_samples(
    samples: DataFrame, spec: CatalogSpec | None = None, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Adds header and value parts, the arity check, identity and minute.

    Header work comes from ``header_layouts`` joined back on the header text.
    The layout table is computed once by ``store``, its rows and header bytes are counted, and
    it is broadcast when both are small (it is: one row per server layout); otherwise AQE
    chooses the join at run time and splits skewed partitions.
    """
    joined = _attach_layouts(samples, store(header_layouts(samples, spec, store)))
    with_values = joined.withColumn("value_parts", fx.value_parts("values"))
    return with_values.withColumns(
        {
            "arity_ok": F.coalesce(F.col("_n_parts") == F.size("value_parts"), F.lit(False)),
            "host_key": fx.host_key("host_name"),
            "date_time_key": fx.sample_minute(F.col("value_parts")),
        }
    ).drop("_n_parts")


def counters(parsed: DataFrame) -> Column:
    """Per sample (when its counts agree): position, counter name and value text of each part."""
    zipped = F.transform(
        F.col("counter_names"),
        lambda name, i: F.struct(
            (i + 1).alias("position"),
            name.alias("counter_name"),
            F.try_element_at(F.col("value_parts"), i + 1).alias("value_text"),
        ),
    )
    return F.when(F.col("arity_ok"), zipped)


def zip_counters(parsed: DataFrame, ids: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """One row per counter of every sample whose counts agree."""
    rows = parsed.where(F.col("arity_ok")).select(*ids, F.inline(counters(parsed)))
    return rows.select(
        *ids,
        "position",
        "counter_name",
        "value_text",
        fx.counter_value(F.col("value_text")).alias("value"),
    )


_MATCHED = "array<struct<position:int,value_text:string,table_name:string,field_name:string>>"


def match_samples(parsed: DataFrame) -> DataFrame:
    """Adds the matched counters, matched tables and the pre-duplicate outcome.

    ``parsed`` must come from ``parse_samples`` with a catalog.  Per sample
    only the layout's matched positions are read out of the value parts.
    ``pivot`` has the fields and values for each table, for samples that can be loaded.
    """
    matched = F.when(
        F.col("arity_ok"),
        F.transform(
            "targets",
            lambda t: F.struct(
                t["position"].alias("position"),
                F.try_element_at(F.col("value_parts"), t["position"]).alias("value_text"),
                t["table_name"].alias("table_name"),
                t["field_name"].alias("field_name"),
            ),
        ),
    ).otherwise(F.array().cast(_MATCHED))
    with_matches = parsed.withColumn("matched", matched)
    text = lambda position: F.try_element_at(F.col("value_parts"), position)
    bad_value = F.exists("targets", lambda t: fx.is_bad_value(text(t["position"])))
    pre_status = (
        F.when(~F.col("arity_ok"), F.lit(STATUS_ARITY))
        .when(F.col("date_time_key").isNull(), F.lit(STATUS_BAD_TIMESTAMP))
        .when(bad_value, F.lit(STATUS_BAD_VALUE))
        .when(F.col("ambiguous"), F.lit(STATUS_AMBIGUOUS))
    )
    tables = F.when(F.col("arity_ok"), F.col("layout_tables")).otherwise(F.array().cast("array<string>"))
    # the texts of loadable samples are numbers or stand for NULL
    pivot = F.transform(
        "feeds",
        lambda f: F.struct(
            f["table_name"].alias("table_name"),
            f["fields"]["field_name"].alias("fields"),
            F.transform(f["fields"]["position"], lambda p: text(p).try_cast("double")).alias("values"),
        ),
    )
    return with_matches.withColumns({"tables": tables, "pre_status": pre_status, "pivot": F.when(F.col("arity_ok"), pivot)})


def match_catalog(matched: DataFrame, ids: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """One row per (sample, position, table, field) a counter of an agreeing sample feeds."""
    rows = matched.where(F.col("arity_ok")).select(*ids, F.explode("matched").alias("m"))
    return rows.select(
        *ids,
        F.col("m.position").alias("position"),
        F.col("m.table_name").alias("table_name"),
        F.col("m.field_name").alias("field_name"),
        F.col("m.value_text").alias("value_text"),
    )


def order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def loadable_samples(matched: DataFrame, ids: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The samples that can be loaded, with the fields and values for each table in ``pivot``."""
    loadable = matched.where(F.col("pre_status").isNull() & (F.size("tables") > 0))
    host = F.col("host_key").alias("host_name")
    return loadable.select(*ids, order_struct(order).alias("_order"), "date_time_key", "server_name", host, "tables", "pivot")


def candidates(loadable: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One row per (loadable sample, table) with its fields and their values, in two lists of equal length."""
    return loadable.select(*ids, *SAMPLE_KEYS, F.inline("pivot"))


def metrics() -> Column:
    """The values of a candidate by field."""
    return F.map_from_arrays("fields", "values").alias("metrics")


def pivot_counters(cands: DataFrame, ids: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """Candidate rows in report form."""
    return cands.select(*ids, *FACT_KEYS, metrics())


def first_arrivals(loadable: DataFrame, ids: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """The samples that are the first of their fact key in some table.

    ``won`` has a field for each of ``tables``, with the sample's metrics and how many later samples the table
    rejects, or NULL where the sample is not the first.  Samples are compared by ``_order`` first, so the least
    one is the earliest.  Of samples that feed the same tables, the earliest is first in all of them.  So
    samples are sorted and shuffled whole, not once for each table.
    """
    ordering = loadable.schema["_order"].dataType.names
    place = {c: f"w._order.{c}" if c in ordering else f"w.{c}" for c in ids}
    earliest = F.min(F.struct("_order", *[c for c in ids if c not in ordering], "pivot"))
    firsts = loadable.groupBy(*SAMPLE_KEYS, "tables").agg(earliest.alias("w"), F.count(F.lit(1)).alias("n"))
    arrived = Window.partitionBy(*SAMPLE_KEYS).orderBy("w._order", "tables")
    ranked = firsts.withColumns(
        {
            "_earlier": F.flatten(F.collect_list("tables").over(arrived.rowsBetween(Window.unboundedPreceding, -1))),
            "_all": F.collect_list(F.struct("tables", "n")).over(arrived.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )

    def won(table: str) -> Column:
        own = F.get("w.pivot", F.array_position("tables", F.lit(table)).cast("int") - 1)
        feeding = F.filter("_all", lambda other: F.array_contains(other["tables"], table))
        several = F.aggregate(feeding, F.lit(0).cast("long"), lambda n, other: n + other["n"])
        samples = F.when(F.size("_all") == 1, F.col("n")).otherwise(several)
        fact = F.struct(F.map_from_arrays(own["fields"], own["values"]).alias("metrics"), (samples - 1).alias("rejected"))
        return F.when(F.array_contains("tables", table) & ~F.array_contains("_earlier", table), fact).alias(table)

    return ranked.select(*SAMPLE_KEYS, *[F.col(at).alias(c) for c, at in place.items()], F.struct(*[won(t) for t in tables]).alias("won"))


def arrivals_by_table(firsts: DataFrame, ids: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """One row for each fact key, from ``first_arrivals``."""
    won = [F.when(F.col("won")[t].isNotNull(), F.struct(F.lit(t).alias("table_name"), F.col("won")[t].alias("fact"))) for t in tables]
    rows = firsts.select(*SAMPLE_KEYS, *ids, F.inline(F.array_compact(F.array(*won))))
    return rows.select(*FACT_KEYS, *ids, "fact.metrics", "fact.rejected")


def new_facts(winners: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """Winners whose key no stored row already holds."""
    if stored_keys is None:
        return winners
    return winners.join(stored_keys.select(*FACT_KEYS), FACT_KEYS, "left_anti")


def statuses(matched: DataFrame, facts: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One outcome per sample; ``facts`` has the number of fact rows (``n``) that samples became.

    A loadable sample is a duplicate when it did not become the fact row of every table
    it feeds, because an earlier arrival, in this load or a stored one, holds the key.
    """
    won = facts.groupBy(*ids).agg(F.sum("n").alias("_won"))
    joined = matched.select(*ids, "pre_status", F.size("tables").alias("_feeds")).join(won, list(ids), "left")
    lost = F.coalesce("_won", F.lit(0)) < F.col("_feeds")
    status = F.coalesce("pre_status", F.when(lost, F.lit(STATUS_DUPLICATE)), F.lit(STATUS_OK))
    return joined.select(*ids, status.alias("status"))


def time_rows(cands: DataFrame) -> DataFrame:
    """Distinct minutes of loadable samples, with keys and labels."""
    minutes = cands.select("date_time_key").distinct()
    return minutes.select(*fx.time_keys("date_time_key"), *fx.time_labels("date_time_key"))


def host_rows(cands: DataFrame) -> DataFrame:
    """Distinct (server, host) pairs of loadable samples, duplicates included."""
    return cands.select("server_name", "host_name").distinct()


def error_rows(matched: DataFrame) -> DataFrame:
    """One error row per quarantined sample."""
    bad = matched.where(F.col("pre_status").isin(*QUARANTINED))
    return bad.select(
        F.current_timestamp().alias("date_event"),
        F.col("host_name").alias("host"),
        F.col("pre_status").alias("error_code"),
        fx.error_message("header", "values").alias("error_message"),
    )


def wide_facts(facts: DataFrame, spec: CatalogSpec, table: str) -> DataFrame:
    """New fact rows of one table: key columns plus one double per metric.

    ``_matched`` keeps the names of the fields the sample carried, so derived
    columns are set only where their own counter matched.
    """
    rows = facts.where(F.col("table_name") == F.lit(table))
    metrics = [
        F.try_element_at(F.col("metrics"), F.lit(f)).cast("double").alias(f)
        for f in spec.fields[table]
    ]
    return rows.select(
        "date_time_key",
        "server_name",
        "host_name",
        *metrics,
        F.map_keys("metrics").alias("_matched"),
    )


def with_day(facts: DataFrame) -> DataFrame:
    """Adds the label of the day, by which fact tables are stored."""
    return facts.withColumn("label_yyyy_mm_dd", F.date_format("date_time_key", "yyyy-MM-dd"))


def with_time_columns(facts: DataFrame) -> DataFrame:
    """Adds the coarser time keys and the other labels, which no shuffle needs to carry."""
    known = [F.col(c) for c in facts.columns if c != "date_time_key"]
    labels = [label for label, name in zip(fx.time_labels("date_time_key"), TIME_COLUMNS[4:]) if name != "label_yyyy_mm_dd"]
    return facts.select(*known, *fx.time_keys("date_time_key"), *labels)


def hourly_rollup(values: DataFrame) -> DataFrame:
    """Per metric, host and hour: minutes with a value, and their average, minimum and maximum."""
    known = values.where(F.col("value").isNotNull())
    return known.groupBy(
        "table_name",
        "field_name",
        "server_name",
        "host_name",
        F.date_trunc("hour", "date_time_key").alias("date_time_hour_key"),
    ).agg(
        F.count("value").alias("minutes"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def daily_percentiles(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per metric and day over the fleet: approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches map-side, so a busy metric never gathers its values in one task;
    the rank error is at most ``n / accuracy``.
    """
    known = values.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    agg = known.groupBy(
        "table_name", "field_name", F.date_trunc("day", "date_time_key").alias("date_time_day_key")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "table_name", "field_name", "date_time_day_key", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
    )


@dataclass
class LoadPlan:
    """Lazy pieces of one load, before anything is written."""

    matched: DataFrame
    candidates: DataFrame
    winners: DataFrame
    facts: DataFrame
    statuses: DataFrame


def plan_load(
    samples: DataFrame,
    spec: CatalogSpec,
    ids: Sequence[str] = ("arrival_seq",),
    order: Sequence[str] = ("arrival_seq",),
    stored_keys: DataFrame | None = None,
    once: bool = False,
) -> LoadPlan:
    """Build the lazy plan of loading ``samples`` against already stored keys.

    With ``once`` the samples are parsed now, and all pieces read the result.
    """
    matched = match_samples(parse_samples(samples, spec))
    if once:
        matched = materialize(matched.select(*dict.fromkeys([*ids, *order]), "date_time_key", "server_name", "host_key", "tables", "pre_status", "pivot"))
    loadable = loadable_samples(matched, ids, order)
    winners = arrivals_by_table(first_arrivals(loadable, ids, spec.tables), ids, spec.tables)
    facts = new_facts(winners, stored_keys)
    return LoadPlan(matched, candidates(loadable, ids), winners, facts, statuses(matched, facts.withColumn("n", F.lit(1)), ids))
