"""Landing-page analytics over nested clickstream events.

A *segment* is one group of events by (UTC date, traffic source, medium,
campaign, session id, user): a session that crosses midnight or changes
campaign, source or medium yields several segments, and a NULL key is a group
value.  Each segment carries 0/1 funnel flags, its highest engagement flag and
its summed engagement time.  The landing-page report joins segments to every
``session_start`` event of the same (user, session) - a session with two starts
counts twice, a session with none disappears - and aggregates per page.

Plan shape: parameter lookups are higher-order functions over each row's own
array (no explode); the segment aggregation and every report aggregation use
map-side partial aggregation, so a very busy client or a hot page only adds
rows to partial buffers; distinct counts are planned by Spark as a two-step
aggregation on (group, distinct key), which spreads a hot group over tasks.
The segment-to-landing join is a shuffle join on (user, session) whose side
sizes AQE measures at run time (broadcasting only a side found small, and
splitting skewed partitions).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.web import (
    event_date,
    event_param,
    event_param_numeric,
    keys_once,
    numeric_value,
    page_path,
    safe_corr,
    session_pair,
)
from tally.operators.as_of import with_latest

SEGMENT_KEYS = ["event_date", "source", "medium", "event_campaign", "session_id", "user_pseudo_id"]
SEGMENT_PARAMS = ("campaign", "ga_session_id", "session_engaged", "engagement_time_msec")
FUNNEL_STEPS = ("add_to_cart", "begin_checkout", "purchase")
REPORT_SHARD_RANGE = ("20210101", "2021231")


def filter_shards(events: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows whose text shard suffix lies in ``[lo, hi]`` (string comparison)."""
    return events.where(F.col("table_suffix").between(F.lit(lo), F.lit(hi)))


def filter_events(events: DataFrame, names: Iterable[str]) -> DataFrame:
    """Events whose name is in ``names``."""
    return events.where(F.col("event_name").isin(list(names)))


def segment_inputs(events: DataFrame) -> DataFrame:
    """Per event: the segment keys and the values segments aggregate.

    An event that repeats a parameter read here fails the job, whichever of the values are used.
    """
    return events.where(keys_once(SEGMENT_PARAMS)).select(
        event_date().alias("event_date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        event_param("campaign", strict=False)["string_value"].alias("event_campaign"),
        event_param_numeric("ga_session_id", strict=False).alias("session_id"),
        "user_pseudo_id",
        "event_name",
        event_param_numeric("session_engaged", strict=False).alias("engaged"),
        event_param("engagement_time_msec", strict=False)["int_value"].alias("msec"),
    )


def funnel_flags(steps: Sequence[str] = FUNNEL_STEPS) -> list[Column]:
    """0/1 per segment for each named step; step order is not checked."""
    return [
        F.max(F.when(F.col("event_name") == F.lit(s), F.lit(1)).otherwise(F.lit(0))).alias(s)
        for s in steps
    ]


def engagement_totals() -> list[Column]:
    """Highest engagement flag and summed engagement time, each defaulting to 0."""
    return [
        F.coalesce(F.max("engaged"), F.lit(0.0)).alias("session_engaged"),
        F.coalesce(F.sum("msec"), F.lit(0).cast("bigint")).alias("engagement_time_msec"),
    ]


def session_segments(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """One row per segment with funnel flags and engagement totals."""
    return (
        segment_inputs(events)
        .groupBy(*SEGMENT_KEYS)
        .agg(*funnel_flags(steps), *engagement_totals())
    )


def segment_partials(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Mergeable per-segment partials of any slice of the events.

    Flags and the engagement flag merge by ``max`` and the engagement time by
    ``sum``, so partials of disjoint slices (for instance stream micro-batches)
    combine exactly through ``merge_segments``.
    """
    return (
        segment_inputs(events)
        .groupBy(*SEGMENT_KEYS)
        .agg(*funnel_flags(steps), F.max("engaged").alias("engaged"), F.sum("msec").alias("msec"))
    )


def merge_segments(partials: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Combine segment partials into the rows ``session_segments`` returns."""
    return partials.groupBy(*SEGMENT_KEYS).agg(
        *[F.max(s).alias(s) for s in steps], *engagement_totals()
    )


def landing_pages(events: DataFrame) -> DataFrame:
    """User, session and landing path of every ``session_start`` event (no dedup)."""
    starts = filter_events(events, ["session_start"])
    return starts.select(
        "user_pseudo_id",
        event_param_numeric("ga_session_id").alias("session_id"),
        page_path(event_param("page_location")["string_value"]).alias("page"),
    )


def join_landing_pages(segments: DataFrame, pages: DataFrame) -> DataFrame:
    """Inner join on (user, session); NULL keys never match and repeats multiply."""
    return segments.join(pages, ["user_pseudo_id", "session_id"], "inner")


def report_aggregates() -> list[Column]:
    """Distinct sessions, purchases and the two engagement correlations."""
    return [
        F.count_distinct("session_id", "user_pseudo_id").alias("count_of_session"),
        F.sum("purchase").cast("bigint").alias("purchase_count"),
        safe_corr("engagement_time_msec", "session_engaged").alias("corr_engage"),
        safe_corr("engagement_time_msec", "purchase").alias("corr_purchase"),
    ]


def landing_join(events: DataFrame) -> DataFrame:
    """Segments joined to landing rows, from already range-filtered events."""
    return join_landing_pages(session_segments(events), landing_pages(events))


def landing_page_report(events: DataFrame, by: Sequence[str] = ("page",)) -> DataFrame:
    """Sessions, purchases and engagement correlations per landing page (or finer keys)."""
    return landing_join(events).groupBy(*by).agg(*report_aggregates())


def report_from_parts(segments: DataFrame, pages: DataFrame, by: Sequence[str] = ("page",)) -> DataFrame:
    """The landing page report from already built segments and landing rows."""
    return join_landing_pages(segments, pages).groupBy(*by).agg(*report_aggregates())


def landing_page_conversion(events: DataFrame) -> DataFrame:
    """The report by date, source, medium, campaign and page, with the conversion rate."""
    by = ["event_date", "source", "medium", "event_campaign", "page"]
    report = landing_page_report(events, by)
    # In decimals, since halves must round away from zero and binary fractions miss them.
    purchases, sessions = (F.col(c).cast("decimal(18,0)") for c in ("purchase_count", "count_of_session"))
    rate = F.round(purchases * 100 / sessions, 2)
    return report.select(
        *by,
        "count_of_session",
        "purchase_count",
        rate.cast("double").alias("purchase_convers"),
        "corr_engage",
        "corr_purchase",
    )


def approx_landing_page_sessions(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sessions per page (HLL sketch) with exact purchase counts.

    The sketch is mergeable, so partial sketches are combined map-side; at
    ``lg_config_k=14`` the relative standard error is about 0.8%, and small
    groups are counted practically exactly by the sketch's coupon modes.
    """
    key = F.xxhash64("session_id", "user_pseudo_id")
    return landing_join(events).groupBy("page").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).alias("approx_sessions"),
        F.sum("purchase").cast("bigint").alias("purchase_count"),
    )


def engagement_quantiles_by_page(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of segment engagement time per page."""
    q = F.percentile_approx("engagement_time_msec", [0.5, 0.9], accuracy)
    agg = landing_join(events).groupBy("page").agg(
        F.count(F.lit(1)).alias("joined_rows"), q.alias("q")
    )
    return agg.select(
        "page",
        "joined_rows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def funnel_summary(segments: DataFrame) -> DataFrame:
    """Segments reaching each funnel step per traffic source and medium."""
    return segments.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("add_to_cart").cast("bigint").alias("with_add_to_cart"),
        F.sum("begin_checkout").cast("bigint").alias("with_begin_checkout"),
        F.sum("purchase").cast("bigint").alias("with_purchase"),
    )


def campaign_performance(segments: DataFrame) -> DataFrame:
    """Segments, sessions and purchases per campaign value."""
    agg = segments.groupBy("event_campaign").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_distinct(session_pair()).alias("sessions"),
        F.sum("purchase").cast("bigint").alias("purchases"),
    )
    return agg.withColumn(
        "purchase_rate", (F.col("purchases") / F.col("segments")).cast("double")
    )


def engagement_correlation_by_source(segments: DataFrame) -> DataFrame:
    """Engagement correlations per traffic source and medium over all segments."""
    return segments.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("segments"),
        safe_corr("engagement_time_msec", "session_engaged").alias("corr_engage"),
        safe_corr("engagement_time_msec", "purchase").alias("corr_purchase"),
    )


def purchase_attribution(events: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Every purchase with the campaign through which its buyer last came, in any session.

    Repeated purchase events count once.  The last touch is the buyer's latest event with a campaign at or
    before the purchase; of several at one time, the campaign that sorts first counts.
    """
    checked = events.where(keys_once(["campaign"]))
    purchases = (
        filter_events(checked, ["purchase"])
        .where(keys_once(["transaction_id", "currency", "value"]))
        .select(
            "user_pseudo_id",
            "event_timestamp",
            event_param("transaction_id", strict=False)["string_value"].alias("transaction_id"),
            event_param("currency", strict=False)["string_value"].alias("currency"),
            event_param_numeric("value", strict=False).alias("value"),
        )
        .distinct()
    )
    touches = (
        checked.select("user_pseudo_id", "event_timestamp", event_param("campaign", strict=False)["string_value"].alias("campaign"))
        .where(F.col("campaign").isNotNull())
        .groupBy("user_pseudo_id", "event_timestamp")
        .agg(F.min("campaign").alias("campaign"))
        .select("*", F.struct("campaign", F.col("event_timestamp").alias("touch_timestamp")).alias("touch"))
        .drop("campaign")
    )
    found = with_latest(purchases, touches, "user_pseudo_id", "event_timestamp", "touch", block_seconds * 1_000_000)
    return found.select(*purchases.columns, "touch.campaign", "touch.touch_timestamp")


def distinct_events(events: DataFrame, rows_at_once: int = 100_000) -> DataFrame:
    """Each event once, with its own UTC day as ``table_suffix``, dealt so that a task holds few days.

    Events are the same if all other columns are equal, nested lists in order.  Each day is cut into parts of
    about ``rows_at_once`` rows by a hash of the event, and events are dealt by day and part.  So one
    shuffle brings copies together and makes the days ready to be stored.  An event with more copies
    than that would fill a task, so its copies are dropped where they meet, before a shuffle of their own.
    """
    same = [c for c in events.columns if c != "table_suffix"]
    day = F.date_format(event_date(), "yyyyMMdd").alias("table_suffix")
    keyed = events.select(*same, day, F.xxhash64(*same).alias("_hash"))
    rows, top = keyed.agg(F.count(F.lit(1)), F.expr("approx_top_k(_hash, 1000, 20000)")).first()
    frequent = F.col("_hash").isin([item["item"] for item in top if item["count"] > rows_at_once])
    parts = events.select(day).groupBy("table_suffix").agg((F.count(F.lit(1)) / rows_at_once + 1).cast("bigint").alias("_parts"))
    part = F.pmod("_hash", F.coalesce("_parts", F.lit(1))).alias("_part")
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, rows // rows_at_once + 1)
    dealt = keyed.where(~frequent).join(F.broadcast(parts), "table_suffix", "left").select(*keyed.columns, part)
    rare = dealt.repartition(tasks, "table_suffix", "_part").distinct()
    often = keyed.where(frequent).distinct().repartition("table_suffix")
    return rare.select(*events.columns).unionByName(often.select(*events.columns))


def moved_rows(events: DataFrame) -> DataFrame:
    """Per UTC day: the rows of that day, and how many of them lie in another day's shard."""
    day = F.date_format(event_date(), "yyyyMMdd")
    moved = F.coalesce(day != F.col("table_suffix"), F.lit(True))
    return events.groupBy(day.alias("table_suffix")).agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(moved).alias("moved_rows"))


def event_params_flat(events: DataFrame) -> DataFrame:
    """One flat typed row per event with the parameters the reports read."""
    return events.select(
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "table_suffix",
        event_date().alias("event_date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        event_param_numeric("ga_session_id").alias("session_id"),
        event_param("campaign")["string_value"].alias("campaign"),
        event_param("page_location")["string_value"].alias("page_location"),
        event_param_numeric("session_engaged").alias("session_engaged"),
        event_param("engagement_time_msec")["int_value"].alias("engagement_time_msec"),
    )


def daily_traffic(events: DataFrame) -> DataFrame:
    """Events, users, sessions and purchases per UTC day, source and medium."""
    flat = events.select(
        event_date().alias("event_date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        "user_pseudo_id",
        "event_name",
        event_param_numeric("ga_session_id").alias("session_id"),
    )
    return flat.groupBy("event_date", "source", "medium").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct(session_pair()).alias("sessions"),
        F.count(F.when(F.col("event_name") == "purchase", F.lit(1))).alias("purchases"),
    )


def session_rollup(events: DataFrame) -> DataFrame:
    """One row per (user, session id) stitched across its segments."""
    flat = events.select(
        "event_timestamp",
        event_date().alias("event_date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        event_param("campaign")["string_value"].alias("event_campaign"),
        event_param_numeric("ga_session_id").alias("session_id"),
        "user_pseudo_id",
        "event_name",
        event_param("engagement_time_msec")["int_value"].alias("msec"),
    ).where(F.col("session_id").isNotNull())
    return flat.groupBy("user_pseudo_id", "session_id").agg(
        F.min("event_timestamp").alias("first_event_ts"),
        F.max("event_timestamp").alias("last_event_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(
            F.struct("event_date", "source", "medium", "event_campaign")
        ).alias("segments"),
        F.count(F.when(F.col("event_name") == "session_start", F.lit(1))).alias("session_starts"),
        F.max(F.when(F.col("event_name") == "purchase", F.lit(1)).otherwise(F.lit(0))).alias(
            "purchase"
        ),
        F.coalesce(F.sum("msec"), F.lit(0).cast("bigint")).alias("engagement_time_msec"),
    )


def _param_keys(params: str = "event_params") -> Column:
    return F.filter(F.transform(F.col(params), lambda p: p["key"]), lambda k: k.isNotNull())


def repeated_keys(params: str = "event_params") -> Column:
    """(key, copies) of every key occurring two or more times in one event's list."""
    keys = _param_keys(params)
    counts = F.transform(
        F.array_distinct(keys),
        lambda k: F.struct(
            k.alias("key"), F.size(F.filter(keys, lambda x: x == k)).alias("copies")
        ),
    )
    return F.filter(counts, lambda c: c["copies"] >= 2)


def param_key_conflicts(events: DataFrame) -> DataFrame:
    """Per shard, event name and key: events repeating that key and the most copies."""
    rep = events.select("table_suffix", "event_name", F.explode(repeated_keys()).alias("r"))
    return rep.groupBy("table_suffix", "event_name", F.col("r.key").alias("key")).agg(
        F.count(F.lit(1)).alias("conflicting_events"),
        F.max("r.copies").alias("max_copies"),
    )


def page_path_table(events: DataFrame) -> DataFrame:
    """Each distinct page-location URL with its path and number of entries carrying it."""
    locations = F.filter("event_params", lambda p: p["key"] == "page_location")
    entries = events.select(F.explode(locations).alias("p"))
    urls = entries.select(F.col("p.value.string_value").alias("page_location")).where(
        F.col("page_location").isNotNull()
    )
    counted = urls.groupBy("page_location").agg(F.count(F.lit(1)).alias("events"))
    return counted.select("page_location", page_path(F.col("page_location")).alias("page"), "events")


def web_events_quality(events: DataFrame) -> DataFrame:
    """Per shard: rows, exact repeats and defects that change report results.

    Defects are flagged per row.  Rows are then grouped by a digest of all their columns, so
    that the shuffle carries a few short values and not the nested event, and a
    row repeated many times is counted before it.
    """
    sid = event_param("ga_session_id", strict=False)
    engaged = event_param("session_engaged", strict=False)
    keys = _param_keys()
    flagged = events.select(
        "table_suffix",
        F.unhex(F.sha2(F.to_json(F.struct(*events.columns)), 256)).alias("digest"),
        numeric_value(sid).isNull().alias("no_sid"),
        (F.date_format(event_date(), "yyyyMMdd") != F.col("table_suffix")).alias("off_day"),
        (F.size(F.array_distinct(keys)) < F.size(keys)).alias("rep"),
        (
            engaged["string_value"].isNotNull()
            & engaged["int_value"].isNull()
            & engaged["float_value"].isNull()
            & engaged["double_value"].isNull()
        ).alias("str_engaged"),
    )
    flags = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("n"))

    def weighted(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return flags.groupBy("table_suffix").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum(F.col("n") - F.lit(1)).cast("bigint").alias("duplicate_rows"),
        weighted("no_sid").alias("no_session_id"),
        weighted("off_day").alias("off_day"),
        weighted("rep").alias("repeated_keys"),
        weighted("str_engaged").alias("string_engaged"),
    )
