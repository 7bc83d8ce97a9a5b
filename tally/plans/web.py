"""Clickstream jobs: each reads ``web_events`` from a data folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schemas
from tally.operators import web as ops
from tally.operators.propensity import purchase_propensity
from tally.session import prepare, scratch_dir
from tally.sources.shards import scan_date_shards, write_date_shards
from tally.sources.tables import read_table, scan_table, table_path

LO, HI = ops.REPORT_SHARD_RANGE


def report_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the report's shard range (every 2021 shard)."""
    return scan_date_shards(prepare(spark), table_path(data_dir, "web_events"), LO, HI)


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "web_events")


def scan_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events of the report's shard range, columns passed through."""
    return report_events(spark, data_dir)


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, purchases and engagement correlations per landing page."""
    return ops.landing_page_report(report_events(spark, data_dir))


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session segments with funnel flags and engagement totals."""
    return ops.session_segments(report_events(spark, data_dir))


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing path of every session start."""
    return ops.landing_pages(report_events(spark, data_dir))


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing page report by date, source, medium and campaign, with conversion."""
    return ops.landing_page_conversion(report_events(spark, data_dir))


def approx_landing_page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated sessions per page with exact purchases."""
    return ops.approx_landing_page_sessions(report_events(spark, data_dir))


def engagement_quantiles_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate engagement-time quantiles per landing page."""
    return ops.engagement_quantiles_by_page(report_events(spark, data_dir))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments reaching each funnel step per source and medium."""
    return ops.funnel_summary(ops.session_segments(report_events(spark, data_dir)))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, sessions and purchases per campaign."""
    return ops.campaign_performance(ops.session_segments(report_events(spark, data_dir)))


def engagement_correlation_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement correlations per source and medium, without the landing join."""
    return ops.engagement_correlation_by_source(
        ops.session_segments(report_events(spark, data_dir))
    )


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, users, sessions and purchases per source and medium."""
    return ops.daily_traffic(report_events(spark, data_dir))


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user session, stitched across its segments."""
    return ops.session_rollup(report_events(spark, data_dir))


def event_params_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat typed parameters of every event."""
    return ops.event_params_flat(all_events(spark, data_dir))


def param_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose parameter list repeats a key."""
    return ops.param_key_conflicts(all_events(spark, data_dir))


def page_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page-location URLs with their landing path."""
    return ops.page_path_table(all_events(spark, data_dir))


def web_events_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard counts of raw-event defects."""
    return ops.web_events_quality(all_events(spark, data_dir))


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned purchase probability of every session segment."""
    return purchase_propensity(ops.session_segments(report_events(spark, data_dir)))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the campaign through which its buyer last came."""
    return ops.purchase_attribution(report_events(spark, data_dir))


def rebuild_event_shards(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store each event once under its own UTC day in ``path``, and count what each day holds and held.

    Without ``path``, the store goes to the shared scratch folder.
    """
    events = all_events(spark, data_dir)
    path = path or f"{scratch_dir(spark, 'event_shards')}/web_events.parquet"
    write_date_shards(ops.distinct_events(events), path)
    stored = scan_table(spark, path, schemas.WEB_EVENTS).groupBy("table_suffix").agg(F.count(F.lit(1)).alias("events"))
    return stored.join(ops.moved_rows(events), "table_suffix")
