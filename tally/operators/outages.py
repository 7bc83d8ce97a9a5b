"""Stretches in which a server stored no counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.rolling import DEFAULT_LOOKBACK_MINUTES
from tally.session import materialize


def counter_outages(matched: DataFrame, minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Gaps of more than ``minutes`` between a server's stored minutes, or after its last one, up to the end of the data.

    ``matched`` are samples with their outcome before the duplicate check.  A minute is stored if any sample of
    it loads, since duplicates only lose to another one of that minute.  ``unstored_samples`` tells
    whether samples came in the gap but failed: 0 means that nothing readable arrived.

    Samples are counted by minute first, so a server's window holds a row per minute, not per sample.
    """
    loads = F.col("pre_status").isNull() & (F.size("tables") > 0)
    by_minute = materialize(
        matched.where(F.col("date_time_key").isNotNull())
        .groupBy("server_name", "date_time_key")
        .agg(F.max(loads).alias("stored"), F.count(F.lit(1)).alias("samples"))
    )
    end = by_minute.agg(F.max(F.when(F.col("stored"), F.col("date_time_key")))).first()[0]
    server = Window.partitionBy("server_name")
    stored_minute = F.when(F.col("stored"), F.col("date_time_key"))
    since = F.max(stored_minute).over(server.orderBy("date_time_key").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stretches = (
        by_minute.select("server_name", since.alias("last_minute"), "stored", "samples")
        .where(F.col("last_minute").isNotNull())
        .groupBy("server_name", "last_minute")
        .agg(F.sum(F.when(F.col("stored"), 0).otherwise(F.col("samples"))).cast("long").alias("unstored_samples"))
        .withColumn("next_minute", F.lead("last_minute").over(server.orderBy("last_minute")))
    )
    until = F.coalesce("next_minute", F.lit(end))
    length = ((F.unix_seconds(until) - F.unix_seconds("last_minute")) / 60).cast("long")
    return (
        stretches.withColumn("outage_minutes", length)
        .where(F.col("outage_minutes") > minutes)
        .select("server_name", "last_minute", "next_minute", "outage_minutes", "unstored_samples")
    )
