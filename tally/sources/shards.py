"""Daily-shard reader for clickstream events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schemas


def scan_date_shards(spark: SparkSession, path: str, lo: str, hi: str) -> DataFrame:
    """Events whose ``table_suffix`` lies in ``[lo, hi]`` as text.

    The suffix is declared a string in the read schema: for a folder laid out
    as ``table_suffix=yyyyMMdd/`` Spark would otherwise infer an integer, and a
    bound such as ``'2021231'`` would then select nothing.  As a partition
    column the range filter prunes whole folders (``PartitionFilters``); as a
    data column it is pushed to the Parquet reader.
    """
    events = spark.read.schema(schemas.WEB_EVENTS).parquet(path)
    return events.where(F.col("table_suffix").between(F.lit(lo), F.lit(hi)))


def write_date_shards(events: DataFrame, path: str) -> None:
    """Store events in one folder ``table_suffix=yyyyMMdd`` per shard, with a file for each task that holds some of the day."""
    events.write.mode("errorifexists").partitionBy("table_suffix").parquet(path)
