"""Raw counter log files turned into samples.

Every log file starts with a header line and may repeat one (with another
layout) after a server restart; each value line belongs to the nearest header
above it in the same file.  A header line is recognised by its second
comma-separated field starting with a quoted UNC path (``"\\\\``).  The host
is the ``host_name=`` folder of the path.

Files are never read with one shared CSV header: each file's own header is
paired with its own lines.

Plan shape: "nearest header above" is a prefix scan per file, and one file can
hold a large share of all lines, so the scan is blocked.  Lines are cut into
blocks of ``block_lines`` consecutive line numbers; a window per (file, block)
finds the last header inside the block, and a small table of blocks carries
the last header of all earlier blocks in; no window partition holds more than
one block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.counters import value_parts
from tally.session import materialize

BLOCK_LINES = 65_536
HEADER_MARK = '"\\\\'
#: What identifies a log sample, and the order in which samples count as arrived.
LOG_IDS = ("log_path", "line_no")
LOG_ORDER = ("_ts_text", "values", "line_no", "log_path")
SNAPSHOT_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"


def raw_log_text(text: DataFrame) -> DataFrame:
    """Lines of text files with the place they come from; works on ``read.text`` and ``readStream.text``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return text.select(path.alias("log_path"), F.col("_metadata.file_block_start").alias("_split"), F.col("value").alias("line"))


def number_lines(raw: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Number the lines of ``raw_log_text`` within each file: ``log_path, line_no, line``.

    Text files carry no row index, and a file may be large, so files are read in byte splits like any
    text source: each split's lines are numbered by their order inside the
    split, and each split is offset by the line counts of the file's earlier
    splits (a prefix sum over a table with one row per split).  The lines
    are stored first so that they are numbered exactly once.  The offsets are stored
    too: Spark then knows how few they are, and need not shuffle the lines to join them.
    """
    raw = store(raw.withColumn("_row", F.monotonically_increasing_id()))
    splits = raw.groupBy("log_path", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("log_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = store(
        splits.select("log_path", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    lines = raw.join(offsets, ["log_path", "_split"])
    line_no = F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)
    return lines.select("log_path", line_no.cast("long").alias("line_no"), "line")


def read_log_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of raw log text files matching ``pattern``, numbered within each file."""
    return number_lines(raw_log_text(spark.read.text(pattern)))


def is_header_line(line: str = "line"):
    second = F.try_element_at(F.split(F.col(line), ",", -1), F.lit(2))
    return F.coalesce(F.startswith(second, F.lit(HEADER_MARK)), F.lit(False))


def host_from_path(path: str = "log_path"):
    return F.nullif(F.regexp_extract(F.col(path), r"host_name=([^/]*)", 1), F.lit(""))


def read_counter_logs(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One sample per value line: ``log_path, line_no, host_name, header, values``.

    Lines above a file's first header are dropped; repeated lines are kept.
    """
    tagged = lines.select(
        "log_path",
        "line_no",
        "line",
        is_header_line().alias("_is_header"),
        F.floor(F.col("line_no") / F.lit(block_lines)).alias("_block"),
    )
    header = F.when(F.col("_is_header"), F.struct("line_no", "line"))
    in_block = Window.partitionBy("log_path", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = tagged.withColumn("_hdr", F.last(header, ignorenulls=True).over(in_block))

    block_last = (
        tagged.where(F.col("_is_header"))
        .groupBy("log_path", "_block")
        .agg(F.max_by(F.struct("line_no", "line"), F.col("line_no")).alias("_last"))
    )
    blocks = tagged.select("log_path", "_block").distinct().join(
        block_last, ["log_path", "_block"], "left"
    )
    earlier = Window.partitionBy("log_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = blocks.select(
        "log_path", "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    joined = scanned.join(carry, ["log_path", "_block"], "left")
    hdr = F.coalesce(F.col("_hdr"), F.col("_carry"))
    samples = joined.where(~F.col("_is_header") & hdr.isNotNull())
    return samples.select(
        "log_path",
        "line_no",
        host_from_path().alias("host_name"),
        hdr["line"].alias("header"),
        F.col("line").alias("values"),
    )


def sample_time(values: str = "values"):
    """Time of a value line: its first field without quotes, first 19 characters."""
    first = F.replace(F.try_element_at(F.split(F.col(values), ",", -1), F.lit(1)), F.lit('"'), F.lit(""))
    return F.try_to_timestamp(F.substring(first, 1, 19), F.lit(SNAPSHOT_TIME_FORMAT))


def latest_samples(samples: DataFrame) -> DataFrame:
    """Newest readable sample of each log (ties to the greatest line number).

    ``max_by`` in a hash aggregate keeps one candidate per file in each
    partial buffer, so a very long file costs no more than a short one.
    """
    timed = samples.withColumn("_ts", sample_time()).where(F.col("_ts").isNotNull())
    best = F.max_by(
        F.struct("line_no", "host_name", "header", "values"), F.struct("_ts", "line_no")
    )
    agg = timed.groupBy("log_path").agg(best.alias("s"))
    return agg.select("log_path", "s.line_no", "s.host_name", "s.header", "s.values")


def with_arrival_text(samples: DataFrame) -> DataFrame:
    """Adds the full timestamp text of a log sample, its first arrival-order key."""
    return samples.withColumn("_ts_text", F.try_element_at(value_parts("values"), F.lit(1)))
