"""The latest earlier entry for each row, with no task that sees a key's whole history.

Time is cut into blocks.  Inside a block, a window carries the latest entry forward.  What a block starts
with comes from a second window over its key's blocks, which holds one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, entries: DataFrame, key: str, at: str, value: str, block: int) -> DataFrame:
    """Add ``value`` of the same key's latest entry at or before the row's time, else NULL.

    ``entries`` has the columns ``key``, ``at`` and ``value`` (not NULL), with at most one entry for a key and time.
    ``at`` is a whole number, and ``block`` the length of a block in its unit.  Rows without a key get NULL.
    """
    asked = rows.select(key).where(F.col(key).isNotNull()).distinct()
    known = entries.join(asked, key, "left_semi").withColumn("_block", F.floor(F.col(at) / F.lit(block)))
    kind = entries.schema[value].dataType
    questions = rows.withColumns({"_block": F.floor(F.col(at) / F.lit(block)), value: F.lit(None).cast(kind), "_asks": F.lit(True)})
    mixed = questions.unionByName(known.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
    # entries come before rows of the same time
    inside = Window.partitionBy(key, "_block").orderBy(at, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = mixed.withColumn("_inside", F.last(value, ignorenulls=True).over(inside)).where("_asks")

    ends = mixed.groupBy(key, "_block").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.where(F.col(key).isNotNull()).select(key, "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    joined = found.join(starts, [key, "_block"], "left")
    latest = F.when(F.col(key).isNotNull(), F.coalesce("_inside", "_start"))
    return joined.select(*rows.columns, latest.alias(value))
