"""Running totals over a whole table in a global order, without one task that sees it all.

The rows are sorted into ranges.  Each range adds up its own rows, a prefix sum over the ranges gives
what stands before each of them, and every row adds the two.  A group may span any number of
ranges, so one that holds most of the table is spread like the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored


def with_total_before(df: DataFrame, value: str, order: Sequence[str], within: Sequence[str] = (), name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows, by ``order``, of the same group.

    ``within`` names the group's columns, which must not be null; without any, all rows are one group.
    Rows that tie in ``order`` come in an arbitrary order, which is the same for all that is
    computed from the result.  ``value`` must be a long without nulls.
    """
    ranged = stored(
        df.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns({"__range": F.spark_partition_id(), "__row": F.monotonically_increasing_id()})
    )
    earlier = lambda over: F.coalesce(F.sum(value).over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy("__range", *within).agg(F.sum(value).alias(value))
    starts = ranges.select("__range", *within, earlier(Window.partitionBy(*within).orderBy("__range")).alias("__start"))
    inside = ranged.withColumn("__inside", earlier(Window.partitionBy("__range", *within).orderBy("__row")))
    return inside.join(starts, ["__range", *within]).select(*df.columns, (F.col("__start") + F.col("__inside")).alias(name))
