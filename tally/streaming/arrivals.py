"""A stream that delivers a stored table in the order in which its rows arrived.

The stream itself carries only ranges of the arrival number, one per micro-batch.  The batch handler
reads the rows of its range from the table, so Spark scans them in parallel and skips the
files of other ranges.  The offset is the last number delivered.  A restart goes on after it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tally.operators.stats import value_at_rank


class ArrivalRanges(DataSource):
    """Ranges ``(after, upto]`` that end at the numbers in the option ``ends``, one at a time."""

    @classmethod
    def name(cls) -> str:
        return "arrival_ranges"

    def schema(self) -> str:
        return "after long, upto long"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _RangeReader(json.loads(self.options["ends"]))


class _RangeReader(SimpleDataSourceStreamReader):
    def __init__(self, ends: list[int]) -> None:
        self.ends = ends

    def initialOffset(self) -> dict:
        return {"upto": None}

    def read(self, start: dict):
        left = [end for end in self.ends if start["upto"] is None or end > start["upto"]]
        if not left:
            return iter([]), start
        return iter([(start["upto"], left[0])]), {"upto": left[0]}

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter([(start["upto"], end["upto"])])


def equal_ends(table: DataFrame, number: str, batches: int) -> list[int]:
    """The last arrival numbers of ``batches`` batches of equal size; the first ones hold one row more if need be."""
    values = table.select(F.col(number).alias("v"))
    rows, extra = divmod(values.count(), batches)
    ranks = [i * rows + min(i, extra) for i in range(1, batches + 1)]
    return [int(value_at_rank(values, rank)) for rank in sorted(set(ranks) - {0})]


def arrived(table: DataFrame, number: str, after: int | None, upto: int) -> DataFrame:
    """The rows of one range."""
    rows = table.where(F.col(number) <= upto)
    return rows if after is None else rows.where(F.col(number) > after)


def run_in_order(table: DataFrame, number: str, ends: list[int], handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand the rows up to each of ``ends`` to ``handler``, batch by batch, and stop after the last."""
    spark = table.sparkSession
    spark.dataSource.register(ArrivalRanges)

    def handle(ranges: DataFrame, batch_id: int) -> None:
        for after, upto in ranges.collect():
            handler(arrived(table, number, after, upto), batch_id)

    stream = spark.readStream.format("arrival_ranges").option("ends", json.dumps(ends)).load()
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
