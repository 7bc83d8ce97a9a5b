"""Order statistics computed without sorting or collecting a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_at_rank(values: DataFrame, rank: int, accuracy: int = 100_000) -> float:
    """The value ``v`` with the given rank, counted from 1, in ascending order.

    Approximate quantiles on both sides of the rank are counted exactly and narrow the
    range.  Each pass leaves about 4 / ``accuracy`` of the values, so very few are needed.
    """
    below = 0
    while True:
        n = values.count()
        at = (rank - below) / n
        near = [min(1.0, max(0.0, at + step / accuracy)) for step in (-2, 0, 2)]
        pivots = sorted(set(values.agg(F.percentile_approx("v", near, accuracy)).first()[0]))
        counts = values.agg(
            *[F.count_if(F.col("v") < F.lit(p)) for p in pivots], *[F.count_if(F.col("v") <= F.lit(p)) for p in pivots]
        ).first()
        start = below
        for pivot, less, upto in zip(pivots, counts, counts[len(pivots) :]):
            if start + less < rank <= start + upto:
                return pivot
            if rank <= start + less:
                values = values.where(F.col("v") < F.lit(pivot))
                break
            values, below = values.where(F.col("v") > F.lit(pivot)), start + upto


def exact_median(df: DataFrame, column: str, accuracy: int = 100_000) -> float | None:
    """Exact median of a numeric column (the mean of the two middle values for even counts)."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if not n:
        return None
    low = value_at_rank(values, (n + 1) // 2, accuracy)
    return (low + (low if n % 2 else value_at_rank(values, n // 2 + 1, accuracy))) / 2.0
