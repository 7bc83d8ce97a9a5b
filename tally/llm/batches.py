"""Run a function over the texts of a table, one bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows handed to a text function at once.
SLICE_ROWS = 256


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``SLICE_ROWS`` at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of a column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def map_columns(
    df: DataFrame,
    inputs: Sequence[str],
    keep: Sequence[str],
    results: T.StructType,
    start: Callable[[], Callable[..., Sequence[Sequence]]],
) -> DataFrame:
    """The columns ``keep`` of every row with results computed from the columns ``inputs``.

    ``start`` runs once per task and returns a function that takes the input
    columns of some rows as Arrow arrays and returns one sequence for each field of
    ``results``; if it has a method ``close``, that runs after the task's last row.  Other columns of ``df`` are neither read nor returned.  A
    kept column that shares its name with a result gives way to the result.
    """
    keep = [c for c in keep if c not in results.fieldNames()]
    source = df.select(
        *(F.col(quoted(c)) for c in keep),
        *(F.col(quoted(c)).alias(f"__input_{i}") for i, c in enumerate(inputs)),
    )
    schema = T.StructType([df.schema[c] for c in keep] + list(results.fields))
    n = len(keep)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        work, fields = start(), to_arrow_schema(results)
        for part in slices(batches):
            made = work(*part.columns[n:])
            columns = [pa.array(x, type=f.type) for x, f in zip(made, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:n], *columns], names=[*keep, *fields.names])
        if hasattr(work, "close"):
            work.close()

    return source.mapInArrow(run, schema)


def filter_texts(
    df: DataFrame, text: str, start: Callable[[], Callable[[list[bytes]], Sequence[bool]]]
) -> DataFrame:
    """The rows of ``df``, with all their columns, whose text a function accepts."""
    at = df.columns.index(text)

    def run(batches):
        accept = start()
        for part in slices(batches):
            yield part.filter(pa.array(accept(utf8(part.column(at))), type=pa.bool_()))

    return df.mapInArrow(run, df.schema)
