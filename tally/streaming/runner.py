"""Structured Streaming plumbing shared by the stream jobs.

Every stream job is ``readStream`` over a table folder, then a
``foreachBatch`` handler that turns each micro-batch into mergeable partial
results and stores them under ``batch_id=<n>`` with dynamic partition
overwrite.  The streaming checkpoint records which batches committed; a batch
that is re-run after a failure replaces only its own partition, so nothing is
lost or counted twice.  Readers merge the stored partials with an ordinary
aggregation.  No state store is used: partials are append-only tables whose
size grows with distinct keys per batch, not with the history of the stream,
and no watermark is needed because no late row is ever dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import schemas
from tally.sources.tables import read_or_empty, table_path

BATCH_COLUMN = "batch_id"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``data_dir`` with its declared schema.

    A table is a folder ``<name>.parquet`` of files, with or without partition
    folders, or a single file of that name.  New files that arrive later are
    picked up by the next trigger.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    # The source of a stream must be a folder, so a single file is picked from its parent.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = located.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(located) and system.getFileStatus(located).isDirectory()


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of one folder with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``batch_id=<n>``, replacing a failed earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored batch rows of ``path`` (empty when no batch has written yet)."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return read_or_empty(spark, path, full).drop(BATCH_COLUMN)


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Process everything the source holds now, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch.  A long-running deployment would use a processing-time trigger
    with the same handler and checkpoint instead.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
