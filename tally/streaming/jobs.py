"""Stream jobs: the revenue, clickstream and counter workloads fed by ``readStream``.

Each job streams a table folder, stores per-batch partials (or, for counters,
loads each batch into the star schema) and returns the merged result once
everything available has been processed.  Each ``*_stream`` function takes
the folder to stream and a state folder; with the same state folder a later
run resumes exactly where the last one committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import schemas
from tally.operators import revenue as revenue_ops
from tally.operators import web as web_ops
from tally.operators.catalog import compile_catalog
from tally.operators.counters import FACT_KEYS
from tally.session import Staging, prepare, scratch_dir, spread
from tally.sources.logs import LOG_IDS, LOG_ORDER, number_lines, raw_log_text, read_counter_logs, with_arrival_text
from tally.sources.tables import read_or_empty, read_table
from tally.sources.warehouse import CounterWarehouse
from tally.streaming.arrivals import arrived, equal_ends, run_in_order
from tally.streaming.runner import read_batches, run_available, stream_table, write_batch


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


# revenue
def monthly_revenue_stream(spark: SparkSession, payments: DataFrame, state: str) -> DataFrame:
    """Per user and month revenue from a payment stream, merged over all batches."""
    path = f"{state}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(revenue_ops.monthly_revenue(batch), path, batch_id)

    run_available(payments, handle, f"{state}/checkpoint", "monthly_revenue")
    schema = revenue_ops.monthly_revenue(_empty(spark, "game_payments")).schema
    return read_batches(spark, path, schema).groupBy("user_id", "period_month").agg(
        F.sum("month_revenue").cast("decimal(28,2)").alias("month_revenue"),
        F.sum("payment_count").cast("bigint").alias("payment_count"),
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Monthly revenue kept from ``game_payments`` read as a stream."""
    prepare(spark)
    stream = stream_table(spark, data_dir, "game_payments")
    return monthly_revenue_stream(spark, stream, state or scratch_dir(spark, "stream_monthly_revenue"))


# clickstream
def _report_range(events: DataFrame) -> DataFrame:
    lo, hi = web_ops.REPORT_SHARD_RANGE
    return web_ops.filter_shards(events, lo, hi)


def clickstream_stream(spark: SparkSession, events: DataFrame, state: str) -> tuple[DataFrame, DataFrame]:
    """Store segment partials and landing rows of every batch; return (segments, landing rows).

    Late events simply land in a later batch: their partials merge with the
    earlier ones, so lateness never drops or changes anything.

    Both results read the batch's files.  A cached batch would hold every event unpacked, and a task
    would take up the cached rows of a whole file split, many times the split's size.
    """
    seg_path, page_path = f"{state}/segments", f"{state}/landing"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(web_ops.segment_partials(batch), seg_path, batch_id)
        write_batch(web_ops.landing_pages(batch), page_path, batch_id)

    run_available(_report_range(events), handle, f"{state}/checkpoint", "clickstream")
    empty = _empty(spark, "web_events")
    partials = read_batches(spark, seg_path, web_ops.segment_partials(empty).schema)
    pages = read_batches(spark, page_path, web_ops.landing_pages(empty).schema)
    return web_ops.merge_segments(partials), pages


def stream_session_segments(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Session segments kept from ``web_events`` read as a stream."""
    prepare(spark)
    stream = stream_table(spark, data_dir, "web_events")
    segments, _ = clickstream_stream(spark, stream, state or scratch_dir(spark, "stream_session_segments"))
    return segments


def stream_landing_page_report(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Landing page report kept from ``web_events`` read as a stream."""
    prepare(spark)
    stream = stream_table(spark, data_dir, "web_events")
    segments, pages = clickstream_stream(spark, stream, state or scratch_dir(spark, "stream_landing_page_report"))
    return web_ops.report_from_parts(segments, pages)


# counters
def counter_ingest_stream(samples: DataFrame, warehouse: CounterWarehouse, state: str) -> DataFrame:
    """Load each micro-batch of samples into ``warehouse``; return every sample's status.

    The batch id is the load id, so a batch re-run after a failure replaces
    its own statuses and errors and appends no fact row twice.  Each batch is
    checked against everything earlier batches stored, so a late sample of
    any age is accepted when its key is new.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        warehouse.load(spread(batch), load_id=batch_id)

    run_available(samples, handle, f"{state}/checkpoint", "counter_ingest")
    ids = [samples.schema["arrival_seq"]]
    return warehouse.read_statuses(ids).select("arrival_seq", "status")


def stream_counter_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Counter samples loaded from ``counter_samples`` read as a stream."""
    prepare(spark)
    state = state or scratch_dir(spark, "stream_counter_ingest")
    spec = compile_catalog(read_table(spark, data_dir, "etl_fields"))
    warehouse = CounterWarehouse(spark, f"{state}/warehouse", spec)
    stream = stream_table(spark, data_dir, "counter_samples")
    return counter_ingest_stream(stream, warehouse, state)


def stream_counter_ingest_multi_batch(spark: SparkSession, data_dir: str, state: str | None = None, batches: int = 4) -> DataFrame:
    """Load the samples in ``batches`` micro-batches by arrival, then deliver the last one again.

    Returns what each step reported for its samples.  The step after the last batch is the repeated
    delivery, as after a crash between a batch's writes and its commit.  It must report the same and store nothing.
    """
    prepare(spark)
    state = state or scratch_dir(spark, "stream_counter_ingest_multi_batch")
    samples = read_table(spark, data_dir, "counter_samples")
    warehouse = CounterWarehouse(spark, f"{state}/warehouse", compile_catalog(read_table(spark, data_dir, "etl_fields")))

    def load(batch: DataFrame, batch_id: int, step: int | None = None) -> None:
        result = warehouse.load(spread(batch), load_id=batch_id)
        write_batch(result.statuses, f"{state}/steps", step or batch_id + 1)

    ends = equal_ends(samples, "arrival_seq", batches)
    run_in_order(samples, "arrival_seq", ends, load, f"{state}/checkpoint")
    if ends:
        last = arrived(samples, "arrival_seq", ends[-2] if len(ends) > 1 else None, ends[-1])
        load(last, len(ends) - 1, len(ends) + 1)
    schema = T.StructType([samples.schema["arrival_seq"], T.StructField("status", T.StringType()), T.StructField("batch_id", T.LongType())])
    steps = read_or_empty(spark, f"{state}/steps", schema)
    return steps.select(F.col("batch_id").cast("int").alias("step"), "arrival_seq", "status")


def log_file_stream(spark: SparkSession, folder: str, warehouse: CounterWarehouse, state: str, files_at_once: int | None = None) -> DataFrame:
    """Load the log files below ``folder`` as they arrive; return the stored fact keys with the number of their samples.

    A file is delivered whole, once, in some batch, and its lines are numbered and paired with their headers inside
    that batch, so the keys and numbers do not depend on how files fall into batches.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)  # and no columns from folder names
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    counts = f"{state}/arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staging = Staging(spark, "log-lines")
        samples = with_arrival_text(read_counter_logs(number_lines(batch, staging.keep)))
        result = warehouse.load(samples, load_id=batch_id, ids=LOG_IDS, order=LOG_ORDER, keep_staged=True)
        write_batch(result.arrivals.select(*FACT_KEYS, (F.col("rejected") + 1).alias("samples")), counts, batch_id)
        result.discard()
        staging.close()

    run_available(raw_log_text(reader.text(folder)), handle, f"{state}/checkpoint", "log_files")
    keys = warehouse.stored_keys().schema
    schema = T.StructType([*(keys[c] for c in FACT_KEYS), T.StructField("samples", T.LongType())])
    return read_batches(spark, counts, schema).groupBy(*FACT_KEYS).agg(F.sum("samples").alias("samples"))
