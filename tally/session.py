"""Session defaults and the shared scratch location.

Every job sets the session time zone to UTC, because all stored times are UTC
and Spark renders and truncates timestamps in the session zone.

Intermediate tables (staged loads, stream checkpoints) live under the folder
the cluster names in ``spark.checkpoint.dir``; on a cluster that is shared
storage that survives the loss of any executor.  Only when the setting is
absent (a laptop or a test) do we pick a fresh local folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a new
    local folder is created and registered so that ``DataFrame.checkpoint``
    works in single-machine runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tally-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/tally/{purpose}/{uuid.uuid4().hex}"


class Staging:
    """Intermediate tables of one run, in a new folder of the shared scratch storage.

    They cut the lineage as a reliable checkpoint does, but are compressed, are read by column
    and partition, and go away when the run is done.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.path = scratch_dir(spark, purpose)
        self.tables = 0

    def keep(self, df: DataFrame, by: Sequence[str] = (), group_bytes: int | None = None) -> DataFrame:
        """Compute ``df`` once and read it back, stored in one folder for each value of the columns ``by``.

        ``group_bytes`` bounds the row groups, the least that a task can read.
        """
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        writer = df.write if group_bytes is None else df.write.option("parquet.block.size", group_bytes)
        writer.partitionBy(*by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Remove the tables; nothing that reads them can run after this."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def null_on_error(spark: SparkSession) -> Iterator[None]:
    """Expressions added inside give NULL where a value cannot be computed, instead of failing the job."""
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


@contextmanager
def small_scans(spark: SparkSession, most: int) -> Iterator[None]:
    """Tasks of jobs run inside read at most about ``most`` bytes of files each."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) > most:
        spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_shuffles(spark: SparkSession, partitions: int, most: int) -> Iterator[None]:
    """Tasks of jobs run inside read at most about ``most`` bytes of shuffled rows each.

    Spark merges shuffle partitions up to that size but does not split them for an aggregate or a window,
    so there are at least ``partitions`` of them.
    """
    number, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (number, size)}
    spark.conf.set(number, str(max(int(before[number]), partitions)))
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[size]) > most:
        spark.conf.set(size, str(most))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before appending to a table the same plan reads, so that a lazy
    re-evaluation can never see its own writes.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than that.

    A small table stored as one Parquet row group scans as a single
    partition, which would leave CPU-heavy parsing on one core.  Large inputs
    already have at least as many splits as cores and are returned as they
    are, with no shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
