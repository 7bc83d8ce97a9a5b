"""Place rows in shards through a permutation-filled lookup table.

The table has a prime number of slots.  Each shard has its own order of preference over
all slots, a permutation given by an offset and a step from a hash of its name.  The shards
take turns, each claiming the first free slot of its order, until the table is full.
Every shard so owns an equal share of the slots (to within one), and adding or removing a
shard moves few slots besides its own.  A row goes to the owner of the slot its key hashes to:
one broadcast lookup in a table whose size depends on ``slots`` alone.

Equal keys go to the same shard.  Rows without a key are spread by a hash of the whole row,
so that they cannot pile up.  Other columns pass through; one named like the result is replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.batches import quoted

#: A prime some hundred times larger than the number of shards.
SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard, as its position in ``shards``, that owns each slot."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards must have distinct names and be no more than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    owner = [-1] * slots
    for turn in range(slots):
        order = orders[turn % len(shards)]
        while owner[order[0]] >= 0:
            order[0] = (order[0] + order[1]) % slots
        owner[order[0]] = turn % len(shards)
    return owner


def assign_shards(df: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS, to: str = "shard") -> DataFrame:
    """``df`` with the name of each row's shard in column ``to``."""
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("__slot", "__owner"))
    table = table.select("__slot", F.element_at(names, F.col("__owner").cast("int") + 1).alias("__shard"))
    columns = [F.col(quoted(c)) for c in df.columns]
    hashed = F.when(F.col(quoted(key)).isNull(), F.xxhash64(*columns)).otherwise(F.xxhash64(quoted(key)))
    placed = df.withColumn("__slot", F.pmod(hashed, F.lit(slots)).cast("int")).join(F.broadcast(table), "__slot")
    return placed.select(*(c for c, name in zip(columns, df.columns, strict=True) if name != to), F.col("__shard").alias(to))


def write_shards(df: DataFrame, folder: str, shards: Sequence[str], key: str = "doc_id", files: int = 1) -> None:
    """Write ``df`` as Parquet with one subfolder for each shard and up to ``files`` files in each."""
    placed = assign_shards(df, shards, key)
    part = F.pmod(F.xxhash64(*(F.col(quoted(c)) for c in df.columns)), F.lit(files))
    placed.repartition(len(shards) * files, "shard", part).write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_shards`` wrote, of the given schema, each with the name of its ``shard``."""
    fields = [f for f in schema if f.name != "shard"]
    return spark.read.schema(T.StructType([*fields, T.StructField("shard", T.StringType())])).parquet(folder)
