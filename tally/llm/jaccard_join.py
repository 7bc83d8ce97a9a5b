"""Exact Jaccard join of texts on their word n-grams, as connected groups.

A text's set holds its distinct shingles of n consecutive words (A-Z folded to a-z); a
text of fewer words has its whole sequence as the only one, and a null, empty or blank
text has none and links with nothing.  Two texts link when their sets have a Jaccard
similarity of at least ``percent`` / 100.  The result names, for each document, the
smallest document id it reaches over links.

The join is size-aware.  Shingles are ordered from rare to frequent, by the
frequency of their rarest word, and two linked sets of sizes up to m must share k of the first
m - ceil(percent * m / 100) + k shingles:

* small sets emit every pair (k = 2) of those first shingles as a hashed key;
* large sets go into inverted lists by single shingle (k = 1);
* sets near the boundary do both, and the boundary is where the rows emitted by the one
  and the list entries read by the other cost least over the sizes at hand.

Equal sets are reduced to one first.  Sets that meet under a key are told apart by sketches, which never part
two linked sets.  What is left forms families through spanning links, never all pairs.  Without the sketches, chance
meetings would chain unrelated sets into families that grow faster than the corpus.  Families are then compared exactly in
tiles of bounded size: a family that exceeds a tile is split by size, as linked sets are of similar size,
and dealt into blocks, and each pair of blocks is one tile.  A tile returns one link for each member at most.

Rows that repeat a document are returned each.  A null id is never the smallest, unless a group
has no other.  Columns other than the two named are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.batches import map_columns, quoted, slices, utf8
from tally.llm.components import connected_components
from tally.llm.storage import stored
from tally.llm.words import mix, shingle_hashes, word_hashes

WORDS = 5
PERCENT = 80
#: Slots in which all words of the corpus are counted, to order shingles by frequency.
SLOT_BITS = 23
CHUNK_BITS = 16
#: Sizes up to which small sets are considered, and the cost of a list entry in emitted pairs.
LARGEST_SMALL = 1024
SCAN_COST = 3.0
#: Members and shingles of one block of a family.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
#: Bits of the smallest sketch, and of the filter that spares most texts a shuffle.
SKETCH_BITS = 256
FILTER_BITS = 26


def shingle_set(data: bytes, words: int) -> np.ndarray:
    """Sorted fingerprints of the distinct shingles of a text."""
    return np.unique(shingle_hashes(word_hashes(data, lower=True), words))


def slot(words: np.ndarray) -> np.ndarray:
    """The counter of each word."""
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares at least with any set it links with."""
    return -(-percent * size // 100)


def choose_boundary(sizes: np.ndarray, percent: int) -> int:
    """Size from which sets go to inverted lists; ``sizes[n]`` counts the sets of size n."""
    n = np.arange(len(sizes))
    rest = n + (-percent * n // 100)
    pairs = sizes * (rest + 2) * (rest + 1) / 2
    entries = sizes * (rest + 1) * SCAN_COST
    # Sets a little below the boundary pay for both.
    below = np.concatenate([[0], np.cumsum(pairs)])
    listed = np.concatenate([np.cumsum(entries[::-1])[::-1], [0]])
    return int(np.argmin([below[b] + listed[percent * b // 100] for b in range(len(sizes) + 1)]))


def _counted(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequency class of each slot, and how many texts have each size, over the whole corpus.

    Every task counts into a table of fixed size; the tables are summed by chunk in
    parallel, and the driver receives one fixed-size table whatever the corpus holds.
    """
    width = 1 << CHUNK_BITS

    def count(batches):
        slots, sizes = np.zeros(1 << SLOT_BITS, dtype="u1"), np.zeros(LARGEST_SMALL + 1, dtype="<i8")
        for batch in batches:
            for data in utf8(batch.column(0)):
                found = word_hashes(data, lower=True)
                places, times = np.unique(slot(found), return_counts=True)
                slots[places] = np.minimum(slots[places] + times, 255)  # frequent enough for any order
                sizes[min(len(found), LARGEST_SMALL)] += 1
        for chunk, counts in enumerate([*slots.reshape(-1, width), sizes]):
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([counts.tobytes()])], names=["chunk", "counts"])

    last = 1 << (SLOT_BITS - CHUNK_BITS)

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, "<i8" if chunk == last else "u1").astype("<i8")
        for chunk, counts in total.items():
            row = counts if chunk == last else np.round(4 * np.log2(counts + 1)).astype("u1")
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([row.tobytes()])], names=["chunk", "counts"])

    schema = "chunk long, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    *slots, sizes = [r.counts for r in sorted(summed, key=lambda r: r.chunk)] or [bytes(1 << SLOT_BITS), b""]
    return np.frombuffer(b"".join(slots), dtype="u1"), np.frombuffer(sizes, dtype="<i8")


def ordered_set(data: bytes, words: int, classes: np.ndarray) -> np.ndarray:
    """Fingerprints of the distinct shingles of a text, from rare to frequent.

    The upper bits hold the frequency class of the shingle's rarest word, which bounds its own.
    """
    found = word_hashes(data, lower=True)
    if not len(found):
        return found
    shingles = shingle_hashes(found, words)
    of_words = classes[slot(found)]
    rank = np.min([of_words[i : i + len(shingles)] for i in range(len(found) - len(shingles) + 1)], axis=0)
    return np.unique((rank.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)))


def signature(found: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """Keys under which an ordered set meets every other set that it links with."""
    size = len(found)
    if size * (100 - percent) < percent:  # too small to link with a different set
        return np.empty(0, dtype=np.int64)
    rest = size - least_overlap(size, percent)
    first = mix(found[: rest + 2])
    keys = []
    if size < boundary:
        a, b = np.triu_indices(len(first), 1)
        keys.append(mix(first[a] * np.uint64(3) + first[b]))
    if 100 * size >= percent * boundary:
        keys.append(first[: rest + 1])
    # Linked sets have sizes of one class or, near its end, of the next.
    classes = {size.bit_length(), (100 * size // percent).bit_length()}
    return np.concatenate([mix(k + np.uint64(c)) for c in sorted(classes) for k in keys]).view(np.int64)


def sketch(found: np.ndarray) -> bytes:
    """One bit for each slot that holds an odd number of a set's shingles; larger sets have more slots."""
    width = max(SKETCH_BITS, 1 << len(found).bit_length())
    slots = (found & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=width) & 1).astype(bool)).tobytes()


def possible_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Spanning links of the sets whose sketches allow that they link.

    Two sketches differ in at most as many bits as the sets in shingles.  A longer sketch is folded to the
    shortest, which keeps this true.
    """
    width = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, dtype=np.uint64).reshape(-1, width // 8), axis=0) for x in sketches])
    left, out = np.arange(len(sizes)), []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            at = reached.pop()
            apart = np.bitwise_count(folded[left] ^ folded[at]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (sizes[left] + sizes[at]) * (100 - percent)
            new, left = left[near].tolist(), left[~near]
            reached += new
            out += [(int(root), i) for i in new]
    return out


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets link with which, as a square table, by exact intersection sizes."""
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(count, dtype=np.int32), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((count, count), dtype=np.float64)
    width = max(256, (4 << 20) // count)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        has = np.zeros((count, width), dtype=np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        both += has @ has.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def spanning_links(links: np.ndarray) -> list[tuple[int, int]]:
    """One link for each member but the first of every connected group."""
    left, out = np.ones(len(links), dtype=bool), []
    for root in range(len(links)):
        if not left[root]:
            continue
        left[root] = False
        reached = [root]
        while reached:
            new = np.flatnonzero(links[reached.pop()] & left)
            left[new] = False
            reached += new.tolist()
            out += [(root, i) for i in new.tolist()]
    return out


def _compare_tiles(words: int, percent: int):
    """Read tiles one after another (rows sorted by tile) and return their links."""

    def run(batches):
        tile, names, sets = None, [], []

        def links():
            found = [(names[a], names[b]) for a, b in spanning_links(linked(sets, percent))] if len(sets) > 1 else []
            return pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

        for part in slices(batches):
            for at, name, data in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2)), strict=True):
                if at != tile:
                    yield links()
                    tile, names, sets = at, [], []
                names.append(name)
                sets.append(shingle_set(data, words))
        yield links()

    return run


def _compare_sketches(percent: int):
    """Read groups one after another (rows sorted by group) and return the links that their sketches allow."""

    def run(batches):
        group, names, sizes, sketches = None, [], [], []

        def links():
            found = possible_links(np.array(sizes), sketches, percent) if len(names) > 1 else []
            a, b = ([names[pair[side]] for pair in found] for side in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for at, name, size, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != group:
                    if len(names) > 1:
                        yield links()
                    group, names, sizes, sketches = at, [], [], []
                names.append(name)
                sizes.append(size)
                sketches.append(bits)
        yield links()

    return run


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``set`` and ``family`` of the sets that meet another one under some key and may link with it."""
    one_each = sets.groupBy("set").agg(F.first("keys").alias("keys"))
    of_key = Window.partitionBy("key")
    # Near copies meet under many keys; keys with the same sets make one group.
    group = F.bit_xor(F.xxhash64("set")).over(of_key).alias("group")
    keyed = one_each.select("set", F.explode("keys").alias("key")).select("set", group, F.count("*").over(of_key).alias("n"))
    met = keyed.where("n > 1").select("group", "set").distinct()
    sketches = sets.groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    groups = met.join(sketches, "set").select("group", "set", "n_shingles", "sketch").repartition("group").sortWithinPartitions("group")
    edges = groups.mapInArrow(_compare_sketches(percent), "a long, b long")
    return connected_components(edges).select(F.col("node").alias("set"), F.col("component").alias("family"))


def _possibly_in(hashes: DataFrame, column: str) -> Callable[[DataFrame, bool], DataFrame]:
    """A filter for rows by their ``column``: those whose value may be in ``hashes``, or those whose value is not.

    It is a table of bits whose size does not depend on the data.  A join behind it shuffles few rows besides those it needs.
    """
    slot = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    rows = hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    shared = hashes.sparkSession.sparkContext.broadcast(table)

    def choose(df: DataFrame, inside: bool = True) -> DataFrame:
        place = df.columns.index(column)

        def run(batches):
            for batch in batches:
                values = batch.column(place).to_numpy()
                found = shared.value[(values & ((1 << FILTER_BITS) - 1)) >> 6] >> (values & 63) & 1
                yield batch.filter(pa.array(found == inside))

        return df.mapInArrow(run, df.schema)

    return choose


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Deal each family into blocks and give every pair of blocks a tile.

    A family of several blocks is first split by size.  Sizes are graded so that linked sets are at
    most one grade apart, and each grade is compared with itself and the next one only.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    # The small addition keeps rounding from moving linked sets two grades apart.
    own = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-9))
    whole = F.col("blocks") == 1
    graded = (
        members.join(members.groupBy("family").agg(blocks), "family")
        .withColumn("grade", F.explode(F.when(whole, F.array(F.lit(-2).cast("long"))).otherwise(F.array(own, own - 1))))
        .withColumn("lower", whole | (F.col("grade") == own))
        .drop("blocks")
    )
    # Without a set of the lower grade, all pairs are compared one grade up.
    groups = graded.groupBy("family", "grade").agg(blocks, F.max("lower").alias("needed"), F.count("*").alias("n"))
    dealt = graded.join(groups.where("needed and n > 1").drop("needed", "n"), ["family", "grade"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    # With several blocks, the tile of a block with itself is part of its tiles with the others.
    dealt = dealt.where("blocks = 1 or block != other")
    return dealt.withColumn("tile", F.xxhash64("family", "grade", F.least("block", "other"), F.greatest("block", "other")))


def _components(docs: DataFrame, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component`` of every document; the last is null without words."""
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    classes, sizes = _counted(docs)
    boundary = choose_boundary(sizes, percent)
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def start():
        def work(column):
            found = [ordered_set(data, words, shared.value) for data in utf8(column)]
            names = [int(mix(mix(x).sum(keepdims=True)).view(np.int64)[0]) if len(x) else None for x in found]
            keys = [signature(x, boundary, percent) for x in found]
            return [len(x) for x in found], names, keys, [sketch(x) if len(k) else None for x, k in zip(found, keys)]

        return work

    kinds = {"n_shingles": T.LongType(), "set": T.LongType(), "keys": T.ArrayType(T.LongType()), "sketch": T.BinaryType()}
    fields = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    named = docs.withColumn("text_hash", F.xxhash64("text"))
    found = stored(map_columns(named, ["text"], ["doc_id", "text_hash"], fields, start))
    meeting = found.where("size(keys) > 0")
    families = _families(meeting, percent)
    one = F.min(F.struct(F.col("doc_id").alias("one_id"), F.col("text_hash").alias("one_hash"), "n_shingles")).alias("one")
    members = stored(meeting.groupBy("set").agg(one).select("set", "one.*").join(families, "set"))
    is_one = F.col("doc_id").eqNullSafe(F.col("one_id")) & (F.col("text_hash") == F.col("one_hash"))
    wanted = _possibly_in(members.select(F.col("one_hash").alias("text_hash")), "text_hash")
    placed = wanted(named).join(_tiles(members, percent), is_one).select("tile", "set", "text")
    links = placed.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare_tiles(words, percent), "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("set"), "component")

    return found.drop("keys", "sketch").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set")).drop("set")


def jaccard_groups(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document; ``percent`` is 70 to 100."""
    reached = _components(docs, words, percent, doc_id, text).drop("text_hash")
    least = reached.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return reached.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns; texts without words all stay.

    It is the one with the smallest id, nulls last, and of several texts with that id the one with the
    smallest hash.  Of rows that repeat both id and text, one stays.
    """
    members = _components(docs, words, percent, doc_id, text).where("component is not null")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = members.groupBy("component").agg(F.min(order).alias("first"))
    names = [F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")]
    judged = stored(members.join(first, "component").select(*names, order.eqNullSafe(F.col("first")).alias("stays")))
    gone = judged.where("not stays").select("__id", "__hash")
    repeated = judged.where("stays").groupBy("__id", "__hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    hashed = docs.withColumn("__text_hash", F.xxhash64(quoted(text)))
    same = F.col(quoted(doc_id)).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    copies = None if repeated.isEmpty() else hashed.join(repeated, same, "left_semi").dropDuplicates([doc_id, text])
    if copies is not None:
        gone = gone.unionByName(repeated)
    # Most documents stay; only the others and a few more are shuffled.
    concerned = _possibly_in(gone.select(F.col("__hash").alias("__text_hash")), "__text_hash")
    left = concerned(hashed, inside=False).unionByName(concerned(hashed).join(gone, same, "left_anti"))
    return (left if copies is None else left.unionByName(copies)).drop("__text_hash")
