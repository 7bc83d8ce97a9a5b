"""Drop lines that repeat an earlier line of the corpus, word for word or but for one edit.

Two lines match when one word replaced, inserted or removed at most turns one into the
other (white space and the case of A-Z aside).  This holds for lines of ``NEAR_WORDS`` words
or more.  With fewer, one word makes another statement ("Yes, please." and "No, please."), so
shorter lines match only word for word.  A line without words matches nothing.  A line is a duplicate
when any earlier line matches it; documents count in the order of their ids, nulls first.

Near matches come from a deletion-neighbourhood join.  Each line emits the hash of
itself and of every variant with one word left out.  Lines with the same variant and
the same gap differ by a replacement; a line that equals a variant of another differs
by an insertion.  Both are edit distance one by construction, so the join key is also
the check.  Two steps keep this small: copies are first reduced to their earliest
occurrence, and of two lines within one edit either the first or the last half is
equal, so only lines that share a half with another line emit variants.  Groups are
reduced to their earliest lines by partial aggregation, and no pairs are formed within a group.

Null and empty texts have no lines.  Rows that repeat both id and text count as one
document and are treated alike.  Other columns are ignored by ``duplicate_lines`` and
passed through by ``drop_duplicate_lines``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.batches import map_columns, quoted, utf8
from tally.llm.storage import stored
from tally.llm.words import BASE, INVERSE, located_words, mix, powers

#: Words that a line must have to match another one but for one edit.
NEAR_WORDS = 8


class HashedLines:
    """Hashes of the lines of one text and of any run of words inside a line."""

    def __init__(self, data: bytes) -> None:
        self.words, places = located_words(data, lower=True)
        size = max(1 << 12, 1 << int(len(self.words)).bit_length())
        self.powers, self.inverse = powers(BASE, size), powers(INVERSE, size)
        self.sums = np.zeros(len(self.words) + 1, dtype=np.uint64)
        np.cumsum(self.words * self.powers[: len(self.words)], out=self.sums[1:])
        breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
        edges = np.concatenate([[0], np.searchsorted(places, breaks), [len(self.words)]])
        self.starts, self.ends = edges[:-1], edges[1:]

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to ``end``, wherever they stand in the text."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def without_one(self, line: int) -> np.ndarray:
        """Hashes of a line with each of its words left out in turn."""
        start, end = self.starts[line], self.ends[line]
        at = np.arange(start, end)
        return self.run(np.full(end - start, start), at) + (self.sums[end] - self.sums[at + 1]) * self.inverse[start + 1]


def half_lengths(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the halves that a line of ``n`` words shares with lines of n or n + 1, and of n - 1 words."""
    return n // 2, (n - 1) // 2


def _signed(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes).view(np.int64)


def _line_rows():
    def work(column):
        lines, hashes, halves = [], [], []
        for data in utf8(column):
            t = HashedLines(data)
            n = t.ends - t.starts
            filled = np.flatnonzero(n)
            start, end, n = t.starts[filled], t.ends[filled], n[filled]
            hashes.append(_signed(t.run(start, end) + n.astype(np.uint64)))
            lines.append(filled)
            long = n >= NEAR_WORDS
            start, end, n = start[long], end[long], n[long]
            same, shorter = half_lengths(n)
            keys = [
                _signed(mix(t.run(a, b)) + np.uint64(side) + k.astype(np.uint64))
                for k in (same, shorter)
                for side, a, b in ((0, start, start + k), (1 << 40, end - k, end))
            ]
            near = iter(np.stack(keys, axis=1))
            halves.append([next(near) if x else None for x in long])
        return lines, hashes, halves

    return work


#: What a row of the neighbourhood stands for: a variant with its gap, a variant alone, or a whole line.
REPLACED, SHORTER, WHOLE = 0, 1, 2


def _variant_rows():
    def work(column, wanted):
        lines, keys, roles = [], [], []
        for data, numbers in zip(utf8(column), wanted.to_pylist(), strict=True):
            t = HashedLines(data)
            at, key, role = [], [], []
            for line in numbers:
                variants = t.without_one(line)
                gaps = np.arange(1, len(variants) + 1, dtype=np.uint64)
                itself = t.run(t.starts[line : line + 1], t.ends[line : line + 1])
                key += [_signed(mix(variants) + gaps), _signed(variants), _signed(itself)]
                role.append(np.repeat([REPLACED, SHORTER, WHOLE], [len(gaps), len(gaps), 1]))
                at.append(np.full(len(role[-1]), line))
            lines.append(np.concatenate(at))
            keys.append(np.concatenate(key))
            roles.append(np.concatenate(role))
        return lines, keys, roles

    return work


def _arrays(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in kinds.items()])


def _source(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        F.col(quoted(doc_id)).alias("doc_id"), F.xxhash64(quoted(text)).alias("text_hash"), F.col(quoted(text)).alias("text")
    )


def _one_row_each(found: DataFrame, *values: str) -> DataFrame:
    """Unfold parallel arrays into rows with the ``place`` (document and line) they belong to."""
    return found.select("doc_id", "text_hash", F.explode(F.arrays_zip("line", *values)).alias("row")).select(
        F.struct("doc_id", "text_hash", "row.line").alias("place"), *(F.col(f"row.{v}").alias(v) for v in values)
    )


def _lines_sharing_a_half(first: DataFrame) -> DataFrame:
    """The lines, as lists by document, that share their first or last half with a different line."""
    halves = first.select("hash", "place", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b").select("half")
    return (
        halves.join(shared, "half")
        .groupBy(F.col("place.doc_id").alias("wanted_id"), F.col("place.text_hash").alias("wanted_hash"))
        .agg(F.collect_set("place.line").alias("wanted"))
    )


def _one_edit_apart(variants: DataFrame) -> DataFrame:
    """For each line, the earliest line before it whose neighbourhood meets its own."""
    earliest = [F.min(F.when(F.col("role") == r, F.col("place"))).alias(f"first_{r}") for r in (REPLACED, SHORTER, WHOLE)]
    met = variants.groupBy("key").agg(F.count("*").alias("n"), *earliest).where("n > 1").drop("n")
    partner = (
        F.when(F.col("role") == REPLACED, F.col(f"first_{REPLACED}"))
        .when(F.col("role") == SHORTER, F.col(f"first_{WHOLE}"))
        .otherwise(F.col(f"first_{SHORTER}"))
    )
    return (
        variants.join(met, "key")
        .select("place", partner.alias("first"))
        .where("first < place")
        .groupBy("place")
        .agg(F.min("first").alias("first"))
    )


def duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that repeats an earlier one, and the earliest line that it matches.

    Returns ``doc_id``, ``text_hash`` (tells apart documents that share an id), ``line``
    (from 0), ``first_doc_id``, ``first_line`` and ``exact``.
    """
    source = _source(docs, doc_id, text)
    line = T.StructField("line", T.ArrayType(T.LongType()))
    hashed = T.StructType(
        [line, T.StructField("hash", T.ArrayType(T.LongType())), T.StructField("halves", T.ArrayType(T.ArrayType(T.LongType())))]
    )
    found = map_columns(source, ["text"], ["doc_id", "text_hash"], hashed, _line_rows)
    lines = stored(_one_row_each(found, "hash", "halves"))
    first = lines.groupBy("hash").agg(F.min(F.struct("place", "halves")).alias("first")).select("hash", "first.*")
    wanted = _lines_sharing_a_half(first)
    same_document = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash"))
    keyed = T.StructType([line, *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("key", "role"))])
    neighbourhood = map_columns(
        source.join(wanted, same_document), ["text", "wanted"], ["doc_id", "text_hash"], keyed, _variant_rows
    )
    near = stored(_one_edit_apart(stored(_one_row_each(neighbourhood, "key", "role"))))
    # a copy of a line that itself is near an earlier one matches that one too
    origins = first.select("hash", "place").join(near.withColumnRenamed("first", "near"), "place", "left")
    copies = (
        lines.select("hash", "place")
        .join(origins.withColumnRenamed("place", "origin"), "hash")
        .where("origin < place")
        .select("place", F.coalesce("near", "origin").alias("first"), F.col("near").isNull().alias("exact"))
    )
    return copies.unionByName(near.withColumn("exact", F.lit(False))).select(
        "place.*", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"), "exact"
    )


def drop_duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their duplicate lines, with all their columns.

    A document of which only lines without words are left goes as a whole; one that loses
    nothing stays as it is, even if it is empty.
    """
    drops = (
        duplicate_lines(docs, doc_id, text)
        .groupBy(F.col("doc_id").alias("__drop_id"), F.col("text_hash").alias("__drop_hash"))
        .agg(F.collect_set("line").alias("__drops"))
    )
    same_document = F.col(quoted(doc_id)).eqNullSafe(F.col("__drop_id")) & (
        F.xxhash64(quoted(text)) == F.col("__drop_hash")
    )
    joined = docs.join(drops, same_document, "left")

    def start():
        def rest(value: str | None, drops: list[int] | None) -> str | None:
            if not drops:
                return value
            gone = set(drops)
            left = [x for i, x in enumerate(value.split("\n")) if i not in gone]
            return "\n".join(left) if any(x.strip(" \t\r\v\f") for x in left) else None

        def work(texts, drops):
            drops = drops.to_pylist()
            made = [rest(value, gone) for value, gone in zip(texts.to_pylist(), drops, strict=True)]
            return made, [not gone or value is not None for value, gone in zip(made, drops, strict=True)]

        return work

    results = T.StructType([T.StructField(text, T.StringType()), T.StructField("__stays", T.BooleanType())])
    cleaned = map_columns(joined, [text, "__drops"], docs.columns, results, start)
    return cleaned.where("__stays").select(*(quoted(c) for c in docs.columns))
