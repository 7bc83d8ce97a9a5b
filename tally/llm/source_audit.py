"""Audit how far the sources of a corpus differ in their use of words, language by language.

A term's share in a group of documents is an integer: 1 plus a thousand millionth part of the
smoothed share of its count.  Two groups differ at a term by the squared difference of their shares over the sum.
The audit sums this up over all terms of a language for every two sources, and lists the
terms that are typical of each source.

Most sources lack most terms, so nothing runs over all terms of all pairs.  A pair starts
with the value it would have if neither source had any term.  Each term that a source does have
corrects all its pairs.  Where both have the term, a second correction is due, and those
come from a frequent-pattern tree: the row of a term lists the sources that have it, in order, with
their shares, and terms with the same beginning share a path.  A node stands for all
terms below it, so the correction for it and each of its ancestors is computed once and multiplied.  The
tree is kept as its sorted rows, in which a node is a run of rows with one beginning; a
table of any size is split between rows, which only repeats the nodes at the cut.

Terms are runs of ASCII letters and other non-ASCII characters, with A-Z in lower case.  Null texts,
languages and sources count as empty.  Groups without terms take part, with counts of 0.  Every row
counts as a document, repeated ones too.  Other columns are ignored.  An empty table gives an empty audit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.batches import quoted, slices, utf8
from tally.llm.storage import stored
from tally.llm.words import blocks

#: Bytes of text split into terms at once, and counts that a task holds before it passes them on.
BLOCK = 1 << 22
HELD_COUNTS = 750_000
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_COUNTS = "lang string, term string, docs long, source_no array<int>, n array<long>"


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts with their numbers, up to about ``BLOCK`` bytes at once; longer ones are cut between terms."""
    numbers, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for at, end in blocks(text, BLOCK):
            numbers.append(i)
            pieces.append(text[at:end])
            size += end - at
            if size >= BLOCK:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
    yield numbers, pieces


def _terms(numbers: list[int], pieces: list[bytes]) -> pa.Table:
    """Every term of some texts, with the number of its text."""
    data = np.frombuffer(b" " + b" ".join(pieces).translate(_LETTERS), dtype=np.uint8)
    letters = data != 32
    starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    ends = np.cumsum([len(x) + 1 for x in pieces]) if pieces else np.empty(0, dtype=np.int64)
    offsets = np.append((np.cumsum(letters, dtype=np.int32)[starts] - 1), letters.sum()).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[letters]))
    return pa.table({"doc": np.array(numbers, dtype=np.int32)[np.searchsorted(ends, starts)], "term": terms})


def _total(counts: pa.Table, keys: list[str], sums: list[str]) -> pa.Table:
    made = counts.group_by(keys, use_threads=False).aggregate([(c, "sum") for c in sums])
    return made.rename_columns([c.removesuffix("_sum") for c in made.column_names])


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences by source of the terms of each language, added up as far as memory allows."""
    keys, sums = ["lang", "source_no", "term"], ["n", "docs"]
    held: list[pa.Table] = []

    def flush(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = counts.group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum"), ("source_no", "list"), ("n", "list")])
        yield from rows.select(["lang", "term", "docs_sum", "source_no_list", "n_list"]).rename_columns(["lang", "term", "docs", "source_no", "n"]).to_batches(10_000)

    for part in slices(batches):
        found = [_terms(*x).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")]) for x in _pieces(utf8(part.column(0)))]
        terms = pa.concat_tables(found).rename_columns(["doc", "term", "n"])
        terms = terms if len(found) == 1 else _total(terms, ["doc", "term"], ["n"])
        doc = terms["doc"].combine_chunks()
        lang, source_no = part.column(1).take(doc), part.column(2).take(doc)
        held.append(pa.table({"lang": lang, "source_no": source_no, "term": terms["term"], "n": terms["n"], "docs": np.ones(len(doc), dtype=np.int64)}))
        if sum(map(len, held)) > HELD_COUNTS:
            held = [_total(pa.concat_tables(held), keys, sums)]
            if len(held[0]) > HELD_COUNTS / 2:
                yield from flush(held.pop())
    if held:
        yield from flush(_total(pa.concat_tables(held), keys, sums))


def _runs(*columns: pa.Array) -> np.ndarray:
    """The number of the run of equal rows, in sorted columns, to which each row belongs."""
    new = np.zeros(len(columns[0]), dtype=bool)
    for column in columns:
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(new)


def _merge_counts(min_docs: int):
    """Add up sorted rows of counts, and keep the terms in at least ``min_docs`` documents."""

    def merge(rows: pa.Table) -> pa.Table:
        lang, term, docs, source_no, n = (c.combine_chunks() for c in rows.columns)
        run = _runs(lang, term)
        first = np.flatnonzero(np.diff(run, prepend=-1))
        sources = source_no.flatten().to_numpy().astype(np.int64)
        owner = np.repeat(run, source_no.value_lengths().to_numpy())
        width = int(sources.max(initial=0)) + 1
        pairs, at = np.unique(owner * width + sources, return_inverse=True)
        sums = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(sums, at, n.flatten().to_numpy())
        ends = pa.array(np.searchsorted(pairs, np.arange(len(first) + 1) * width), type=pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, type=t)) for x, t in ((pairs % width, pa.int32()), (sums, pa.int64()))]
        columns = [lang.take(pa.array(first)), term.take(pa.array(first)), pa.array(np.add.reduceat(docs.to_numpy(), first)), *lists]
        return pa.table(columns, names=["lang", "term", "docs", "source_no", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = pa.table(batch.columns, names=["lang", "term", "docs", "source_no", "n"])
            if len(rows):
                merged = merge(pa.concat_tables([last, rows]) if last else rows).cast(rows.schema)
                last = merged.slice(len(merged) - 1)  # the next rows may go on with this term
                done = merged.slice(0, len(merged) - 1)
                yield from done.filter(pc.greater_equal(done["docs"], min_docs)).to_batches()
        if last:
            yield from last.filter(pc.greater_equal(last["docs"], min_docs)).to_batches()

    return run


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 plus a thousand millionth part of ``(n + 2) / total``, rounded down, by long division in three digits."""
    rest, share = n + 2, np.zeros_like(n)
    for _ in range(3):
        share = share * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return share + 1


def _rated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of each term in its sources, ``p``, and in its language, ``q``."""
    for batch in batches:
        lang, term, source_no, n, terms, lang_total, totals = batch.columns
        lengths = source_no.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(batch)), lengths)
        counts = n.flatten().to_numpy()
        group = totals.offsets.to_numpy()[:-1][row] - totals.offsets[0].as_py() + source_no.flatten().to_numpy()
        weight = 2 * terms.to_numpy()
        p = shares(counts, totals.flatten().to_numpy()[group] + weight[row])
        in_lang = np.bincount(row, minlength=len(batch)) * 0
        np.add.at(in_lang, row, counts)
        q = shares(in_lang, lang_total.to_numpy() + weight)
        ends = pa.array(np.append(0, np.cumsum(lengths)), type=pa.int32())
        lists = [pa.ListArray.from_arrays(ends, x) for x in (source_no.flatten(), pa.array(p))]
        yield pa.RecordBatch.from_arrays([lang, term, *lists, pa.array(q)], names=["lang", "term", "source_no", "p", "q"])


def _absent_share() -> Column:
    """Share of a term that a source lacks; 1 where the language has no terms."""
    parts = F.call_function("div", F.lit(2_000_000_000).cast("long"), F.col("total") + 2 * F.col("terms"))
    return F.when(F.col("terms") > 0, parts).otherwise(0) + 1


def difference(p: Column, q: Column) -> Column:
    """How far two groups with the shares ``p`` and ``q`` of a term differ at it."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for pairs of sources that share terms, from sorted rows of the tree."""
    for batch in batches:
        names, source_no, shares_of, terms, absent = batch.columns
        lengths = source_no.value_lengths().to_numpy()
        rows, deepest = len(lengths), int(lengths.max(initial=0))
        inside = np.arange(deepest) < lengths[:, None]
        source, p, p0 = (np.full((rows, deepest), -1, dtype=np.int64) for _ in range(3))
        source[inside], p[inside] = source_no.flatten().to_numpy(), shares_of.flatten().to_numpy()
        starts = absent.offsets.to_numpy()[:-1] - absent.offsets[0].as_py()
        p0[inside] = absent.flatten().to_numpy()[np.repeat(starts, lengths) + source[inside]]
        lang, terms = _runs(names), terms.to_numpy()
        same = (source[1:] == source[:-1]) & (p[1:] == p[:-1]) & (lang[1:] == lang[:-1])[:, None]
        shared = np.append(0, np.cumprod(same & inside[1:], axis=1).sum(axis=1))
        width = int(source.max(initial=0)) + 1
        for depth in range(1, deepest):
            first = np.flatnonzero(shared <= depth)  # rows at which a node of this depth, or a gap, begins
            below = np.add.reduceat(terms, first)
            below, first = below[lengths[first] > depth], first[lengths[first] > depth]
            b, b0 = p[first, depth, None], p0[first, depth, None]
            a, a0 = p[first, :depth], p0[first, :depth]
            due = below[:, None] * (_difference(a, b) - _difference(a, b0) - _difference(a0, b) + _difference(a0, b0))
            pairs = (lang[first, None] * width + source[first, :depth]) * width + source[first, depth, None]
            distinct, at = np.unique(pairs.ravel(), return_inverse=True)
            sums = np.zeros(len(distinct), dtype=np.int64)
            np.add.at(sums, at, due.ravel())
            place = pa.array(np.searchsorted(lang, distinct // width**2))
            columns = [names.take(place), pa.array(distinct // width % width), pa.array(distinct % width), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "a", "b", "value"])


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10, top: int = 10) -> DataFrame:
    """Differences between the sources of each language, and the ``top`` terms typical of each source.

    Rows of part ``pair`` give each other source of the language in ``item``; rows of part
    ``term`` give terms that are more frequent in the source than in its language.  ``rank`` counts
    from the largest ``value``; ties go by name.
    """
    known = lambda c: F.coalesce(F.col(quoted(c)).cast("string"), F.lit(""))
    texts = docs.select(F.col(quoted(text)).alias("text"), known(lang).alias("lang"), known(source).alias("source"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(texts.select("lang", "source").distinct().withColumn("source_no", number))

    numbered = texts.join(groups, ["lang", "source"]).select("text", "lang", "source_no")
    counts = numbered.mapInArrow(_term_counts, _COUNTS).repartition("lang", "term").sortWithinPartitions("lang", "term")
    rows = stored(counts.mapInArrow(_merge_counts(min_docs), _COUNTS).drop("docs"))

    in_source = rows.select("lang", F.inline(F.arrays_zip("source_no", "n"))).groupBy("lang", "source_no").agg(F.sum("n").alias("total"))
    kept = rows.groupBy("lang").agg(F.count("*").alias("terms"))
    every = groups.join(in_source, ["lang", "source_no"], "left").join(kept, "lang", "left").fillna(0, ["total", "terms"])
    entries = F.sort_array(F.collect_list(F.struct("source_no", "source", "total", _absent_share().alias("p0"))))
    langs = every.groupBy("lang", "terms").agg(F.sum("total").alias("lang_total"), entries.alias("e"))
    langs = stored(langs.select("lang", "terms", "lang_total", F.col("e.source").alias("sources"), F.col("e.total").alias("totals"), F.col("e.p0").alias("p0")))

    counted = rows.join(langs, "lang").select("lang", "term", "source_no", "n", "terms", "lang_total", "totals")
    rated = stored(counted.mapInArrow(_rated, "lang string, term string, source_no array<int>, p array<long>, q long"))
    present = rated.select("lang", "term", "q", F.inline(F.arrays_zip("source_no", "p")))

    paths = rated.groupBy("lang", "source_no", "p").agg(F.count("*").alias("terms")).join(langs.select("lang", "p0"), "lang")
    tree = paths.repartitionByRange("lang", "source_no", "p").sortWithinPartitions("lang", "source_no", "p")
    both = tree.select("lang", "source_no", "p", "terms", "p0").mapInArrow(_pair_corrections, "lang string, a long, b long, value long")

    def others(df: DataFrame, value: Column) -> DataFrame:
        """A row for each other source ``b`` of the language, with a value computed from its share of an absent term."""
        return df.select("*", F.posexplode("p0").alias("b", "other")).where("a != b").select("lang", "a", "b", value.alias("value"))

    own = langs.select("*", F.posexplode("p0").alias("a", "mine"))
    absent = others(own, F.col("terms") * difference(F.col("mine"), F.col("other")))
    single = present.groupBy("lang", F.col("source_no").alias("a"), "p").agg(F.count("*").alias("n")).join(langs, "lang")
    mine = F.get("p0", F.col("a"))
    alone = others(single, F.col("n") * (difference(F.col("p"), F.col("other")) - difference(mine, F.col("other"))))
    one_way = stored(alone.unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    mirrored = one_way.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    pairs = absent.unionByName(one_way).unionByName(mirrored).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    name = lambda no: F.get("sources", F.col(no).cast("int"))
    names = langs.select("lang", "sources")
    by_pair = pairs.join(names, "lang").select("lang", name("a").alias("source"), F.lit("pair").alias("part"), name("b").alias("item"), "value")
    by_pair = by_pair.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    value = difference(F.col("p"), F.col("q")).alias("value")
    rank = F.row_number().over(Window.partitionBy("lang", "source_no").orderBy(F.desc("value"), "term"))
    typical = present.where("p > q").select("lang", "source_no", "term", value).withColumn("rank", rank).where(F.col("rank") <= top)
    by_term = typical.join(names, "lang").select("lang", name("source_no").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return by_pair.unionByName(by_term)
