"""Mix the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words, and with it each of its documents an expected number of
copies: target over size of the source.  The expected copies are summed up along the source,
after one random offset, and a document is emitted once for each whole number that the sum
passes at it.  So a document is taken as often as expected, rounded up or down, and never more often than
``most`` allows.  Documents differ in size, so the words taken from a small source can miss its target
by far.  Therefore ``trials`` random offsets are drawn for each source, and the one that comes nearest
to the target counts.  Offsets and the order of documents come from hashes with ``seed``: the same corpus always gives
the same mix.

Words are runs of characters other than ASCII white space.  A null text has none.  Documents with a null
source are a source of their own, the last.  Sources without words get nothing.  Rows that repeat are each
mixed.  An empty table gives an empty mix.  Columns other than the three read are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.batches import quoted
from tally.llm.running_totals import with_total_before
from tally.llm.storage import stored

#: One copy is divided into 2**COPY_BITS parts, so that sums of expected copies are exact.
COPY_BITS = 24
COPY = 1 << COPY_BITS
WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD = r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def word_count(text: Column) -> Column:
    """Words of a text, counted without making an array of them."""
    words = F.regexp_replace(F.trim(text, F.lit(WHITE_SPACE)), F.lit(_WORD), F.lit("x"))
    return F.coalesce(F.length(words), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, words: float, most: float) -> DataFrame:
    """Share ``words`` among ``sources`` (``source_size``, ``weight``) and add the ``target`` of each.

    Shares go by weight and stop at ``most`` times a source's size.  What is left
    over is shared again, by weight, among the sources below that, until nothing is.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        above = limit <= F.col("weight") * F.lit(level)
        now, taken, weights = sources.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if now == full or not weights:
            break
        full, level = now, (words - taken) / weights
    shared = F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.least(limit, shared) if weights else limit)


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
    trials: int = 32,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document, and the sizes and targets behind it.

    The mix holds ``share`` times the words of the corpus.  ``weights`` go to the sources in the
    order of their names and repeat.  ``text_hash`` tells apart documents that share an id.
    """
    name = F.col(quoted(source))
    sized = stored(
        docs.select(
            F.col(quoted(doc_id)).alias("doc_id"),
            F.xxhash64(quoted(text)).alias("text_hash"),
            # a text without nulls that sorts like the names, null last
            F.coalesce(F.concat(F.lit("="), name), F.lit("~")).alias("__source"),
            word_count(F.col(quoted(text))).alias("size"),
        )
    )
    sources = sized.groupBy("__source").agg(F.sum("size").alias("source_size")).withColumn("__one", F.lit(1).cast("long"))
    placed = with_total_before(sources, "__one", ["__source"], name="__place")
    weight = F.element_at(F.lit(list(weights)), (F.col("__place") % len(weights) + 1).cast("int"))
    weighed = stored(placed.select("__source", "source_size", weight.alias("weight")))
    words = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected = F.least(F.lit(most * COPY), F.floor(rate * COPY)).cast("long")
    targets = stored(fill_targets(weighed, share * words, most).withColumn("__copies", expected))

    shuffled = sized.join(targets.drop("weight"), "__source").withColumn("__place", F.xxhash64("doc_id", "text_hash", F.lit(seed)))
    summed = stored(with_total_before(shuffled, "__copies", ["__place"], ["__source"]))

    def copies(trial: Column) -> Column:
        begin = F.col("before") + F.pmod(F.xxhash64("__source", F.lit(seed), trial), F.lit(COPY))
        return F.shiftright(begin + F.col("__copies"), COPY_BITS) - F.shiftright(begin, COPY_BITS)

    tried = summed.groupBy("__source", "target").agg(*(F.sum(copies(F.lit(i)) * F.col("size")).alias(f"taken_{i}") for i in range(trials)))
    misses = F.array(*(F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), F.lit(i).alias("trial")) for i in range(trials)))
    offsets = stored(tried.select("__source", F.array_min(misses)["trial"].alias("__trial")))
    return summed.join(offsets, "__source").withColumn("copies", copies(F.col("__trial"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "text_hash"
    )


def mixed_documents(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``plan`` says, numbered from 1 in ``copy``.

    A column ``copy`` of ``docs`` gives way.
    """
    key = ["__id", "__hash", "__nth"]
    nth = F.row_number().over(Window.partitionBy("__id", "__hash").orderBy("__hash"))
    kept = [c for c in docs.columns if c != "copy"]
    rows = docs.select(*(F.col(quoted(c)) for c in kept), F.struct(quoted(doc_id)).alias("__id"), F.xxhash64(quoted(text)).alias("__hash"))
    takes = plan.select(F.struct(F.col("doc_id").alias(doc_id)).alias("__id"), F.col("text_hash").alias("__hash"), "copies")
    joined = rows.withColumn("__nth", nth).join(takes.withColumn("__nth", nth).where("copies > 0"), key)
    return joined.select(*(F.col(quoted(c)) for c in kept), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
