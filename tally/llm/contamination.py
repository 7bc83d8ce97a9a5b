"""Benchmark decontamination: find test questions and answers inside a corpus.

Texts are compared by their words, which are runs of letters, digits and characters
beyond ASCII after folding A-Z to a-z.  A benchmark item is cut into windows of ten
consecutive words (an item of fewer words is one window), and one Aho-Corasick
automaton over the windows of all items finds every occurrence in one pass over a
text.  The automaton works on word numbers, so each match gives word positions, which
map back to character offsets of the original text.

Null and empty texts have no words and are clean.  An item without words matches
nothing, and one without an id counts under the empty string.  Repeated documents are reported alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.batches import filter_texts, map_columns, quoted, utf8

WINDOW = 10
#: Benchmark text that one automaton takes, in bytes; a larger benchmark gets several, one after another.
AUTOMATON_BYTES = 2 << 20

#: Folds A-Z to a-z and turns every other ASCII character that is no letter or digit into a space.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def folded_words(data: bytes) -> list[bytes]:
    return data.translate(_FOLD).split()


class BenchmarkAutomaton:
    """Finds the windows of benchmark items in a sequence of words."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words((text or "").encode())]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                windows.setdefault(tuple(words[at : at + size]), set()).add("" if item is None else str(item))
        import ahocorasick

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, found in windows.items():
            self.automaton.add_word(key, (len(key), tuple(found)))
        self.empty = not windows
        if windows:
            self.automaton.make_automaton()

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int, tuple]]:
        """(first word, end word, items) of every occurrence of a window."""
        if self.empty or not words:
            return []
        known = self.numbers.get
        sequence = tuple([known(w, 0) for w in words])
        return [(end + 1 - size, end + 1, items) for end, (size, items) in self.automaton.iter(sequence)]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def character_spans(data: bytes, spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Map spans of folded words to half-open character offsets of the original text."""
    if not spans:
        return []
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = np.frombuffer(data.translate(_FOLD), dtype=np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)])
    return [(int(characters[edges[2 * a]]), int(characters[edges[2 * b - 1]])) for a, b in spans]


def automata(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list:
    """Broadcast automata over a benchmark: one, unless its text exceeds ``AUTOMATON_BYTES``.

    The size is measured first.  Items of a larger benchmark are dealt by hash to as
    many automata as keep each within the bound.
    """
    items = benchmark.select(F.col(quoted(item_id)).alias("item"), F.col(quoted(text)).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // AUTOMATON_BYTES
    context = benchmark.sparkSession.sparkContext
    made = []
    for i in range(count):
        share = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i)
        made.append(context.broadcast(BenchmarkAutomaton((r.item, r.text) for r in share.toLocalIterator())))
    return made


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
REPORT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("n_items", T.LongType()),
        T.StructField("items_sha256", T.StringType()),
        T.StructField("contaminated", T.BooleanType()),
        T.StructField("spans", T.ArrayType(SPAN)),
    ]
)


def contamination_report(docs: DataFrame, found_by: list, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What each document shares with the benchmark whose ``automata`` are given.

    ``n_hit`` counts the words inside any occurrence of a window and ``spans`` gives
    the character ranges they cover.  ``items_sha256`` is the digest of the ids of
    the items found, sorted as strings and joined by commas.
    """

    def start():
        def work(column):
            rows = []
            for data in utf8(column):
                words = folded_words(data)
                matches = [m for one in found_by for m in one.value.matches(words)]
                spans = merged((a, b) for a, b, _ in matches)
                items = sorted({item for *_, found in matches for item in found})
                hit = sum(b - a for a, b in spans)
                digest = hashlib.sha256(",".join(items).encode()).hexdigest()
                places = [{"start": a, "end": b} for a, b in character_spans(data, spans)]
                rows.append((len(words), hit, len(items), digest, hit > 0, places))
            return list(zip(*rows, strict=True)) if rows else [[]] * len(REPORT)

        return work

    return map_columns(docs, [text], [doc_id], REPORT, start)


def drop_contaminated(docs: DataFrame, found_by: list, text: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""

    def start():
        def clean(data: bytes) -> bool:
            words = folded_words(data)
            return not any(one.value.matches(words) for one in found_by)

        return lambda texts: [clean(data) for data in texts]

    return filter_texts(docs, text, start)
