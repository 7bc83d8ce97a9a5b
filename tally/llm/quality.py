"""Quality rules that run as a short-circuit cascade.

Every rule rejects a text on facts of the whole text.  A text is kept when no
rule rejects it, so the order of the rules changes the cost and never the verdict.
``plan_cascade`` times each rule on a sample, notes how often it rejects, and puts
the rule with the most rejections per second first.

Null and empty texts have no words and are rejected as too short.  Repeated rows
are judged alike.  Columns other than the named ones are ignored by the report and
passed through by the filter.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.batches import filter_texts, map_columns, utf8
from tally.llm.words import WHITE_SPACE, shingle_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 3
#: Rows on which the cost and the selectivity of the rules are measured.
SAMPLE_ROWS = 2000

_CONTINUATION = bytes(range(0x80, 0xC0))
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha()) + _CONTINUATION


class TextFacts:
    """Facts of one text, each computed when a rule first asks for it."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def words(self) -> np.ndarray:
        return word_hashes(self.data)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.data.translate(None, WHITE_SPACE + _CONTINUATION))

    @cached_property
    def n_letters(self) -> int:
        """Letters, taking every character beyond ASCII for one."""
        return len(self.data.translate(None, _NOT_LETTERS))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [x for x in self.data.split(b"\n") if x.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of three words that occur more than once."""
        if self.n_words <= WINDOW:
            return 0
        windows = shingle_hashes(self.words, WINDOW)
        ordered = np.sort(windows)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            return 0
        inside = np.zeros(self.n_words, dtype=bool)
        found = np.flatnonzero(np.isin(windows, repeated))
        for i in range(WINDOW):
            inside[found + i] = True
        return int(inside.sum())


class Rule(NamedTuple):
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[TextFacts], bool]


#: Too little text, or text that mostly repeats itself.
BASE_RULES = (
    Rule("too_short", lambda t: t.n_words < 50),
    Rule("repetitive", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Text that does not read as prose.
PROSE_RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words),
    Rule("few_letters", lambda t: 10 * t.n_letters < 6 * t.word_chars),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
)
ALL_RULES = BASE_RULES + PROSE_RULES


def by_rejection_per_cost(rules: Sequence[Rule], measured: dict[str, tuple[float, int]]) -> tuple[Rule, ...]:
    """Order ``rules`` by rejections per second; ``measured`` gives (seconds, rejections) by name."""

    def rank(rule: Rule) -> tuple[float, float]:
        seconds, rejected = measured.get(rule.name, (0.0, 0))
        return (-rejected / max(seconds, 1e-9), seconds)

    return tuple(sorted(rules, key=rank))


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> tuple[Rule, ...]:
    """Order ``rules`` by what they cost and reject on a random sample of about ``sample_rows`` rows.

    The tasks that hold the sampled rows time the rules; only one row per rule
    reaches the driver.  An empty table leaves the order as given.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure():
        def work(column):
            names, seconds, rejected = [], [], []
            for data in utf8(column):
                out = [(rule, time.perf_counter(), rule.rejects(TextFacts(data)), time.perf_counter()) for rule in rules]
                names.append([rule.name for rule, *_ in out])
                seconds.append([end - start for _, start, _, end in out])
                rejected.append([int(no) for _, _, no, _ in out])
            return names, seconds, rejected

        return work

    fields = T.StructType(
        [
            T.StructField("names", T.ArrayType(T.StringType())),
            T.StructField("seconds", T.ArrayType(T.DoubleType())),
            T.StructField("rejected", T.ArrayType(T.LongType())),
        ]
    )
    timed = map_columns(docs.sample(share, seed=7), [text], [], fields, measure)
    rows = (
        timed.select(F.explode(F.arrays_zip("names", "seconds", "rejected")).alias("r"))
        .groupBy("r.names")
        .agg(F.sum("r.seconds"), F.sum("r.rejected"))
        .collect()
    )
    return by_rejection_per_cost(rules, {name: (seconds, rejected) for name, seconds, rejected in rows})


def rejected_by(facts: TextFacts, cascade: Sequence[Rule]) -> str | None:
    """Name of the first rule of the cascade that rejects the text; later rules do not run."""
    return next((rule.name for rule in cascade if rule.rejects(facts)), None)


REPORT = T.StructType(
    [
        *(
            T.StructField(name, T.LongType())
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        ),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("rejected_by", T.StringType()),
    ]
)


def quality_report(docs: DataFrame, cascade: Sequence[Rule], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Facts and verdict of every document.

    ``base_failed`` says whether a base rule rejects the text.  ``cascade`` then
    judges the others, and ``rejected_by`` names the first rule that objects.
    """

    def start():
        def work(column):
            rows = []
            for data in utf8(column):
                t = TextFacts(data)
                base = rejected_by(t, BASE_RULES)
                why = base or rejected_by(t, cascade)
                rows.append(
                    (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, base is not None, why is None, why)
                )
            return list(zip(*rows, strict=True)) if rows else [[]] * len(REPORT)

        return work

    return map_columns(docs, [text], [doc_id], REPORT, start)


def keep_good(docs: DataFrame, cascade: Sequence[Rule], text: str = "text") -> DataFrame:
    """The documents that no rule of ``cascade`` rejects, with all their columns."""
    return filter_texts(
        docs, text, lambda: lambda texts: [rejected_by(TextFacts(data), cascade) is None for data in texts]
    )
