"""Find personal data in texts with patterns and a skip-chain conditional random field.

Patterns with checks find e-mail addresses, IP addresses, payment cards and phone numbers.
They miss other ways to write the same thing: a phone number without its country code, or the name
part of an e-mail address alone.  The random field decides on those.  Its nodes are the
mentions of a document: what the patterns found, whose labels are fixed, and further
digit groups and names.  Neighbouring mentions share a potential, and so do distant ones that
repeat or end alike; loopy message passing carries labels along both, so that one entity gets one label
throughout the document.  Spans of the patterns always stay; the field only adds to them.

``train`` estimates all potentials from a sample of documents, with the patterns as labels: what
a mention's shape says about its label, and how often linked mentions agree.

Null and empty texts have no spans.  Repeated rows are judged alike.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.batches import map_columns

NONE, EMAIL, IP, CARD, PHONE = range(5)
KINDS = ("none", "email", "ip", "card", "phone")

#: Documents on which the potentials are estimated.
TRAINING_DOCS = 20_000
#: A mention's shape alone may not outweigh its links, so its potential is limited.
SHAPE_LIMIT = 1.5
#: Pairs assumed before any are seen: linked mentions that agree, and that do not.
PRIOR_AGREE, PRIOR_DIFFER = 100.0, 1.0
LEAST_DIGITS = 7
ROUNDS = 20
CERTAIN = 0.75

_NAME_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Not inside a longer token of letters and digits, such as a hex string; an extension may follow, as in 555-2485x12.
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9](?:[ ().-]{0,2}[0-9])+(?=x[0-9]|[^A-Za-z0-9]|\Z)")
_WORD = re.compile(r"[A-Za-z0-9._%+-]+")


class Mention(NamedTuple):
    start: int
    end: int
    label: int


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> list[Mention]:
    """Addresses, found from their @ back, so that long runs of letters cost nothing."""
    found, free = [], 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        name = len(before) - len(before.rstrip(_NAME_CHARACTERS))
        if name:
            found.append(Mention(at - name, domain.end(), EMAIL))
            free = domain.end()
    return found


def pattern_mentions(text: str) -> list[Mention]:
    """What the patterns find and their checks accept, in order of position and kind."""
    found = _emails(text) if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
                found.append(Mention(m.start(), m.end(), IP))
        for m in _CARD.finditer(text):
            digits = _only_digits(m.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Mention(m.start(), m.end(), CARD))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_only_digits(m.group())) <= 15:
                found.append(Mention(m.start(), m.end(), PHONE))
    return sorted(found, key=lambda m: (m.start, m.label))


def other_mentions(text: str, known: list[Mention]) -> list[Mention]:
    """Digit groups, and names of the e-mail addresses found, that no pattern covers."""
    names = {text[m.start : text.index("@", m.start)].lower() for m in known if m.label == EMAIL}
    names = {n for n in names if len(n) >= 5 and not n.isalpha()}
    found = [m for m in _NUMBER.finditer(text) if len(_only_digits(m.group())) >= LEAST_DIGITS]
    if names:
        found += [m for m in _WORD.finditer(text) if m.group().lower().rstrip(".") in names]
    taken, out, i = sorted((m.start, m.end) for m in known), [], 0
    free = 0
    for start, end in sorted((m.start(), m.start() + len(m.group().rstrip("."))) for m in found):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start >= free and (i == len(taken) or taken[i][0] >= end):
            out.append(Mention(start, end, NONE))
            free = end
    return out


def shape(text: str) -> int:
    """A mention's number of digits, up to 20, or 21 if it has letters."""
    return 21 if any(c.isalpha() for c in text) else min(20, len(_only_digits(text)))


def links(text: str, mentions: list[Mention]) -> list[tuple[int, int]]:
    """Pairs of mentions that repeat one entity, each mention with one earlier or known one.

    Digits match by their last seven, of which one must end the other; e-mail addresses match by name.
    """
    groups: dict[str, list[int]] = {}
    forms = []
    for i, m in enumerate(mentions):
        written = text[m.start : m.end]
        form = written.partition("@")[0].lower() if m.label == EMAIL or shape(written) == 21 else _only_digits(written)
        forms.append(form)
        groups.setdefault(form if not form.isdigit() else form[-LEAST_DIGITS:], []).append(i)
    pairs = []
    for group in groups.values():
        hub = next((i for i in group if mentions[i].label), group[0])
        pairs += [(hub, i) for i in group if i != hub and (forms[i].endswith(forms[hub]) or forms[hub].endswith(forms[i]))]
    return pairs


class Field(NamedTuple):
    """Potentials of the random field, as logarithms."""

    shapes: np.ndarray  # by shape and label
    neighbours: np.ndarray  # by the labels of a mention and the next
    agreement: float  # for linked mentions with the same label

    def labels(self, text: str, mentions: list[Mention]) -> np.ndarray:
        """Probability of each label for each mention, by loopy message passing."""
        count = len(mentions)
        own = np.array([self.shapes[shape(text[m.start : m.end])] for m in mentions])
        for i, m in enumerate(mentions):
            if m.label:
                own[i] = -50.0
                own[i, m.label] = 0.0
        same = self.agreement * np.eye(len(KINDS))
        edges = [(i, i + 1, self.neighbours) for i in range(count - 1)] + [(a, b, same) for a, b in links(text, mentions)]
        source = np.array([e[0] for e in edges] + [e[1] for e in edges], dtype=int)
        target = np.array([e[1] for e in edges] + [e[0] for e in edges], dtype=int)
        tables = np.array([e[2] for e in edges] + [e[2].T for e in edges])
        back = np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), len(KINDS)))
        for _ in range(ROUNDS if edges else 0):
            belief = own.copy()
            np.add.at(belief, target, sent)
            scores = (belief[source] - sent[back])[:, :, None] + tables
            top = scores.max(axis=1)
            new = top + np.log(np.exp(scores - top[:, None, :]).sum(axis=1))
            new -= new.max(axis=1, keepdims=True)
            moved = np.abs(new - sent).max()
            sent = (sent + new) / 2
            if moved < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def mentions(self, text: str, known: list[Mention]) -> list[Mention]:
        """The mentions ``known`` and those that the field adds, in order of position and kind."""
        others = other_mentions(text, known)
        if not others:
            return known
        everything = sorted(known + others)
        added = []
        for m, p in zip(everything, self.labels(text, everything), strict=True):
            best = int(p.argmax())
            if not m.label and best and p[best] >= CERTAIN:
                added.append(Mention(m.start, m.end, best))
        return sorted(known + added, key=lambda m: (m.start, m.label))


def _log_ratio(counts: np.ndarray, prior: float, limit: float) -> np.ndarray:
    """How much likelier each cell is than its row and column suggest, within ``limit``."""
    counts = counts + prior
    expected = counts.sum(axis=1, keepdims=True) * counts.sum(axis=0, keepdims=True) / counts.sum()
    return np.clip(np.log(counts / expected), -limit, limit)


def train(docs: DataFrame, text: str = "text", training_docs: int = TRAINING_DOCS) -> Field:
    """Estimate the potentials from about ``training_docs`` random documents, labelled by the patterns.

    Tasks count shapes, neighbours and links by label; the driver receives one row for each
    kind of count, of which there are a few hundred whatever the documents hold.
    """

    def start():
        def work(column):
            found: Counter = Counter()
            for value in column.to_pylist():
                value = value or ""
                known = pattern_mentions(value)
                mentions = sorted(known + other_mentions(value, known))
                found.update(("shape", shape(value[m.start : m.end]), m.label) for m in mentions)
                found.update(("next", a.label, b.label) for a, b in zip(mentions, mentions[1:], strict=False))
                both = ((mentions[a].label, mentions[b].label) for a, b in links(value, mentions))
                found.update(("link", int(a == b), 0) for a, b in both if a and b)
            rows = [{"what": w, "a": a, "b": b, "n": n} for (w, a, b), n in found.items()]
            return [[rows, *[[]] * (len(column) - 1)]]

        return work

    row = T.StructType([T.StructField("what", T.StringType()), *(T.StructField(c, T.LongType()) for c in "abn")])
    share = min(1.0, training_docs / max(1, docs.count()))
    counted = map_columns(docs.sample(share, seed=7), [text], [], T.StructType([T.StructField("rows", T.ArrayType(row))]), start)
    tables = {"shape": np.zeros((22, 5)), "next": np.zeros((5, 5)), "link": np.zeros((2, 1))}
    totals = counted.select(F.explode("rows").alias("r")).groupBy("r.what", "r.a", "r.b").agg(F.sum("r.n"))
    for what, a, b, n in totals.collect():
        tables[what][a, b] = n
    differ, agree = tables["link"][:, 0]
    return Field(
        _log_ratio(tables["shape"], 1.0, SHAPE_LIMIT),
        _log_ratio(tables["next"], 10.0, SHAPE_LIMIT / 3),
        float(np.log((agree + PRIOR_AGREE) / (differ + PRIOR_DIFFER))),
    )


def written(mentions: list[Mention]) -> str:
    """Mentions as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[m.label]}:{m.start}:{m.end}" for m in mentions)


REPORT = T.StructType(
    [
        *(T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS[1:]),
        T.StructField("base_sha256", T.StringType()),
        T.StructField("spans", T.StringType()),
    ]
)


def personal_data_report(docs: DataFrame, field: Field, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document, how many mentions of each kind the patterns find, their digest, and all spans."""

    def start():
        def work(column):
            rows = []
            for value in column.to_pylist():
                known = pattern_mentions(value or "")
                counts = Counter(m.label for m in known)
                digest = hashlib.sha256(written(known).encode()).hexdigest()
                rows.append((*(counts[k] for k in (EMAIL, IP, CARD, PHONE)), digest, written(field.mentions(value or "", known))))
            return list(zip(*rows, strict=True)) if rows else [[]] * len(REPORT)

        return work

    return map_columns(docs, [text], [doc_id], REPORT, start)
