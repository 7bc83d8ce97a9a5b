"""The source audit against its definition, computed term by term for all pairs of sources."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tally.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, rank int"


def lowered(term):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), term)


def expected(rows, min_docs, top):
    counts, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = [lowered(t) for t in TERM.findall(text or "")]
        counts[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum(groups.values(), Counter())

        def shares(group, kept=kept):
            total = sum(group[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (group[t] + 2) // (total + 2 * len(kept)) for t in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        all_shares, q = {s: shares(g) for s, g in groups.items()}, shares(whole)
        for source, p in all_shares.items():
            pairs = [(s, sum(differ(p[t], o[t]) for t in kept)) for s, o in all_shares.items() if s != source]
            terms = [(t, differ(p[t], q[t])) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
                out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in three languages: null, empty, repeated and long ones, a source without terms, one language with none kept."""
    rng = random.Random(3)
    words = ["Wort", "STEIN", "über", "Ünder", "x1y", "río", "agua", "日本", "I", "the"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(words[: rng.randrange(3, len(words))]) for _ in range(n))
    made = [(text(rng.randrange(60)), rng.choice(["de", "es"]), f"s{rng.randrange(7)}", "x", 1) for _ in range(400)]
    return [*made, *made[:9], (None, "de", "s1", "x", 1), ("", "es", "blank", "x", 1), ("42 !", None, None, "x", 1), ("rare", "fr", "a", None, None), ("b", "fr", "b", "x", 1), (text(60_000), "de", None, "x", 1)]


def test_audit_equals_its_definition(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_docs, top in ((10, 10), (1, 3)):
        got = audit_sources(docs, min_docs=min_docs, top=top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == expected(rows, min_docs, top)


def test_audit_of_nothing_is_empty(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
