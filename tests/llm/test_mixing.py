"""Source mixing: shares, the sampling rule row by row, and the emitted documents."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tally.llm.mixing import fill_targets, mixed_documents, mixing_plan
from tally.llm.running_totals import with_total_before

SCHEMA = "doc_id long, text string, source string, copy string, size string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, blank and long ones, a null source, one without words, and one that holds most rows."""
    rng = random.Random(4)
    names = ["b"] * 12 + ["a", "ä", "c", "", None]
    text = lambda n: rng.choice([" ", "\n", "\t "]).join(["wörd"] * n) + rng.choice(["", " \n"])
    made = [(i, text(rng.choice([0, 1, 5, 20, 20, 60])), rng.choice(names), "x", "y") for i in range(3000)]
    return [*made, *made[:5], (None, None, "a", "x", "y"), (None, "one", "a", "x", "y"), (5000, "\x0b ", "none", "x", "y"), (5001, text(900), "c", "x", "y")]


def expected_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        part = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * part >= most * sizes[s]}
        if not over:
            return target | {s: weight[s] * part for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_targets_and_copies(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    plan = mixing_plan(docs)
    source = {(i, len((t or "").split())): s for i, t, s, *_ in rows}
    sizes = Counter()
    for _, text, name, *_ in rows:
        sizes[name] += len((text or "").split())
    target = expected_targets(sizes, (5, 2, 1), 1.5, 2)
    got = plan.collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").split())) for i, t, *_ in rows)
    taken, largest = Counter(), Counter()
    for r in got:
        name = source[r.doc_id, r.size]
        assert r.source_size == sizes[name] and r.target == pytest.approx(target[name])
        rate = target[name] / sizes[name] if sizes[name] else 0
        assert math.floor(rate - 1e-6) <= r.copies <= math.ceil(rate) <= 2 and r.taken == r.copies * r.size
        taken[name] += r.taken
        largest[name] = max(largest[name], r.size)
    for name in sizes:
        assert abs(taken[name] - target[name]) <= largest[name] + 1, name
    assert sorted(map(str, mixing_plan(docs.repartition(3)).collect())) == sorted(map(str, got))
    mixed = mixed_documents(docs, plan)
    assert mixed.columns == ["doc_id", "text", "source", "size", "copy"]
    want = Counter()
    for r in got:
        want[r.doc_id, r.size] += r.copies
    assert Counter((r.doc_id, len((r.text or "").split())) for r in mixed.collect()) == +want


def test_mix_of_nothing_is_empty(spark):
    assert mixing_plan(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_shares_stop_when_all_sources_are_full(spark):
    sources = spark.createDataFrame([("a", 10, 5), ("b", 0, 1)], "name string, source_size long, weight int")
    assert {r.name: r.target for r in fill_targets(sources, 100, 2).collect()} == {"a": 20.0, "b": 0.0}


def test_running_totals_span_ranges(spark):
    rng = random.Random(6)
    rows = [(rng.choice("aaab"), rng.randrange(50), i, rng.randrange(9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, i int, v long").repartition(7)
    want, before = {}, defaultdict(int)
    for g, k, i, v in sorted(rows):
        want[i] = before[g]
        before[g] += v
    assert {r.i: r.before for r in with_total_before(df, "v", ["k", "i"], ["g"]).collect()} == want
    whole = {r.i: r.before for r in with_total_before(df, "v", ["i"]).collect()}
    assert whole == {i: sum(r[3] for r in rows[:i]) for i in range(2000)}
