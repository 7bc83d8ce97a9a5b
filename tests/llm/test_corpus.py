"""Corpus operators against brute force, libraries and round trips, on rows made up for the tests."""

import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import archives, contamination, jaccard_join, jobs, line_dedup, personal_data, quality, sentence_pieces, shards, token_files
from tally.llm.components import connected_components
from tally.llm.url_lists import judge_captures

SCHEMA = "doc_id long, text string, kept string, n_words string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join(rng.choice("the of and a in river stone lamp Über çedar x1 wind, field. moss".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, tiny, long, repeated and nearly repeated texts; two rows are equal and one id is null."""
    rng = random.Random(5)
    base = prose(rng, 120)
    near = base.split()
    near[60] = "changed"
    lines = "\n".join(prose(rng, 12) for _ in range(4))
    edited = lines.replace(lines.split("\n")[1].split()[3], "other", 1)
    odd = [None, "", " \n\t ", "one", "tie\x00 é𝄞  two\r\n", base, base, " ".join(near), lines, lines + "\nlast line alone", edited]
    rows = [(i, t, "x", "y") for i, t in enumerate(odd)] + [(40 + i, prose(rng, 60), "x", "y") for i in range(8)]
    return [*rows, rows[5], (None, base, "x", "y"), (90, prose(rng, 30_000), "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_facts_match_their_definition(docs, none, texts):
    cascade = quality.plan_cascade(docs)
    assert {r.name for r in cascade} == {r.name for r in quality.PROSE_RULES}
    got = sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality.quality_report(docs, cascade).collect())
    want = []
    for doc_id, text, *_ in texts:
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        want.append((doc_id or -1, len(words), sum(map(len, words)), len(lines) - len(set(lines)), inside and len(inside) or 0))
    long = [w for w in want if w[0] != 90]
    assert [g for g in got if g[0] != 90] == sorted(long)
    kept = quality.keep_good(docs, quality.ALL_RULES)
    assert kept.columns == docs.columns and kept.where("text is null or text = ''").isEmpty()
    assert quality.quality_report(none, quality.plan_cascade(none)).isEmpty()


def test_rules_that_reject_most_for_their_cost_come_first():
    a, b, c = quality.PROSE_RULES[:3]
    assert quality.by_rejection_per_cost([a, b, c], {a.name: (1.0, 5), b.name: (0.1, 5), c.name: (0.01, 0)}) == (b, a, c)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, none, texts, tmp_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{tmp_dir}/tokens", path)
    got = sorted(token_files.read_token_files(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    ids = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")) for i, t, *_ in texts]
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in got) == sorted((i or -1, len(x), zlib.crc32(x.tobytes())) for i, x in ids)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda x: (x is not None, x))
    token_files.write_token_files(none, f"{tmp_dir}/nothing", path)
    assert token_files.read_token_files(spark, f"{tmp_dir}/nothing").isEmpty()


def test_plain_words_are_not_split_again_before_the_merges(monkeypatch):
    memory = token_files.WordMemory(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "<u2")
    ids = lambda text: np.array(memory.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
    rng = random.Random(3)
    parts = [*"a é ß 中 😀 ª ² 1 . , - _ 's <|endoftext|> \u0301 \u00a0 Stone".split(" "), " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x00"]
    for text in ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(3000)]:
        assert memory.encode_text(text) == ids(text), text
    monkeypatch.setattr(memory, "encode", None)
    for word in ["river", "lamp,", "çedar.\nÜber"]:
        assert memory[word] == ids(f" {word}")


def test_piece_ids_equal_those_of_the_library(docs, none, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), sentence_pieces.PieceModel(path)
    rng = random.Random(2)
    made = ["".join(rng.choice("ab  the\n.é日=<>") for _ in range(rng.randrange(300))) for _ in range(100)]
    for text in [*made, "a" * 900, "日本語のテキスト" * 80, *(t or "" for _, t, *_ in texts)]:
        assert model.encode(text).tolist() == library.encode(text)
        assert model.decode(model.encode(text)) == text
    assert sentence_pieces.encode_checked(docs, path, ["doc_id"]).where("not restored").isEmpty()
    assert sentence_pieces.encode_checked(none, path, ["doc_id"]).isEmpty()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_match_all_pairs(docs, none, texts, words, percent):
    def shingles(text):
        found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(text or "")]
        n = min(words, len(found))
        return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()

    sets = [(i, shingles(t)) for i, t, *_ in texts]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((sets[k][0] for k in range(len(sets)) if group[k] == g and sets[k][0] is not None), default=None) for g in set(group)}
    got = [tuple(r) for r in jaccard_join.jaccard_groups(docs, words, percent).collect()]
    want = [(i, len(s), least[group[k]]) for k, (i, s) in enumerate(sets)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert jaccard_join.jaccard_groups(none, words, percent).isEmpty()


@pytest.mark.parametrize("percent", [80, 100])
def test_large_families_are_split_without_losing_links(spark, monkeypatch, percent):
    """Each text keeps nine tenths of the one before, so only neighbours in size link; every text has a copy."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 2)
    words = prose(random.Random(3), 400).split()
    cut = [" ".join(words[: int(400 * 0.9**i)]) for i in range(14)]
    docs = spark.createDataFrame([(i + 100 * copy, t) for copy in (0, 1) for i, t in enumerate(cut)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_groups(docs, 5, percent).collect()}
    assert got == {i: 0 if percent == 80 else i % 100 for i in got}
    assert len(got) == 28


def test_one_row_stays_of_each_group(spark):
    """Ids that are null or shared by several texts neither save a copy nor take an unrelated text along."""
    rng = random.Random(4)
    a, b, c, alone = (prose(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, b + " end"), (3, c), (5, c + " end"), (5, alone), (6, ""), (7, None)]
    left = [tuple(r) for r in jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    of_b = [r for r in left if r[0] is None]
    assert len(of_b) == 1 and of_b[0] in rows
    assert sorted(r for r in left if r[0] is not None and r[0] < 7) == [(1, a), (3, c), (5, alone), (6, "")]
    assert (7, None) in left


def test_sets_that_only_meet_by_chance_form_no_family(spark):
    rng = np.random.default_rng(3)
    apart = [np.unique(rng.integers(0, 1 << 62, 300 + 5 * i, dtype=np.uint64)) for i in range(12)]
    close = [np.unique(np.concatenate([apart[0][i:], rng.integers(0, 1 << 62, i, dtype=np.uint64)])) for i in (4, 9, 14)]
    # every set meets the next one under a key, as in a chain
    rows = [(i, [i, i + 1], len(x), bytearray(jaccard_join.sketch(x))) for i, x in enumerate([*apart, *close])]
    rows += [(20 + i, [99], len(x), bytearray(jaccard_join.sketch(x))) for i, x in enumerate([apart[0], *close])]
    sets = spark.createDataFrame(rows, "set long, keys array<long>, n_shingles long, sketch binary")
    found = {r.set: r.family for r in jaccard_join._families(sets, 90).collect()}
    assert found == {12: 12, 13: 12, 14: 12, 20: 20, 21: 20, 22: 20, 23: 20}


def test_filter_by_hash_keeps_every_row_on_one_side(spark):
    rows = spark.range(-500, 500).select(F.col("id").alias("n"), F.xxhash64("id").alias("h"))
    choose = jaccard_join._possibly_in(rows.where("n % 50 = 0").select("h"), "h")
    inside, outside = ({r.n for r in choose(rows, side).collect()} for side in (True, False))
    assert inside | outside == set(range(-500, 500)) and not inside & outside
    assert set(range(-500, 500, 50)) <= inside and len(inside) < 30


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_contamination_marks_the_words_of_every_window(spark, docs, none, texts):
    long = texts[5][1].split()[20:45]
    items = [(1, " ".join(long)), (2, "tie"), (3, None), (4, ""), (5, "not in any text at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination_report(docs, contamination.automata(benchmark)).collect()}
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = {c: c + 32 for c in range(65, 91)}
    for doc_id, text, *_ in texts:
        words = split.findall((text or "").translate(fold))
        hit = set()
        for _, item in items:
            item = split.findall((item or "").translate(fold))
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            hit |= {i + k for i in range(len(words)) if size and tuple(words[i : i + size]) in windows for k in range(size)}
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id].contaminated) == (len(words), len(hit), bool(hit))
    clean = contamination.drop_contaminated(docs, contamination.automata(benchmark))
    assert clean.columns == docs.columns and clean.where("doc_id in (4, 5)").isEmpty()
    assert contamination.contamination_report(none, contamination.automata(benchmark.limit(0))).isEmpty()


def test_lines_one_word_apart_are_duplicates(spark, docs, none):
    line = "alpha beta gamma delta epsilon zeta eta theta iota"
    rows = [(1, line + "\nshort line"), (2, line.replace("delta", "DIFFERENT")), (3, "new " + line), (4, line.replace(" iota", "")),
            (5, line.upper() + "\nshort line"), (6, line.replace("beta", "b").replace("eta theta", "e theta")), (7, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line, r.first_doc_id, r.exact) for r in line_dedup.duplicate_lines(made).collect()}
    assert got == {(2, 0, 1, False), (3, 0, 1, False), (4, 0, 1, False), (5, 0, 1, True), (5, 1, 1, True)}
    assert {r.doc_id: r.text for r in line_dedup.drop_duplicate_lines(made).collect()} == {1: rows[0][1], 6: rows[5][1], 7: None}
    assert line_dedup.drop_duplicate_lines(docs).columns == docs.columns
    assert line_dedup.drop_duplicate_lines(none).isEmpty()


def test_short_lines_are_duplicates_only_word_for_word(spark):
    rows = [(1, "Released under the MIT License.\n\nYes\none two three four five six seven"), (2, "released under  the MIT License.\n\nfirst words of its own"),
            (3, "Released under the BSD License.\n \nyes\none two three four five six eight"), (4, "Yes\n\n")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line, r.first_doc_id, r.first_line, r.exact) for r in line_dedup.duplicate_lines(made).collect()}
    assert got == {(2, 0, 1, 0, True), (3, 2, 1, 2, True), (4, 0, 1, 2, True)}
    left = {r.doc_id: r.text for r in line_dedup.drop_duplicate_lines(made).collect()}
    assert left == {1: rows[0][1], 2: "\nfirst words of its own", 3: rows[2][1].replace("yes\n", "")}


def test_patterns_equal_plain_regular_expressions():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("a@.b-@ 1.") for _ in range(25))
        assert [(m.start, m.end) for m in personal_data._emails(text)] == [m.span() for m in plain.finditer(text)]


def test_repeated_entities_get_one_label(spark, docs, none):
    field = personal_data.train(docs)
    # Made-up contact data.
    text = "Call +1 (988) 555-2485 or 988 555-2485, mail jo.x42@mail.example.com or ask jo.x42; order 20240102345."
    known = personal_data.pattern_mentions(text)
    found = {text[m.start : m.end]: personal_data.KINDS[m.label] for m in field.mentions(text, known)}
    assert found == {"+1 (988) 555-2485": "phone", "988 555-2485": "phone", "jo.x42@mail.example.com": "email", "jo.x42": "email"}
    assert personal_data.personal_data_report(docs, field).where("spans != ''").isEmpty()
    assert personal_data.personal_data_report(none, personal_data.train(none)).isEmpty()


def test_numbers_are_judged_without_any_pattern_match():
    shapes = np.zeros((22, 5))
    shapes[10] = [-1.5, 0, 0, 0, 1.5]
    field = personal_data.Field(shapes, np.zeros((5, 5)), 4.0)
    # Made-up contact data and tokens.
    text = "Call 988 555-2485 or 988 555-2485x12, not a3f9885552485 or 9885552485bc."
    assert personal_data.pattern_mentions(text) == []
    assert [text[m.start : m.end] for m in field.mentions(text, [])] == ["988 555-2485", "988 555-2485"]


def test_archives_give_back_every_page(spark, tmp_dir):
    big = "<p>é" * 400
    rows = [(1, "http://b.example/x", big), (2, "http://a.example/", big), (3, None, "small"), (4, "http://a.example/", "small"), (5, "x", None), (5, "x", None), (None, "http://c.example", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    runs = archives.write_archives(pages, f"{tmp_dir}/warc", F.lit("2024-01-01").cast("timestamp"))
    index = archives.merge_runs(runs, f"{tmp_dir}/warc")
    keys = [(r.url_key, r.page_id or -1) for r in index.collect()]
    assert keys == sorted(keys) and len(keys) == len(rows)
    got = sorted((r.page_id or -1, r.record_type, r.refers_to, r.payload_bytes) for r in archives.read_records(index, f"{tmp_dir}/warc").collect())
    assert got == [(-1, "revisit", 2, 2000), (1, "revisit", 2, 2000), (2, "response", None, 2000), (3, "response", None, 5), (4, "response", None, 5), (5, "response", None, 0), (5, "response", None, 0)]


def test_size_and_digest_are_those_of_the_payload_read(spark, tmp_dir):
    # The record is damaged on purpose: its payload is not the one that its header describes.
    record = archives._record(1, "http://a.example/", "2024-01-01T00:00:00Z", b"whole page", hashlib.sha1(b"whole page").hexdigest(), None)
    damaged = gzip.compress(gzip.decompress(record).replace(b"whole page", b"whale page"))
    with open(f"{tmp_dir}/one.warc.gz", "wb") as out:
        out.write(damaged)
    captures = spark.createDataFrame([("one.warc.gz", 0, len(damaged))], "file string, offset long, length long")
    got = archives.read_records(captures, tmp_dir).first()
    assert (bytes(got.payload), got.payload_bytes, got.payload_digest) == (b"whale page", 10, hashlib.sha1(b"whale page").hexdigest())


def test_captures_of_one_url_are_merged_by_several_tasks(spark, tmp_dir):
    pages = spark.range(40).selectExpr("id as page_id", "'http://a.example/' as url", "'x' as html").repartition(4)
    index = archives.merge_runs(archives.write_archives(pages, f"{tmp_dir}/warc", F.lit("2024-01-01").cast("timestamp")), f"{tmp_dir}/warc")
    got = index.select("page_id", F.spark_partition_id().alias("task")).collect()
    assert [r.page_id for r in got] == list(range(40))
    assert len({r.task for r in got}) > 1


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7])
def test_loser_tree_merges_in_order(runs):
    rng = random.Random(runs)
    data = [sorted(rng.randrange(50) for _ in range(rng.randrange(30))) for _ in range(runs)]
    assert list(archives.LoserTree([iter(r) for r in data], lambda x: x)) == sorted(x for r in data for x in r)


def test_shards_own_equal_shares_and_move_little(docs, none, spark):
    names = [f"s{i}" for i in range(10)]
    before, after = shards.lookup_table(names, 5003), shards.lookup_table(names[:-1], 5003)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if b is not None) < 0.3 * 5003
    placed = shards.assign_shards(docs, names)
    assert placed.count() == docs.count() and placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    assert shards.assign_shards(none, names).isEmpty()


def test_documents_are_written_into_their_shards(spark, docs, none, texts, tmp_dir):
    without_id = spark.createDataFrame([(None, f"text {i}", "x", "y") for i in range(40)], SCHEMA)
    docs.unionByName(without_id).write.parquet(f"{tmp_dir}/documents.parquet")
    placed = jobs.document_shards(spark, tmp_dir).collect()
    assert sorted(str(r.doc_id) for r in placed) == sorted([str(t[0]) for t in texts] + ["None"] * 40)
    assert len({r.shard for r in placed if r.doc_id is None}) > 1
    names = ["a", "b", "c"]
    for name, rows in (("some", docs), ("none", none)):
        shards.write_shards(rows, f"{tmp_dir}/{name}", names, files=2)
        written = shards.read_shards(spark, f"{tmp_dir}/{name}", rows.schema)
        assert sorted(map(str, written.collect())) == sorted(map(str, shards.assign_shards(rows, names).collect()))


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.sql("""select * from values ('bad.example', timestamp'2024-01-10', 'add', 'spam'), ('bad.example', timestamp'2024-02-01', 'remove', null),
        ('www.bad.example', timestamp'2024-03-01', 'add', 'malware'), (null, timestamp'2024-01-01', 'add', 'spam') as t(domain, at, action, category)""")
    captures = spark.sql("""select * from values (1, 'http://www.bad.example/x', timestamp'2024-01-09'), (2, 'http://WWW.bad.example:80', timestamp'2024-01-10'),
        (3, 'https://u@bad.example/', timestamp'2024-02-01'), (4, 'http://www.bad.example', timestamp'2024-04-01'), (5, null, timestamp'2024-01-15'), (6, 'http://notbad.example', timestamp'2024-01-15'),
        (7, 'http://bad.example', null) as t(host, url, fetched_at)""").withColumnRenamed("host", "page_id")
    got = {r.page_id: r.category for r in judge_captures(captures, entries).collect()}
    assert got == {1: None, 2: "spam", 3: None, 4: "malware", 5: None, 6: None, 7: None}


def test_copies_are_reported_against_the_earliest_match(spark):
    """Made-up lines: a line, one with a changed word, a copy of that one, and a copy of the first."""
    line = "one two three four five six seven eight nine ten"
    near = line.replace("five", "other")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([line, near, near, line])], "doc_id long, text string")
    found = {r.doc_id: (r.first_doc_id, r.first_line, r.exact) for r in line_dedup.duplicate_lines(docs).collect()}
    assert found == {1: (0, 0, False), 2: (0, 0, False), 3: (0, 0, True)}
