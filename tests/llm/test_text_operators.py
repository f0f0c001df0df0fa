"""Text operators against plain versions, on small rows that include nulls, empty and repeated ones."""

from __future__ import annotations

import base64
import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcost.llm import (byte_bpe, decontamination, html_text, quality_rules, sharding, simhash, substring_dedup,
                           token_files, toxicity, url_filter)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: words from a small vocabulary, a shared passage, copies, and odd rows."""
    rnd = random.Random(5)
    vocabulary = [a + b for a in ("ka", "Lo", "mé", "ti") for b in ("n", "r", "s.", "", "'s", "$")]
    passage = " ".join(rnd.choice(vocabulary) for _ in range(40))
    rows = []
    for i in range(60):
        own = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(0, 60))) for _ in range(3)]
        rows.append((i, rnd.choice(["\n", " \t"]).join([own[0], passage, own[1]] if i % 3 == 0 else own)))
    return rows + [(60, rows[4][1]), (61, None), (62, ""), (63, " \n "), (None, "one two"), (64, "so " * 500), (7, rows[7][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names clash with those of the operators."""
    df = spark.createDataFrame([(i, t, "en", None, 1, 2) for i, t in texts],
                               "doc_id long, text string, lang string, source string, Kept int, text_key int")
    return df.repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_the_regular_expression(docs, texts, nothing):
    with open(vocabulary_file(), "rb") as f:
        content = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    odd = ["".join(rnd.choice("aest'rvlmd  \n\t1٣,!é中\u3000\x00\x1c😀") for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    coder = byte_bpe.load(content)
    ids, offsets, ends = coder.encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [plain.encode_ordinary(t) for t in odd]
    assert coder.decode(ids, offsets, ends) == [t.encode() for t in odd]
    got = byte_bpe.encode_documents(docs, vocabulary_file()).select("doc_id", "ids").collect()
    assert sorted(((r.doc_id, r.ids) for r in got), key=str) == sorted(((i, plain.encode_ordinary(t or "")) for i, t in texts), key=str)
    assert byte_bpe.encode_documents(nothing, vocabulary_file()).count() == 0


def test_encoding_after_the_cache_was_full(monkeypatch):
    """With more slices than are remembered, and letters that only some versions of Unicode know."""
    monkeypatch.setattr(byte_bpe, "CACHE_SIZE", 5)
    with open(vocabulary_file(), "rb") as f:
        content = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [f"word{i} and\0break {i}" for i in range(40)] + ["a" + chr(i) + "a" for i in (*range(0x10EC0, 0x10EF0), *range(0x16EA0, 0x16EC0))]
    coder = byte_bpe.ByteBPE(content)
    for _ in range(2):
        ids, offsets, ends = coder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [plain.encode_ordinary(t) for t in texts]
        assert coder.decode(ids, offsets, ends) == [t.encode() for t in texts]


def test_repeated_passages_are_cut_once(docs, texts, nothing):
    first, width = {}, substring_dedup.WINDOW
    split = [(10**9 if i is None else i, WORDS.findall(t or "")) for i, t in texts]
    for i, words in sorted(split, key=lambda x: x[0]):
        for s in range(len(words) - width + 1):
            first.setdefault(tuple(words[s : s + width]), (i, s))
    expected = []
    for i, words in split:
        gone = {s + k for s in range(len(words) - width + 1) if first[tuple(words[s : s + width])] != (i, s) for k in range(width)}
        expected.append((i, [w for k, w in enumerate(words) if k not in gone]))
    got = substring_dedup.remove_repeats(docs)
    assert got.columns == docs.columns
    key = str
    assert sorted(((10**9 if r.doc_id is None else r.doc_id, WORDS.findall(r.text or "")) for r in got.collect()), key=key) == sorted(expected, key=key)
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_only_passages_that_other_documents_may_have_are_shuffled(spark, monkeypatch):
    rnd, sent, packed = random.Random(3), [], substring_dedup._packed
    made_up = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    passage = made_up(30)
    rows = [(i, made_up(300) + (f" {passage} " if i in (5, 30) else " ") + made_up(300)) for i in range(40)]
    monkeypatch.setattr(substring_dedup, "_packed", lambda *args: sent.append(packed(*args)) or sent[-1])
    cut = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.text for r in cut.collect()} == {**dict(rows), 30: rows[30][1].replace(f"{passage} ", "")}
    words = sent[0].agg(F.sum(F.octet_length("words"))).first()[0]
    assert 0 < words < 0.05 * sum(len(t) for _, t in rows)


def test_windows_with_equal_hashes_are_told_apart_by_their_words():
    width = substring_dedup.WINDOW
    numbers = np.array([*range(width), *range(1, width + 1), *range(width), *range(1, width + 1), *range(2, width + 2)])
    at, ids, zeros = np.arange(5) * width, np.arange(5), np.zeros(5, int)
    found = substring_dedup.repeats(np.full(5, 7, np.uint64), numbers, at, ids, zeros, zeros)
    assert found.tolist() == [False, False, True, True, False]


def test_hashing_windows_takes_little_memory_and_keeps_none():
    numbers = np.random.default_rng(5).integers(0, 20_000, 150_000)
    text = pa.array([" ".join(map("w{:05}".format, numbers.tolist()))])
    tracemalloc.start()
    try:
        assert len(substring_dedup.Windows(text).hash) == len(numbers) - substring_dedup.WINDOW + 1
        kept, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < text.nbytes and peak < 30 * text.nbytes


def test_text_counts_and_adaptive_limits(spark, docs, texts, nothing):
    def plain(t):
        words, lines = WORDS.findall(t), [x for x in t.split("\n") if WORDS.search(x)]
        seen = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
    for r in docs.select("text", quality_rules.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(r.c) == plain(r.text or "")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)
    assert quality_rules.keep_good(nothing).count() == 0
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(random.Random(i).sample(words, 30)), "en", "a") for i in range(50)]
    rows.append((99, "### ".join(words), "en", "a"))
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [99]


def test_quality_limits_follow_the_corpus(spark):
    """Made-up texts: prose of words of about five letters, then one with a teaser in every second line, and one in fragments."""
    rnd = random.Random(8)
    word = lambda sizes: "".join(rnd.choice("abcdefghij") for _ in range(rnd.choice(sizes)))
    prose = lambda n: "\n".join(" ".join(word((2, 4, 5, 6, 8)) for _ in range(n)) for _ in range(12))
    rows = [(i, prose(rnd.randint(3, 20)), "en", f"s{i % 3}") for i in range(90)]
    rows += [(100, "\n".join(" ".join(word((4, 5, 6)) for _ in range(4)) + "\nRead more" for _ in range(20)), "en", "s0"),
             (101, " ".join(word((2,)) for _ in range(60)), "en", "s1"), (102, prose(10), "en", "few")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in judged.where("not kept and not base_failed").collect()) == [100, 101]


def test_simhash_groups_equal_all_pairs(spark, docs, texts, nothing):
    codes = {}
    for i, t in texts:
        codes.setdefault(simhash.fingerprint(t or ""), []).append(i)
    rnd = random.Random(2)
    many = {rnd.getrandbits(64) for _ in range(200)}
    for c in list(many)[:40]:  # chains of near codes, and one dense group larger than a run
        for _ in range(5):
            c ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
            many.add(c)
    many |= {c ^ 1 << a ^ 1 << b for a in range(20) for b in range(a)}
    array = np.array(sorted(many), np.uint64)
    label = np.arange(len(array))
    for i, c in enumerate(array):
        near = np.flatnonzero(np.bitwise_count(array ^ c) <= simhash.MAX_BITS)
        label = simhash._roots(label, np.full(len(near), i), near)
    found = {r.code: r.root for r in simhash.group_codes(
        spark.createDataFrame([(int(c),) for c in array.view(np.int64)], "code long")).collect()}
    roots = [found.get(int(c), int(c)) for c in array.view(np.int64)]
    assert len(set(zip(roots, label.tolist()))) == len(set(roots)) == len(set(label.tolist()))
    got = simhash.near_duplicates(docs).collect()
    assert {r.component_id for r in got if r.doc_id in (61, 62, 63)} == {61}
    assert {r.component_id for r in got if r.doc_id in (4, 60)} == {min(r.component_id for r in got if r.doc_id == 4)}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in got})
    assert simhash.near_duplicates(nothing).count() == 0


def test_every_benchmark_passage_is_found(spark, docs, texts, nothing):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: split.findall("".join(c.lower() if c < "\x80" else c for c in t or ""))
    items = [(1, " ".join(WORDS.findall(texts[0][1])[60:90])), (2, "SO so so"), (3, None), (4, "one"), (4, "one"), (5, "so " * 20)]
    windows = {}
    for i, t in items:
        w = words(t)
        for s in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[s : s + 13]), set()).add(str(i))
    expected = []
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for s in range(len(w)):
            for size in {len(x) for x in windows}:
                if tuple(w[s : s + size]) in windows and s + size <= len(w):
                    hit.update(range(s, s + size))
                    found |= windows[tuple(w[s : s + size])]
        expected.append((i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in decontamination.find_contamination(docs, table).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    clean = decontamination.without_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not x[4] for x in expected)
    assert decontamination.find_contamination(nothing, table).count() == 0
    assert decontamination.find_contamination(docs, table.limit(0)).where("contaminated").count() == 0


def test_token_files_round_trip(spark, docs, texts, tmp_path, nothing):
    source = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, f"{tmp_path}/all", source, end_id=1)
    plain = Tokenizer.from_file(source)
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts}
    odd = ["don't, a's. (b)... \u00e9\u201d, o'. <|endoftext|> e\u0301; \u0915\u094d! 4', \u00b2%", "It's 42nd, \u00c9t\u00e9\u3000e\u0301 \u4e2d\x1c!", "\x01", " ", "x" * 3000,
           "Not <|EndOfText|> but <|endoftext|>, <|StartOfText|>UP"]
    with open(source, encoding="utf-8") as f:
        known = token_files.coder(f.read(), 1).encode(odd)
    assert [np.frombuffer(x, "<u2").tolist() for x in known] == [plain.encode(t, add_special_tokens=False).ids + [1] for t in odd]
    assert token_files.read_documents(spark, f"{tmp_path}/all", [5, 61, 64]) == {i: ids[i] for i in (5, 61, 64)}
    got = sorted(token_files.read_checksums(spark, f"{tmp_path}/all").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0, *(len(ids[r.doc_id]) for r in got)]).tolist()[:-1]
    token_files.write_tokens(nothing, f"{tmp_path}/none", source, end_id=1)
    assert token_files.read_checksums(spark, f"{tmp_path}/none").count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark, docs, nothing):
    got = sharding.place(docs).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = sharding.with_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"))
    counts = dict(many.groupBy("shard").count().collect())
    assert sorted(counts) == list(range(24)) and max(counts.values()) < 1.25 * min(counts.values())
    moved = many.where("shard <> grown_shard")
    assert {r[0] for r in moved.select("grown_shard").distinct().collect()} == {24} and 600 < moved.count() < 1000
    assert sharding.place(nothing).count() == 0


def test_a_tree_that_grows_again_and_again_keeps_the_law(spark):
    rows, tree, trees = spark.range(5000).select(F.col("id").alias("doc_id")), sharding.TREE, []
    for region, rack, weight in ((0, 1, 1.0), (1, 0, 2.0), (0, 2, 0.5), (1, 2, 1.0)):
        trees.append(tree)
        tree = sharding.grown(tree, region, rack, weight)
    heavier = [[dict(shards) for shards in racks] for racks in tree]
    heavier[0][0][2] = 3.0
    got = rows.select(*(sharding.descend(F.col("doc_id"), t).alias(f"t{i}") for i, t in enumerate([*trees, tree, heavier]))).toPandas()
    for i, new in enumerate((24, 25, 26, 27, 2)):
        moved = got[got[f"t{i}"] != got[f"t{i + 1}"]]
        assert len(moved) > 40 and set(moved[f"t{i + 1}"]) == {new}
    assert (got.t4 == 25).sum() > 1.4 * (got.t4 == 24).sum() > 1.4 * (got.t4 == 26).sum()


def test_page_table_with_odd_rows(spark):
    page = "<nav><a href=/>Home</a></nav><article><p>One two.</article>"
    rows = [(1, page, "old", 1), (1, page, "old", 1), (2, None, None, None), (3, "", "x", 2), (4, "plain " * 200_000, "x", 3)]
    df = spark.createDataFrame(rows, "page_id long, html string, Text string, n_chars int")
    got = html_text.extract(df)
    assert got.columns == ["page_id", "n_chars", "text"]
    assert sorted((r.page_id, len(r.text)) for r in got.collect()) == [(1, 8), (1, 8), (2, 0), (3, 0), (4, 1_199_999)]
    assert html_text.extract(df.limit(0)).count() == 0


def test_link_lists_in_the_article_go_and_linked_lines_stay():
    """Made-up pages with every part in one article element, so that only words, links and neighbours differ."""
    words = lambda n, w: " ".join(f"{w}{i}" for i in range(n))
    text, link = [words(60, "a"), words(45, "b"), words(50, "c")], "<a href=/x>See the full report here</a>"
    links = "".join(f"<li><a href=/{w}>{words(4, w)}</a></li>" for w in "uvwxyz")
    assert html_text.main_text(f"<article><p>{text[0]}<p>{text[1]}<ul>{links}</ul><p>{text[2]}</article>") == " ".join(text)
    assert html_text.main_text(f"<article><p>{text[0]}<p>{link}<p>{text[2]}</article>") == f"{text[0]} See the full report here {text[2]}"


def test_main_text_leaves_out_everything_else():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
      <header><a href="/">Home</a></header><div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1>
      <p>First <b>bold</b>word&nbsp;here.<br>Next<p>Short.<aside>Read more</aside><form>Name <input></form></article>
      <section id="comments"><p>I liked this long article very much, thank you for it.</p></section><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "A & B First boldword here. Next Short."
    assert html_text.main_text("") == "" and html_text.main_text("<") == ""


def test_main_text_outside_article_elements():
    """Made-up pages whose text stands in a plain element, while comments or teasers are articles."""
    words = lambda n, w: " ".join(f"{w}{i}" for i in range(n))
    text = [words(n, w) for n, w in ((40, "a"), (70, "b"), (55, "c"), (30, "d"))]
    body = "<nav><a href=/>Home</a></nav><div><p>" + "<p>".join(text) + "</div>"
    comment, teaser = words(25, "x"), "<article><h3><a href=/n>Next one</a></h3><p><a href=/n>More of it</a></article>"
    for rest in (f"<section id=comments><article><p>{comment}</article></section>", f"<div><article class='comment odd'>{comment}</article></div>",
                 f"<aside>{teaser * 3}</aside>", f"<div>{teaser * 3}</div>"):
        assert html_text.main_text(body + rest) == " ".join(text)
    article = "<article><p>" + "<p>".join(text * 2) + "</article>"
    intro = [words(n, w) for n, w in ((80, "e"), (90, "f"), (80, "g"))]
    assert intro[1] in html_text.main_text("<div><p>" + "<p>".join(intro) + "</div>" + article)


def test_toxic_words_are_learned(spark, nothing):
    rnd = random.Random(3)
    plain = [a + b for a in "bdfgklm" for b in ("an", "or", "ist", "ule")]
    rows = []
    for i in range(400):
        words = [rnd.choice(plain) for _ in range(rnd.randint(5, 80))]
        if i % 4 == 0:  # an insult invented for the test
            words.insert(rnd.randrange(len(words)), "zwackel" + rnd.choice(["", "s", "ig"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 300"), df)
    got = toxicity.score(df.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in got)
    assert toxicity.score(nothing, model).count() == 0
    assert toxicity.train(nothing, df.limit(0))[1] < 0


def test_url_rules_and_models(spark):
    rows = [(i, f"https://www.Good{i % 9}.net/en/{i}?q=1") for i in range(300)] + [(i, f"http://casino-{i % 5}.net/win/{i}") for i in range(300, 360)]
    rows += [(400, "http://a.org/x"), (401, "HTTP://EXAMPLE.org/es/1#t"), (402, None), (403, "nonsense"), (404, "http://notorg/x"), (405, "x://b.org")]
    rules = {"org/": "allow", "example.org/es/": "block"}
    df = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(df, rules).collect()}
    assert (got[0].host, got[0].path) == ("www.good0.net", "/en/0")
    assert [(got[i].rule, got[i].verdict) for i in (400, 401, 402, 403)] == [("org/", "allow"), ("example.org/es/", "block"), (None, "allow"), (None, "allow")]
    assert got[404].rule is None and got[405].rule is None
    assert all(got[i].verdict == "block" for i in range(300, 360)) and sum(got[i].verdict == "block" for i in range(300)) <= 6
    assert url_filter.judge(df.limit(0), rules).count() == 0


def test_a_rule_for_a_language_says_nothing_about_other_urls(spark):
    """Made-up hosts: a rule blocks the German pages of one, and those of the others stay."""
    rows = [(i, f"https://www.garden{i % 9}.{'com' if i % 3 else 'net'}/{'de' if i % 2 else 'en'}/{i}") for i in range(400)]
    rows += [(i, f"http://casino-{i % 5}.net/en/{i}") for i in range(400, 440)]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), {"com/de/": "block"}).collect()}
    assert all((r.verdict == "block") == (i >= 400 or r.rule is not None) for i, r in got.items())


def test_url_models_count_every_ngram(spark):
    """Made-up URLs with more different n-grams than a small table has room for, against plain counts and probabilities."""
    rnd = random.Random(4)
    rows = [(i, "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz0123456789-./") for _ in range(60)), i % 5 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "row long, text string, rejected boolean")
    order, plain, seen = url_filter.ORDER, collections.Counter(), collections.Counter()
    windows = lambda t: [("\n" * (order - 1) + t + "\n")[i : i + order] for i in range(len(t) + 1)]
    for _, t, bad in rows:
        for w in windows(t):
            for n in range(1, order + 1):
                plain[bad, w[-n:]] += 1
                seen[bad, n, w[-n:-1]] += 1
    counts = url_filter.train(df)
    assert {(r.gram, r.accepted, r.rejected) for r in counts.collect()} == {(g, plain[False, g], plain[True, g]) for _, g in plain}

    def log_p(bad, w):
        p = 1 / 256
        for n in range(1, order + 1):
            p = (plain[bad, w[-n:]] + url_filter.PRIOR * p) / (seen[bad, n, w[-n:-1]] + url_filter.PRIOR)
        return np.log(p)
    totals = {"accepted": seen[False, 1, ""], "rejected": seen[True, 1, ""]}
    got = {r.row: r.score for r in url_filter.score(df, counts, totals).collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows[:50]:
        assert got[i] == pytest.approx(np.mean([log_p(True, w) - log_p(False, w) for w in windows(t)]), abs=1e-6)
