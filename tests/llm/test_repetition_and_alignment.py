"""Periodic runs, repeated byte strings and token alignment against plain versions on small made-up rows."""

from __future__ import annotations

import collections
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetcost.llm import periodic_runs, suffix_dedup, token_alignment


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, without those that a shorter period explains."""
    out = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            size = end + q - start
            if size >= max(6, 4 * q):
                part = words[start : start + size]
                if not any(part[d:] == part[: size - d] for d in range(1, q)):
                    out.add((start, size, q))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_a_search_of_every_period():
    rnd = random.Random(3)
    texts = []
    for i in range(1500):
        words = [rnd.choice("abcde"[: rnd.choice([1, 2, 3, 5])]).encode() for _ in range(rnd.randint(0, 30))]
        texts.append(words * rnd.randint(1, 4) + words[: rnd.randint(0, 9)] if i % 2 else words)
    found = periodic_runs.runs_of(texts)
    assert found == [plain_runs(t) for t in texts] and sum(map(len, found)) > 500


def test_periodic_runs_of_a_table(spark):
    rows = [(1, "x " + "la li " * 5 + "end", 7), (2, None, 7), (3, "", 7), (4, "so " * 30_000, 7), (1, "x " + "la li " * 5 + "end", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs int")
    got = collections.Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.detect(docs).collect())
    assert got == {(1, ((1, 10, 2),), "x la li end"): 2, (2, (), ""): 1, (3, (), ""): 1, (4, ((0, 30_000, 1),), "so"): 1}
    assert periodic_runs.detect(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_bytes", [2 << 20, 5000])  # the second spreads frequent anchors over several shards
def test_repeated_bytes_equal_a_count_of_every_window(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice(["ab ", "cé", "d\n", "xyz", "q"]) for _ in range(n))
    passage, rows = text(400), []
    for i in range(90):
        at = rnd.randrange(300)
        rows.append((i, text(rnd.randrange(300)) + (passage[at : at + rnd.randrange(300, 700)] if i % 2 else "") + text(rnd.randrange(300))))
    rows += [(200, rows[3][1]), (200, rows[3][1]), (None, rows[5][1] + "!"), (201, None), (202, ""), (203, "ha " * 900), (204, "x" * 400),
             (205, "y" * 401), (206, "z" * 399)]
    window, times = suffix_dedup.WINDOW, collections.Counter()
    coded = [(i, (t or "").encode()) for i, t in rows]
    for _, data in coded:
        times.update(data[s : s + window] for s in range(len(data) - window + 1))
    expected = collections.Counter()
    for i, data in coded:
        gone = {b for s in range(len(data) - window + 1) if times[data[s : s + window]] > 1 for b in range(s, s + window)}
        spans = [s for s in sorted(gone) if s - 1 not in gone], [s + 1 for s in sorted(gone) if s + 1 not in gone]
        expected[i, bytes(x for b, x in enumerate(data) if b not in gone), tuple(zip(*spans))] += 1
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, H1 int").repartition(3)
    got = collections.Counter((r.doc_id, bytes(r.kept), tuple(map(tuple, r.removed))) for r in suffix_dedup.remove_repeats(docs).collect())
    assert got == expected and sum(len(k[2]) for k in expected) > 40
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def plain_alignment(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """Groups and links of two lists of ids, each with its token's size in bytes."""
    spans = []
    for tokens in (a, b):
        at, out = 0, []
        for i, size in tokens:
            out.append((i, at, at + size))
            at += size
        spans.append(out)
    common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *common], common)]
    return ";".join(groups), [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]


@pytest.mark.parametrize("range_bytes", [1 << 16, 40])  # the second composes most texts from fragments
def test_token_alignment_equals_a_comparison_of_all_tokens(spark, range_bytes):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rnd = random.Random(6)
    parts = ["internationalisation", "naïve", "日本語のテキスト", "<|endoftext|>", "é", " ", "  ", "\n", "\t x", "I'll", "3.14159", "😀", " "]
    rows = [(i, "".join(rnd.choice(parts) + rnd.choice(["", " "]) for _ in range(rnd.randint(1, 40)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "a ▁ b"), (53, " "), (3, rows[3][1]), (None, "one two"), (54, "無" * 500)]
    one, other = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    coder = token_alignment.load(open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read())
    plain, times = [], collections.Counter()
    for i, t in rows:
        a, b = (one.encode(" " + t, add_special_tokens=False).ids, other.encode(t)) if t else ([], [])
        same = b"".join(coder.bytes_a[x] for x in a) == b"".join(coder.bytes_b[x] for x in b) == (" " + t).encode() if t else True
        a, b = (a, b) if same else ([], [])
        groups, links = plain_alignment([(x, len(coder.bytes_a[x])) for x in a], [(x, len(coder.bytes_b[x])) for x in b])
        times.update(links)
        plain.append((i, len(a), len(b), groups, links))
    most = collections.Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    expected = collections.Counter(
        (i, n_a, n_b, len(links), sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links), groups) for i, n_a, n_b, groups, links in plain)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, Row int").repartition(3)
    got = token_alignment.align(docs, *paths, range_bytes=range_bytes).collect()
    assert collections.Counter((r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in got) == expected
    assert token_alignment.align(docs.limit(0), *paths).count() == 0
