"""Importance resampling against a plain computation, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from hurstlab.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(docs, target, longest):
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    s = Counter(bucket(x) for _, t in docs for x in runs(t, longest)[1])
    t = Counter(bucket(x) for text in target for x in runs(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for i, text in docs:
        words, own = runs(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(x)) for x in own)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(able[: len(able) * 10 // 100], 1)}
    return {tuple(r[:4]) + (ranks.get(r[0]),) for r in rows}


def test_draw_equals_plain_computation(spark, odd_texts, monkeypatch):
    r = random.Random(3)
    texts = [*odd_texts, *(" ".join(r.choice(["Éa", "b2", "c-d", "the", "x\x7fy"]) for _ in range(r.randint(0, 90))) for _ in range(200))]
    docs = [(i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id long, text string, words string, score int").repartition(6)
    target = spark.createDataFrame([("the b2 c",), (None,), ("the THE",)], "text string")
    for longest in (1, 3):
        got = resampling.resample(table, target, longest=longest).collect()
        assert {tuple(x) for x in got} == expected(docs, ["the b2 c", None, "the THE"], longest) and len(got) == len(docs)
    assert resampling.resample(table.where("doc_id < 0"), target).count() == 0


def test_pieces_of_long_texts_join(monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 7)
    splitter, separator = resampling.Split(resampling.Regex(resampling.SEPARATORS), "removed"), re.compile(resampling.SEPARATORS)
    r = random.Random(4)
    for _ in range(200):
        text = "".join(r.choice("ab é  .Z") for _ in range(r.randint(0, 80)))
        for longest in (1, 2, 4):
            words, found = resampling.run_buckets(text, splitter, separator, longest, 10000)
            plain = runs(text, longest)
            assert words == plain[0] and sorted(found) == sorted(zlib.crc32(x.encode()) % 10000 for x in plain[1])


def test_repeated_and_null_ids(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(None, text)] * 5 + [(1, text)] * 15, "doc_id long, text string")
    got = resampling.resample(docs, docs).collect()
    assert len(got) == 20 and sorted(x.rank for x in got if x.rank) == [1, 2]
