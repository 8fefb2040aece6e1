"""Collocations against counting every phrase in plain Python. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from aularisk.llm.phrases import Summary, collocations


def brute_force(rows, min_count, longest, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            ws = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(ws)
            for size in range(1, longest + 1):
                f.update((lang, tuple(ws[i:i + size])) for i in range(len(ws) - size + 1))
    often = {k: c for k, c in f.items() if c >= min_count and len(k[1]) > 1}
    out = {}
    for (lang, p), a in often.items():
        inside = [q for (other, q), b in often.items() if other == lang and len(q) > len(p) and b >= a
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if not inside:
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
            for lang, found in out.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])}


def test_equals_counting_everything(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(40)] + ["Über", "NEW", "york", "a b", "x/y"]
    fixed = ["New York city hall", "one two three four five six", "Über den\tWolken"]
    rows = []
    for i in range(400):
        parts = []
        for _ in range(rng.randrange(1, 30)):
            parts.append(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocab))
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]))
        rows.append((rng.choice(["en", "de", None, ""]), "".join(parts)))
    rows += [("en", None), (None, None), ("fr", ""), ("fr", " .,"), ("en", "same " * 5000), ("en", "end"), ("en", "start")]
    rows += [("es", "hot phrase here")] * 300
    docs = spark.createDataFrame([(lang, text, 1, "z") for lang, text in rows],
                                 "lang string, text string, n long, phrase string").repartition(5)
    for top in (7, 2000):
        got = {tuple(r) for r in collocations(docs, min_count=12, top=top).collect()}
        assert got == brute_force(rows, 12, 5, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate((rng.integers(100, 1 << 20, 60_000), np.repeat(np.arange(20), 100))).astype(np.uint32)
    rng.shuffle(keys)
    summary = Summary(100, counters=2000)
    for block in np.array_split(keys, 40):
        summary.add(*np.unique(block, return_counts=True))
    found = summary.frequent()
    assert summary.taken > 0 and len(summary.keys[0]) <= 2000
    assert set(range(20)) <= set(found.tolist())
