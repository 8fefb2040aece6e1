"""Packing, sharding, toxicity and the whole pipeline. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from aularisk.llm.packing import LENGTHS, pack_documents
from aularisk.llm.quality_rules import apply_quality_rules
from aularisk.llm.sharding import place, regular_tree, shard_documents
from aularisk.llm.toxicity import score_toxicity, train_toxicity


def test_packing_loses_nothing_and_mixes_sizes(spark):
    rng = np.random.default_rng(6)
    sizes = [int(x) for x in np.minimum(rng.lognormal(5.5, 1.3, 1500), 30_000)] + [0, 8191, 8192, 20_000]
    rows = [(i, "w " * n, 1, 2) for i, n in enumerate(sizes)] + [(None, None, 1, 2), (3, "w " * sizes[3], 1, 2)]
    placed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, cell long, n long")).collect()
    pieces, filled = Counter(), {}
    for r in placed:
        pieces[r.doc_id] += r.length
        filled.setdefault((r.sequence, r.capacity), []).append((r.offset, r.length))
    expected = Counter({None: 1})
    for i, text, *_ in rows:
        expected[i] += len((text or "").split()) + (i is not None)
    assert pieces == expected and len({s for s, _ in filled}) == len(filled)
    for (_, capacity), parts in filled.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity and capacity == min(c for c in LENGTHS if c >= end)
    kinds = Counter(c for _, c in filled)
    assert len(kinds) >= 3 and max(kinds.values()) < 0.9 * len(filled)
    assert sum(r.length for r in placed) > 0.9 * sum(c for _, c in filled)


def test_an_added_shard_takes_rows_only_into_itself(spark):
    df = spark.range(3000).cache()
    for count in (1, 2, 7, 8, 9, 16, 23, 24, 31, 40):
        both = place(place(df, "id", regular_tree(count), "old"), "id", regular_tree(count, added=1), "new")
        moved = both.groupBy("old", "new").count().collect()
        assert all(r.new in (r.old, count) for r in moved)
        share = sum(r["count"] for r in moved if r.new == count) / 3000
        assert 0.4 / (count + 1) < share < 2 / (count + 1)


def test_slots_have_no_gaps(spark):
    rows = [(i % 400, "é" * (i % 7)) for i in range(1000)] + [(None, None)] * 5
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), regular_tree(5)).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == 8 + (2 * ((r.size - 8) // 2))
    assert len(got) == 1005 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxic_words_are_learned(spark):
    rng = random.Random(3)
    plain, bad = [f"word{i}" for i in range(3000)], ["vile", "scum", "filth"]
    texts = [(i, " ".join(rng.choices(plain, k=40) + (rng.choices(bad, k=2) if i % 5 == 0 else [])), "z") for i in range(1200)]
    docs = spark.createDataFrame([*texts, (None, None, "z")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)] + [(None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    held = range(900, 1200)
    assert len(got) == 1201 and 0 <= got[None] <= 1
    assert np.mean([(got[i] >= 0.3) == (i % 5 == 0) for i in held]) > 0.97


def test_sentences_with_menu_words_stay(spark):
    clean = ["She wished she had time to read more.", "The men had to log in the forest all winter.",
             "Er wollte gern weiterlesen, doch das Licht ging aus.", "Il faut se connecter aux autres pour vivre heureux."]
    furniture = ["Read more", "All rights reserved.", "Weiterlesen", "Tous droits réservés", "Política de privacidad"]
    text = "\n".join(clean + furniture + ["\x01 stays | as | it | is || \x01t"])
    row = apply_quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.cleaned.split("\n")[:4] == clean and not set(furniture) & set(row.cleaned.split("\n"))


def test_long_tables_take_linear_time(spark):
    text = "name | age | city\n--- | --- | ---\n" + "\n".join(f"n{i} | {i} | c{i}" for i in range(100_000))
    row = apply_quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.cleaned == text


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(9)
    vocab = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]

    def prose(n):
        return ". ".join(" ".join(rng.choice(vocab) for _ in range(12)) for _ in range(n // 12)) + "."

    originals = [prose(120) for _ in range(30)]
    passage = prose(60)
    texts = dict(enumerate(originals))
    texts |= {100: originals[0], 101: originals[1].replace(" ", "  "), 102: originals[2] + " one more word",
              103: prose(120) + "\n" + passage, 104: prose(120) + "\n" + passage, 105: "too short", 106: None}
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    placed = Counter()
    for r in corpus_pipeline.run(spark, folder).collect():
        placed[r.doc_id] += r.length
    # Of exact copies the longer text stays, here the one with wider blanks.
    assert set(placed) == (set(range(30)) - {1}) | {101, 103, 104}
    assert placed[3] == 121 and placed[103] == 181 and placed[104] == 121
