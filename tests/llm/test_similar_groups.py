"""Similar text groups against comparing every pair. The texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

from aularisk.llm.ngram_join import similar_groups


def shingles(text):
    ws = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(ws[a:a + 5]) for a in range(max(1, len(ws) - 4))} if ws else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    of, root = {}, {i: i for i in sets}
    for i, s in sets.items():
        for x in s:
            of.setdefault(x, set()).add(i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in of[x] if j > i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_of_edited_copies(spark):
    rng = random.Random(2)
    vocab = [f"Word{i}" for i in range(2000)]
    passage = [rng.choice(vocab) for _ in range(30)]
    rows, i = [], 0
    for size, copies in ((4, 3), (5, 4), (30, 20), (60, 150), (300, 10), (90, 1), (90, 1)):
        base = [rng.choice(vocab) for _ in range(size)]
        for _ in range(copies):
            ws = list(base)
            for _ in range(rng.choice([0, 0, 1, size // 40, size // 25])):
                ws[rng.randrange(size)] = rng.choice(vocab)
            if rng.random() < 0.2:
                ws += passage
            rows.append((i, (" " if i % 2 else "\n").join(ws if i % 3 else map(str.upper, ws))))
            i += 1
    rows += [(900, None), (901, ""), (902, " \t"), (903, "x " * 3000), (904, "x " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnsRenamed({}).selectExpr(
        "*", "doc_id % 3 as n", "'x' as id", "1 as `group`")
    assert found(similar_groups(docs)) == brute_force(rows)


def test_over_the_data_folder(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    assert found(similar_groups(docs)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert found(similar_groups(spark.createDataFrame([], schema))) == {}
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "A B C"), (7, None)]
    assert found(similar_groups(spark.createDataFrame(rows, schema))) == {None: (1, None), 3: (1, 3), 5: (1, 3), 7: (0, 7)}


def test_repeated_rows_count_once(spark):
    rng = random.Random(3)
    rows = []
    for i in range(0, 40, 2):
        shared, a, b = ([f"w{rng.random()}" for _ in range(n)] for n in (60, 50, 50))
        rows += [(i, " ".join(shared + a)), (i + 1, " ".join(shared + b))]
    # Two that are similar enough, and a passage that all of these have.
    rows += [(50, rows[0][1] + " one more"), (51, "in every text " * 9)]
    rows = [(i, f"{text} the same six words end it") for i, text in rows]
    want = brute_force(rows)
    assert want[1][1] == 1 and want[50][1] == 0
    assert found(similar_groups(spark.createDataFrame(rows * 2, "doc_id long, text string"))) == want
