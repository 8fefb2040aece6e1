"""Token files: grammars, reading whole files and reading ranges of ids."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from aularisk.llm.jobs import byte_bpe
from aularisk.llm.token_files import (
    expand,
    expansion_lengths,
    read_range,
    read_token_files,
    read_token_ranges,
    repair,
    write_token_files,
)

FIRST_RULE = 1000


def sequences() -> list[np.ndarray]:
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 900, 300)
    return [np.empty(0, "<u4"), np.array([5], "<u4"), np.full(5000, 7, "<u4"), np.tile([1, 2, 1], 900).astype("<u4"),
            rng.integers(0, 9, 20_000).astype("<u4"),
            np.concatenate([np.append(passage, rng.integers(0, 900, 5)) for _ in range(80)]).astype("<u4")]


@pytest.mark.parametrize("ids", sequences(), ids=len)
def test_grammars_keep_all_ids_and_leave_no_frequent_pair(ids):
    seq, rules = repair(ids, FIRST_RULE, 64)
    assert expand(seq, rules, FIRST_RULE).tolist() == ids.tolist()
    assert max(Counter(zip(seq.tolist(), seq[1:].tolist(), strict=False)).values(), default=0) < 64
    lengths = expansion_lengths(rules, FIRST_RULE)
    rng = random.Random(1)
    for _ in range(20 if len(ids) else 0):
        a = rng.randrange(len(ids))
        n = rng.randint(0, len(ids) - a)
        assert read_range(seq, rules, lengths, FIRST_RULE, a, n).tolist() == ids[a: a + n].tolist()


def test_long_repeated_passages_become_single_symbols():
    seq, _ = repair(sequences()[-1], FIRST_RULE, 64)
    assert len(seq) < 80 * 12


def test_ranges_equal_slices_of_all_ids(spark, tmp_path):
    rng = random.Random(2)
    words = "the of and to in a is that for it".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None), (301, "")], "doc_id long, text string").repartition(5)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, byte_bpe(), block_ids=3000)
    whole = [i for r in sorted(read_token_files(spark, path).collect(), key=lambda r: r.start) for i in r.ids]
    n = len(whole)
    asked = [(0, n), (0, 1), (n - 1, 5), (n, 3), (n + 10, 1), (17, 0), (-4, 10), (None, 3), (3, None),
             *[(rng.randrange(n), rng.randrange(9000)) for _ in range(30)]]
    ranges = spark.createDataFrame([*asked, asked[0]], "start long, count long")
    got = {(r.start, r["count"]): r.ids for r in read_token_ranges(ranges, path, cell=1000).collect()}
    assert got == {(a, c): whole[a: a + c] if None not in (a, c) and a >= 0 else [] for a, c in asked}
