"""Collocations: phrases whose words occur together far more often than apart.

Counting every run of words exactly would shuffle several times the corpus.
Instead, frequent phrases are found first and counted after:

1. Occurrences are dealt by hash.  Each hash partition keeps a Misra-Gries
   summary: a bounded table of counters that merges with others.  What is
   subtracted to keep it bounded never reaches the threshold, so every
   frequent phrase survives; some rare ones may.
2. A second pass counts the survivors exactly, by their text.

Words go first, then pairs of surviving words, then longer runs of surviving
pairs, as a phrase can't be more frequent than its parts.  Survivors reach the
tasks as a bit map of bounded size.  Where it fills up, more phrases are
counted in vain, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aularisk.llm.hashing import mix, pieces, placed_word_hashes
from aularisk.session import stored

_U = np.uint64
_FACTOR = _U(0x9E3779B97F4A7C15)
#: Phrases end at these characters, words also at spaces and tabs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_PIECE = 4 << 20
_IS_BREAK, _IS_BLANK = np.zeros(256, bool), np.zeros(256, bool)
_IS_BREAK[np.frombuffer(BREAKS, np.uint8)] = True
_IS_BLANK[np.frombuffer(BREAKS + b" \t", np.uint8)] = True
#: Counters per hash partition, and bits of the largest survivor map.
COUNTERS = 1 << 20
MAX_BITS = 29


class Survivors:
    """A bit map over the leading bits of phrase hashes."""

    def __init__(self, bits: int, data: np.ndarray):
        self.bits, self.data = bits, data

    def has(self, h: np.ndarray) -> np.ndarray:
        i = h >> _U(64 - self.bits)
        return (self.data[i >> _U(3)] >> (i & _U(7)).astype(np.uint8)) & 1 == 1


class Summary:
    """A Misra-Gries summary that can't lose a key of ``threshold`` occurrences."""

    def __init__(self, threshold: int, counters: int = COUNTERS):
        self.threshold, self.counters, self.taken = threshold, counters, 0
        self.keys, self.counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary's counters."""
        self.keys.append(keys)
        self.counts.append(counts.astype(np.int64))
        self.waiting += len(keys)
        if self.waiting > self.counters:
            self._merge()

    def _merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.counters:
            least = int(np.partition(counts, len(counts) - self.counters - 1)[len(counts) - self.counters - 1])
            # A partition with more mass than expected keeps more counters rather than lose a frequent key.
            if self.taken + least < self.threshold:
                self.taken += least
                keys, counts = keys[counts > least], counts[counts > least] - least
        self.keys, self.counts, self.waiting = [keys], [counts], 0

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        self._merge()
        return self.keys[0][self.counts[0] + self.taken >= self.threshold]


def _phrase_words(langs: pa.Array, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of a run of texts' words, each language apart; the words' texts, stretches and start bytes."""
    w, n, starts = placed_word_hashes(data, ends, fold=True, separators=b" \t" + BREAKS)
    own = np.repeat(np.arange(len(ends)), n)
    coded = langs.dictionary_encode()
    names = [np.frombuffer(str(x).encode(), np.uint8) for x in coded.dictionary.to_pylist()]
    salt = [mix(np.add.reduce((x + _U(1)) * _FACTOR ** np.arange(1, len(x) + 1, dtype=_U), keepdims=True))[0] for x in names]
    cut = _IS_BREAK[data].astype(np.int32)
    cut[np.concatenate(([0], ends[:-1]))[np.diff(ends, prepend=0) > 0]] += 1
    w = mix(w + np.array(salt, _U)[coded.indices.to_numpy()][own]) if len(w) else w
    return w, own, np.cumsum(cut, dtype=np.int32)[starts], starts


def _runs(w: np.ndarray, stretch: np.ndarray, known: list[Survivors], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sizes, first words and hashes of the runs of words that may be frequent.

    ``known`` holds the survivors among words, pairs and longer runs, as far
    as they are known; the runs go up to the first unknown kind.
    """
    at, h, good = np.arange(len(w)), w, np.zeros(len(w), bool)
    for size in range(1, longest + 1):
        if size == 2:
            at = at[good[at] & np.append(good[1:], False)[at] & np.append(stretch[1:] == stretch[:-1], False)[at]]
            h = mix(w[at] * _FACTOR + w[at + 1])
        elif size > 2:
            both = good[at + size - 2]
            at, h = at[both], h[both]
            h = mix(h * _FACTOR + w[at + size - 1])
        kind = min(size, 3) - 1
        if kind < len(known):
            keep = known[kind].has(h)
            at, h = at[keep], h[keep]
        yield size, at, h
        if size < 3:
            if kind == len(known):
                return
            good = np.zeros(len(w), bool)  # words, later pairs, that survived, by their first word
            good[at] = True


def _parts(mass: int, threshold: int) -> int:
    """Bits of the number of hash partitions whose frequent phrases fit a summary."""
    return max(4, (2 * mass // (threshold * COUNTERS)).bit_length())


def _survivors(texts: DataFrame, known: list[Survivors], mass: int, threshold: int, longest: int) -> Survivors:
    """One pass of summaries over the next kind of runs."""
    parts = _parts(mass, threshold)
    bits = min(MAX_BITS, max(20, parts + 3, (16 * mass // threshold).bit_length()))
    parts = min(parts, bits - 3)
    shared = texts.sparkSession.sparkContext.broadcast(known)
    kind = len(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, ends in pieces(batch.column(1), _PIECE):
                w, _, stretch, _ = _phrase_words(batch.column(0)[a:b], data, ends)
                h = np.concatenate([h for size, _, h in _runs(w, stretch, shared.value, longest)
                                    if min(size, 3) - 1 == kind] or [w[:0]])
                h.sort()
                first = np.flatnonzero(np.concatenate((np.ones(min(1, len(h)), bool), h[1:] != h[:-1])))
                n, h = np.diff(np.append(first, len(h))).astype("<u4"), h[first]
                part = (h >> _U(64 - parts)).astype(np.int64)
                keys = (h >> _U(32 - parts)).astype("<u4")
                cuts = np.searchsorted(part, np.arange((1 << parts) + 1)) if parts < 12 else np.append(
                    np.flatnonzero(np.diff(part, prepend=-1)), len(part))
                ranges = [(int(part[i]), keys[i:j].tobytes(), n[i:j].tobytes())
                          for i, j in zip(cuts, cuts[1:], strict=False) if j > i]
                if ranges:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*ranges, strict=True), (pa.int64(), pa.binary(), pa.binary()),
                                                        strict=True)], ["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part not in found:
                    found[part] = Summary(threshold)
                found[part].add(np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4"))
        for part, summary in found.items():
            slots = np.zeros(1 << (bits - parts), np.uint8)
            slots[summary.frequent() >> np.uint32(32 - (bits - parts))] = 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([np.packbits(slots, bitorder="little").tobytes()])], ["part", "slots"])

    merged = texts.mapInArrow(scan, "part long, keys binary, counts binary").repartition(1 << parts, "part") \
        .mapInArrow(merge, "part long, slots binary")
    data = np.zeros(1 << (bits - 3), np.uint8)  # of bounded size, whatever the corpus holds
    width = len(data) >> parts
    for row in merged.toLocalIterator():
        data[row.part * width: (row.part + 1) * width] = np.frombuffer(row.slots, np.uint8)
    return Survivors(bits, data)


def _count(texts: DataFrame, known: list[Survivors], parts: int, threshold: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases that are frequent, counted by their text.

    Each piece of text sends its counts packed by hash partition, so a phrase
    that is everywhere is one entry per piece.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, ends in pieces(batch.column(1), _PIECE):
                langs = batch.column(0)[a:b].dictionary_encode()
                w, own, stretch, starts = _phrase_words(batch.column(0)[a:b], data, ends)
                if not len(w):
                    continue
                # The texts again, in lower case and with one space after each word.
                blank = _IS_BLANK[data]
                stop = np.concatenate((np.flatnonzero(blank), ends))
                stop.sort()
                stop = stop[np.searchsorted(stop, starts, "right")]
                plain = np.where((data >= 65) & (data <= 90), data + 32, data)
                size = stop - starts + 1
                to = np.cumsum(size) - size
                laid = np.full(size.sum(), 32, np.uint8)
                inside = np.ones(len(laid), bool)
                inside[to + size - 1] = False
                laid[inside] = plain[~blank]
                found = []
                for words, at, h in _runs(w, stretch, shared.value, longest):
                    h, first, n = np.unique(h, return_index=True, return_counts=True)
                    at = at[first]
                    found.append((h, n, to[at], to[at + words - 1] + size[at + words - 1] - 1 - to[at], own[at]))
                h, n, begin, length, row = map(np.concatenate, zip(*found, strict=True))
                key = (h >> _U(64 - parts)).astype(np.int64) + (langs.indices.to_numpy()[row].astype(np.int64) << parts)
                order = np.argsort(key, kind="stable")
                key, n, begin, length = key[order], n[order], begin[order], length[order]
                offsets = np.concatenate(([0], np.cumsum(length)))
                text = laid[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)]
                cuts = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
                rows = [(int(key[i]) & ((1 << parts) - 1), langs.dictionary[int(key[i]) >> parts].as_py(),
                         text[offsets[i]: offsets[j]].tobytes(), length[i:j].astype("<i4").tobytes(), n[i:j].astype("<i8").tobytes())
                        for i, j in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("part", "lang", "phrases", "lengths", "counts"), r, strict=True)) for r in rows],
                    pa.schema([("part", pa.int64()), ("lang", pa.string()), *((c, pa.binary()) for c in ("phrases", "lengths", "counts"))]))

    def add_up(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("f", "sum")]).rename_columns(["lang", "phrase", "f"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                offsets = np.concatenate(([0], np.cumsum(np.frombuffer(r["lengths"], "<i4"), dtype=np.int32))).astype(np.int32)
                phrases = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1,
                                                      [None, pa.py_buffer(offsets), pa.py_buffer(r["phrases"])])
                found.append(pa.table({"lang": pa.repeat(r["lang"], len(phrases)), "phrase": phrases,
                                       "f": np.frombuffer(r["counts"], "<i8")}))
                waiting += len(phrases)
                if waiting > COUNTERS:
                    found, waiting = [add_up(found)], 0
        if found:
            total = add_up(found)
            yield from total.filter(pa.compute.greater_equal(total["f"], threshold)).to_batches()

    packed = texts.mapInArrow(scan, "part long, lang string, phrases binary, lengths binary, counts binary")
    return packed.repartition(1 << parts, "part").mapInArrow(merge, "lang string, phrase binary, f long")


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, lang_col: str = "lang",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Exact counts of all words and phrases of up to ``longest`` words with ``min_count`` occurrences.

    Returns ``lang``, ``phrase``, ``f``; and ``lang``, ``n``, the number of all
    words.  Occurrences may overlap and don't reach over a break.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, ends in pieces(batch.column(1), _PIECE):
                inside = ~_IS_BLANK[data]
                begins = inside.copy()
                begins[1:] &= ~inside[:-1]
                first = np.concatenate(([0], ends[:-1]))
                first = first[first < len(data)]
                begins[first] = inside[first]
                total = np.concatenate(([0], np.cumsum(begins)))
                n = total[ends] - total[np.concatenate(([0], ends[:-1]))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(n)], ["lang", "n"])

    totals = stored(texts.mapInArrow(words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    mass = totals.agg(F.sum("n")).first()[0] or 0
    known: list[Survivors] = []
    for _ in range(min(longest, 3)):
        known.append(_survivors(texts, known, mass, min_count, longest))
    counted = _count(texts, known, _parts(mass, min_count), min_count, longest)
    return stored(counted.withColumn("phrase", F.col("phrase").cast("string")), "frequent-phrases"), totals


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, absorb: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases by how much their parts attract each other.

    A phrase of 2 to ``longest`` words with ``a`` occurrences, cut into parts
    with ``l`` and ``r``, scores ``floor(1000 * a * n / (l * r))`` among ``n``
    words; its weakest cut counts, the first of equals.  A phrase goes if
    ``absorb`` percent of its occurrences lie in one longer phrase.

    A null language is ``und``; null and empty texts have no words; repeated
    rows count as often as they occur.  Equal scores are ordered by ``a``
    (descending) and the phrase's bytes.  No document is left out, and an
    empty table gives an empty result.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    counts, totals = frequent_phrases(docs, min_count, longest, lang_col, text_col)
    sized = counts.withColumn("size", F.size(F.split("phrase", " ")))
    phrases = sized.where("size > 1").withColumnRenamed("f", "a")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    parts = {c: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(c))
             for c, side in (("l", "left"), ("r", "right"))}
    # Products may pass 64 bits, hence the decimals.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(18)))"
                   " div (cast(l as decimal(19)) * cast(r as decimal(18)))")
    scored = cut.join(parts["l"], ["lang", "left"]).join(parts["r"], ["lang", "right"]).join(totals, "lang") \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase within a longer one also lies in a run that has just one word more.
    inner = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    whole = scored.join(inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < absorb * F.col("a"))) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranks within shares of a language first, so that no task orders all its phrases.
    share = whole.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    near = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))) \
        .where(F.col("rank") <= top).drop("share")
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")) \
        .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
