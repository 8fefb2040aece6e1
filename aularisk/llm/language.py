"""The language of every word in texts that may switch between languages.

A linear-chain conditional random field labels the words of a text.  Affixes,
runs of three bytes and a lexicon speak for each language; learned transitions
say how rarely writers switch.  Forward-backward gives every word's chances,
and a text's language is the one with the largest share of its words.

Only whole texts carry a language, so training sequences are put together from
runs of several texts: that is where the model meets switches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aularisk.llm.hashing import mix, pieces, placed_word_hashes, positions, powers

_U = np.uint64
#: Words are runs of ASCII letters and characters beyond ASCII; what else there is separates them.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
_INSIDE = np.ones(256, np.int64)
_INSIDE[np.frombuffer(_SEPARATORS, np.uint8)] = 0
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
#: How sure the lexicon is of a word, and how often it saw the word.
_SHARES, _SEEN = (0.5, 0.7, 0.9, 0.99), (3, 30, 300)
_LEVELS = (len(_SHARES) + 1) * (len(_SEEN) + 1)
_PIECE = 4 << 20


@dataclass
class Words:
    """The words of a run of texts, and the features of the distinct ones."""

    counts: np.ndarray    # words per text
    starts: np.ndarray    # first byte of each word
    lengths: np.ndarray
    kind: np.ndarray      # which distinct word each word is
    hashes: np.ndarray    # of the distinct words
    slots: np.ndarray     # features of the distinct words, one after the other
    first: np.ndarray     # where each distinct word's features begin


def read_words(data: np.ndarray, ends: np.ndarray, bits: int) -> Words:
    """Words of texts laid end to end, with hashed affixes of up to four bytes and runs of three."""
    h, counts, starts = placed_word_hashes(data, ends, fold=True, separators=_SEPARATORS)
    if not len(h):
        none = np.zeros(0, np.int64)
        return Words(counts, none, none, none, h, none, none)
    lengths = np.add.reduceat(_INSIDE[data], starts)
    hashes, at, kind = np.unique(h, return_index=True, return_inverse=True)
    a, n = starts[at], lengths[at]
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((_FOLDED[data].astype(_U) + _U(1)) * up[: len(data)], out=sums[1:])

    def slot(start: np.ndarray, end: np.ndarray, salt: int) -> np.ndarray:
        return (mix((sums[end] - sums[start]) * down[start] + _U(salt)) >> _U(64 - bits)).astype(np.int64)

    affixes = [slot(a, a + np.minimum(k, n), k) for k in (1, 2, 3, 4)] + \
        [slot(a + n - np.minimum(k, n), a + n, 4 + k) for k in (1, 2, 3, 4)]
    runs = np.maximum(n - 2, 0)
    inner = np.repeat(a, runs) + positions(runs)
    total = runs + len(affixes)
    first = np.cumsum(total) - total
    slots = np.empty(total.sum(), np.int64)
    for k, s in enumerate(affixes):
        slots[first + k] = s
    slots[np.repeat(first + len(affixes), runs) + positions(runs)] = slot(inner, inner + 3, 9)
    return Words(counts, starts, lengths, kind.ravel(), hashes, slots, first)


def forward_backward(scores: np.ndarray, begins: np.ndarray, start: np.ndarray,
                     move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights of every word, each adding up to one.

    ``scores`` holds each word's weight per label and ``begins`` marks the
    first words of texts.  The words are cut into equal stretches which
    advance side by side; each stretch's product of transitions joins them, so
    the result is that of going word by word.
    """
    count, labels = scores.shape
    steps = max(1, int(np.sqrt(count)))
    wide = -(-count // steps)
    e = np.ones((wide * steps, labels))
    e[:count] = scores
    new = np.ones(wide * steps, bool)
    new[:count] = begins
    e = np.ascontiguousarray(e.reshape(wide, steps, labels).transpose(1, 0, 2))
    new = np.ascontiguousarray(new.reshape(wide, steps).T)[:, :, None]
    whole = np.broadcast_to(np.eye(labels), (wide, labels, labels))
    for t in range(steps):
        whole = np.where(new[t][:, None], whole.sum(2, keepdims=True) * start, whole @ move) * e[t][:, None]
        whole = whole / whole.sum((1, 2), keepdims=True)
    into, back = np.full((wide, labels), 1 / labels), np.full((wide, labels), 1 / labels)
    for c in range(1, wide):
        into[c] = into[c - 1] @ whole[c - 1]
        into[c] /= into[c].sum()
        back[-1 - c] = whole[-c] @ back[-c]
        back[-1 - c] /= back[-1 - c].sum()
    ahead, behind = np.empty_like(e), np.empty_like(e)
    for t in range(steps):
        into = np.where(new[t], into.sum(1, keepdims=True) * start, into @ move) * e[t]
        into /= into.sum(1, keepdims=True)
        ahead[t] = into
    for t in range(steps - 1, -1, -1):
        behind[t] = back
        back = back * e[t]
        back = np.where(new[t], (back * start).sum(1, keepdims=True), back @ move.T)
        back /= back.sum(1, keepdims=True)
    return tuple(x.transpose(1, 0, 2).reshape(-1, labels)[:count] for x in (ahead, behind))


@dataclass
class LanguageModel:
    """Weights of a conditional random field over hashed word features."""

    languages: list[str]
    bits: int
    lexicon: np.ndarray   # what the lexicon says of each hashed word
    weights: np.ndarray   # hashed features, then the lexicon's answers
    start: np.ndarray
    move: np.ndarray

    def answers(self, words: Words) -> np.ndarray:
        size = len(self.lexicon).bit_length() - 1
        return (1 << self.bits) + self.lexicon[(words.hashes >> _U(64 - size)).astype(np.int64)].astype(np.int64)

    def scores(self, words: Words) -> np.ndarray:
        """Each distinct word's score per language."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)))
        return np.add.reduceat(self.weights[words.slots], words.first, axis=0) + self.weights[self.answers(words)]

    def chances(self, words: Words) -> np.ndarray:
        """Every word's chance of being in each language, given its whole text."""
        s = self.scores(words)
        s = np.exp(np.maximum(s - s.max(1, keepdims=True, initial=-np.inf), -40))[words.kind]
        begins = np.zeros(len(s), bool)
        begins[(np.cumsum(words.counts) - words.counts)[words.counts > 0]] = True
        if not len(s):
            return s
        ahead, behind = forward_backward(s, begins, np.exp(self.start), np.exp(self.move))
        both = ahead * behind
        return both / both.sum(1, keepdims=True)


def _lexicon(texts: DataFrame, languages: list[str], bits: int) -> np.ndarray:
    """Per hashed word of all texts: its likeliest language, how sure that is, and how often it was seen."""
    place = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages) << bits), np.int32)
        for batch in batches:
            lang = np.array([place[x] for x in batch.column(0).to_pylist()], np.int64)
            for a, b, data, ends in pieces(batch.column(1), _PIECE):
                h, n, _ = placed_word_hashes(data, ends, fold=True, separators=_SEPARATORS)
                key = (h >> _U(64 - bits)).astype(np.int64) + (np.repeat(lang[a:b], n) << bits)
                key, n = np.unique(key, return_counts=True)
                total[key] += n
        for share, part in enumerate(np.array_split(total, 16)):
            found = np.flatnonzero(part)
            yield pa.RecordBatch.from_arrays([pa.array([share]), pa.array([found.astype("<i4").tobytes()]),
                                              pa.array([part[found].astype("<i8").tobytes()])], ["share", "at", "n"])

    size = len(np.array_split(np.zeros(len(languages) << bits, np.int8), 16)[0])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(size, np.int64)
        for at, n in zip(table["at"].to_pylist(), table["n"].to_pylist(), strict=True):
            total[np.frombuffer(at, "<i4")] += np.frombuffer(n, "<i8")
        found = np.flatnonzero(total)
        return pa.table({"share": table["share"][:1], "at": [found.astype("<i4").tobytes()],
                         "n": [total[found].astype("<i8").tobytes()]})

    kind = "share long, at binary, n binary"
    counts = np.zeros(len(languages) << bits)  # of fixed size, whatever the corpus holds
    for r in texts.mapInArrow(count, kind).groupBy("share").applyInArrow(add, kind).toLocalIterator():
        counts[r.share * size + np.frombuffer(r["at"], "<i4")] = np.frombuffer(r["n"], "<i8")
    counts = counts.reshape(len(languages), -1)
    rate = (counts + 0.1) / (counts.sum(1, keepdims=True) + 1)
    share = rate.max(0) / rate.sum(0)
    level = np.searchsorted(_SHARES, share) * (len(_SEEN) + 1) + np.searchsorted(_SEEN, counts.sum(0), "right")
    return (rate.argmax(0) * _LEVELS + level).astype(np.uint16)


def _sequences(words: Words, lang: np.ndarray, length: int, count: int, switch: float,
               rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and languages of sequences put together from runs of texts of any languages."""
    first = np.cumsum(words.counts) - words.counts
    by_language = [np.flatnonzero((lang == x) & (words.counts > 0)) for x in range(lang.max() + 1)]
    by_language = [x for x in by_language if len(x)]
    at, label = np.empty((count, length), np.int64), np.empty((count, length), np.int64)
    for i in range(count):
        done = 0
        while done < length:
            texts = by_language[rng.integers(len(by_language))]
            text = texts[rng.integers(len(texts))]
            n = min(int(rng.geometric(switch)), length - done, int(words.counts[text]))
            a = first[text] + rng.integers(words.counts[text] - n + 1)
            at[i, done: done + n], label[i, done: done + n] = np.arange(a, a + n), lang[text]
            done += n
    return at, label


def fit(words: Words, lang: np.ndarray, languages: list[str], lexicon: np.ndarray, bits: int, length: int = 40,
        sequences: int = 4000, switch: float = 0.05, steps: int = 150, batch: int = 400, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 5) -> LanguageModel:
    """Maximise the likelihood of the training sequences' languages with Adam."""
    labels, rng = len(languages), np.random.default_rng(seed)
    m = LanguageModel(languages, bits, lexicon, np.zeros(((1 << bits) + labels * _LEVELS, labels)),
                      np.zeros(labels), np.zeros((labels, labels)))
    if labels < 2 or not len(words.kind):
        return m
    at, label = _sequences(words, lang, length, sequences, switch, rng)
    # Only features that occur take part, numbered anew.
    answers = m.answers(words)
    used, slots = np.unique(np.concatenate((words.slots, answers)), return_inverse=True)
    slots, answers = slots[: len(words.slots)], slots[len(words.slots):]
    owner = np.repeat(np.arange(len(words.first)), np.diff(np.append(words.first, len(words.slots))))
    size = len(used)
    w = np.zeros((size + 1 + labels) * labels)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    begins = np.tile(np.arange(length) == 0, batch)
    for step in range(1, steps + 1):
        table = w.reshape(-1, labels)
        chosen = rng.integers(0, sequences, batch)
        kind, y = words.kind[at[chosen].ravel()], label[chosen].ravel()
        s = np.add.reduceat(table[slots], words.first, axis=0) + table[answers]
        s = np.exp(s - s.max(1, keepdims=True))[kind]
        move = np.exp(table[size + 1:])
        ahead, behind = forward_backward(s, begins, np.exp(table[size]), move)
        p = ahead * behind
        p /= p.sum(1, keepdims=True)
        inner = np.flatnonzero(~begins)
        pairs = ahead[inner - 1][:, :, None] * move * (s * behind)[inner][:, None]
        pairs = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        np.subtract.at(pairs, (y[inner - 1], y[inner]), 1)
        p[np.arange(len(y)), y] -= 1
        per_word = np.column_stack([np.bincount(kind, p[:, j], len(words.first)) for j in range(labels)])
        g = np.column_stack([np.bincount(slots, per_word[owner, j], size) + np.bincount(answers, per_word[:, j], size)
                             for j in range(labels)])
        g = np.concatenate((g, p[begins].sum(0, keepdims=True), pairs)).ravel() / len(y) + decay * w
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    table = w.reshape(-1, labels)
    m.weights[used] = table[:size]
    m.start, m.move = table[size], table[size + 1:]
    return m


def train_languages(docs: DataFrame, texts_per_language: int = 500, text_bytes: int = 20_000, bits: int = 18,
                    lexicon_bits: int = 20, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Learn from texts whose language is known.

    The lexicon counts the words of all texts.  The weights are fitted to about
    ``texts_per_language`` texts of each language, chosen by hash; of longer ones,
    ``text_bytes`` from somewhere within.  Rows with a null id, text or language
    teach nothing.  Without any language the model answers ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull()) \
        .select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"),
                F.xxhash64(id_col, text_col).alias("draw"))
    number = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(number)
    if not languages:
        return LanguageModel([], bits, np.zeros(2, np.uint16), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    lexicon = _lexicon(known.select("lang", "text"), languages, lexicon_bits)

    def drawn(lang: str) -> Column:
        share = min(1.0, texts_per_language / number[lang])
        return (F.col("lang") == lang) & (F.pmod("draw", F.lit(1 << 30)) < int(share * (1 << 30)))

    chosen = F.lit(False)
    for lang in languages:
        chosen |= drawn(lang)
    at = 1 + F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.octet_length("text") - text_bytes)).cast("int")
    rows = known.where(chosen).select("lang", "draw", F.substring("text", at, F.lit(text_bytes)).alias("text")).collect()
    rows.sort(key=lambda r: (r.draw, r.lang))
    texts = [bytes(r.text) for r in rows]
    words = read_words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64), bits)
    return fit(words, np.array([languages.index(r.lang) for r in rows], np.int64), languages, lexicon, bits)


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every row's whole text, and the stretches of words in one language.

    ``language`` has the largest share of the words, and ``score`` is that share.
    Texts that are null or have no letter are ``und`` with score 0 and no
    stretches.  ``stretches`` lists (``start``, ``end``, ``language``) in characters
    from 0, from the first word's start to the last one's end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    names = pa.array([*model.languages, "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for a, b, data, ends in pieces(batch.column(2), _PIECE):
                words = read_words(data, ends, m.bits)
                if not m.languages:
                    words = read_words(data[:0], ends * 0, m.bits)
                p, n = m.chances(words), words.counts
                own = np.repeat(np.arange(b - a), n)
                letters = batch.column(1)[a:b].to_numpy(zero_copy_only=False).astype(bool) & (n > 0)
                share = np.column_stack([np.bincount(own, p[:, j], b - a) for j in range(p.shape[1])] or [np.zeros(b - a)])
                share = np.where(letters, share.T / np.maximum(n, 1), 0).T
                best = np.where(letters, share.argmax(1), len(m.languages))
                label = p.argmax(1) if len(p) else np.zeros(0, np.int64)
                new = np.ones(len(label), bool)
                new[1:] = (label[1:] != label[:-1]) | (own[1:] != own[:-1])
                first = np.flatnonzero(new & letters[own])
                last = np.append(np.flatnonzero(new)[1:], len(label)) - 1
                last = last[letters[own[new]]]
                # Bytes that go on with a character aren't counted.
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                before = chars[np.concatenate(([0], ends[:-1]))][own[first]]
                parts = pa.StructArray.from_arrays(
                    [pa.array(chars[words.starts[first]] - before),
                     pa.array(chars[words.starts[last] + words.lengths[last]] - before), names.take(pa.array(label[first]))],
                    ["start", "end", "language"])
                offsets = np.searchsorted(own[first], np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], names.take(pa.array(best)), pa.array(np.minimum(share.max(1), 1.0)),
                     pa.ListArray.from_arrays(pa.array(offsets), parts)], ["id", "language", "score", "stretches"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.rlike(r"\p{L}").alias("letters"), text.cast("binary").alias("text")) \
        .mapInArrow(run, f"id {kind}, language string, score double,"
                         " stretches array<struct<start: long, end: long, language: string>>").withColumnRenamed("id", id_col)
