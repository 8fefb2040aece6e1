"""Toxicity scores learned from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aularisk.llm.hashing import pieces, word_hashes

#: Every ASCII character but letters and digits separates words here.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def word_slots(column: pa.Array, bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first and last row, then text numbers and slots of their distinct words."""
    for a, b, data, ends in pieces(column):
        h, n = word_hashes(data, ends, fold=True, separators=_SEPARATORS)
        own = np.repeat(np.arange(b - a, dtype=np.int64), n)
        both = np.unique((own << bits) | (h >> np.uint64(64 - bits)).astype(np.int64))
        yield a, b, both >> bits, both & ((1 << bits) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over hashed words."""

    weights: np.ndarray
    bias: float
    bits: int

    def score(self, own: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
        z = self.bias + np.bincount(own, self.weights[slots], minlength=n)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_pu(own: np.ndarray, slots: np.ndarray, toxic: np.ndarray, prior: float, bits: int = 18,
           min_toxic: int = 5, epochs: int = 60, least_steps: int = 600, batch: int = 2000, rate: float = 0.05,
           decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk with Adam.

    ``own`` and ``slots`` are the distinct words of the texts, ``toxic`` marks
    the confirmed texts; the others are unlabelled and hold a share ``prior``
    of toxic ones.  With the logistic loss ``l`` the risk is
    ``prior * l(toxic, 1) + max(0, l(unlabelled, 0) - prior * l(toxic, 0))``.
    Where the second term turns negative the step goes the other way, which
    keeps the model from learning the unlabelled texts by heart.  Words that
    fewer than ``min_toxic`` toxic texts hold get no weight.  Few texts are gone
    through more often, for at least ``least_steps`` steps.
    """
    n, size = len(toxic), 1 << bits
    count = np.bincount(slots[toxic[own]], minlength=size)
    use = count[slots] >= min_toxic
    own, slots = own[use], slots[use]
    names, cols = np.unique(slots, return_inverse=True)
    first = np.searchsorted(own, np.arange(n + 1))
    w = np.zeros(len(names) + 1)
    w[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    m, v, step, rng = np.zeros_like(w), np.zeros_like(w), 0, np.random.default_rng(seed)
    positive, unlabelled = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    if not len(positive) or not len(unlabelled):
        return ToxicityModel(np.zeros(size), float(w[-1]), bits)
    for _ in range(max(epochs, least_steps // -(-len(unlabelled) // batch))):
        rng.shuffle(unlabelled)
        for a in range(0, len(unlabelled), batch):
            u = unlabelled[a: a + batch]
            p = rng.choice(positive, min(len(positive), batch // 2), replace=False)
            rows = np.concatenate((p, u))
            sizes = first[rows + 1] - first[rows]
            at = np.arange(sizes.sum()) + np.repeat(first[rows] - (np.cumsum(sizes) - sizes), sizes)
            row = np.repeat(np.arange(len(rows)), sizes)
            z = np.bincount(row, w[cols[at]], minlength=len(rows)) + w[-1]
            s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            loss0 = np.logaddexp(0, z)  # of calling a text harmless
            k = len(p)
            negative = loss0[k:].mean() - prior * loss0[:k].mean()
            g = np.concatenate((-prior * s[:k] / k, s[k:] / len(u)))  # of the second term
            g = np.concatenate((prior * (s[:k] - 1) / k + g[:k], g[k:])) if negative >= 0 else -g
            grad = np.append(np.bincount(cols[at], g[row], minlength=len(names)), g.sum())
            grad[:-1] += decay * w[:-1]
            step += 1
            m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(size)
    weights[names] = w[:-1]
    return ToxicityModel(weights, float(w[-1]), bits)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, prior: float | None = None,
                   hidden: float = 0.25, bits: int = 18, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled texts, chosen by the hash of their id.

    Texts labelled toxic are the confirmed examples, but a share ``hidden`` of
    them joins the other texts as unlabelled; ``prior`` is the share of toxic
    texts among the unlabelled, by default as it is in the chosen texts.
    Labels that are null and ids without a text aren't used.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(id_col).agg(F.max(label_col).alias("label")) \
        .orderBy(F.xxhash64(id_col), id_col).limit(max_texts)
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        F.col("label").cast("int").alias("label"), (F.pmod(F.xxhash64(F.lit("hidden"), F.col(id_col)), F.lit(1000))
                                                    < int(1000 * hidden)).alias("hide"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"), F.col(id_col).alias("id"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, own, slots in word_slots(batch.column(2), bits):
                cut = np.searchsorted(own, np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], batch.column(3)[a:b],
                     pa.array([slots[i:j].astype("<i4").tobytes() for i, j in zip(cut, cut[1:], strict=False)],
                              pa.binary())], ["label", "hide", "id", "slots"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = texts.mapInArrow(words, f"label int, hide boolean, id {kind}, slots binary").collect()
    rows.sort(key=lambda r: (r.id, r.slots))
    label = np.array([r.label == 1 for r in rows], bool)
    toxic = label & ~np.array([r.hide for r in rows], bool)
    slots = [np.frombuffer(r.slots, "<i4") for r in rows]
    own = np.repeat(np.arange(len(rows)), [len(s) for s in slots])
    if prior is None:
        prior = float(label[~toxic].mean()) if (~toxic).any() else 0.0
    return fit_pu(own, np.concatenate(slots) if slots else np.empty(0, np.int64), toxic, min(max(prior, 1e-3), 0.5), bits)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every row: the chance that its whole text is toxic.

    Null and empty texts get the score of a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for a, b, own, slots in word_slots(batch.column(1), m.bits):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(m.score(own, slots, b - a))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")) \
        .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
