"""Removing passages that an earlier text already holds."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aularisk.llm.hashing import parts_for, pieces, positions, window_hashes, word_hashes

#: Added to the positions in texts without an id, whose keys come after all ids.
_NO_ID = 1 << 31
#: One row: what goes to a part of the hash range, or a part of the documents.
_PACKED = "part int, hashes binary, ids binary, low binary, high binary"
_FIELDS = ["part", "hashes", "ids", "low", "high"]


def _pack(part: int, hashes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> list:
    """Positions are split in low and high halves: the high ones are mostly 0 and compress away."""
    return [part, hashes.tobytes(), ids.tobytes(), (at & 0xFFFF).astype("<u2").tobytes(),
            (at >> 16).astype("<u2").tobytes()]


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    h, i, lo, hi = (np.frombuffer(b"".join(table[c].to_pylist()), t)
                    for c, t in (("hashes", "<u8"), ("ids", "<i8"), ("low", "<u2"), ("high", "<u2")))
    return h, i, lo.astype(np.int64) | (hi.astype(np.int64) << 16)


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
        _FIELDS)


def deal(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The rows of each part, in their order."""
    if not len(part):
        return
    order = np.argsort(part, kind="stable")
    values, first = np.unique(part[order], return_index=True)
    for p, rows in zip(values.tolist(), np.split(order, first[1:]), strict=True):
        yield int(p), *(c[rows] for c in columns)


def _sorted(at: np.ndarray, ids: np.ndarray, *h: np.ndarray) -> np.ndarray:
    """The order by hash, document and position; documents without an id come last."""
    no_id = at >= _NO_ID
    return np.lexsort((at, ids, no_id, *h) if no_id.any() else (at, ids, *h))


def _later(h: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that are the first of their hash, and those that start after such a first."""
    order = _sorted(at, ids, h)
    a, b, c = h[order], ids[order], at[order]
    new = np.concatenate(([True], a[1:] != a[:-1]))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order[new], order[(b != b[first]) | (c != c[first])]


def repeated_windows(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Where windows of ``width`` words start that also start earlier in the corpus.

    ``docs`` has ``id`` (long), ``no_id`` (whether that is only a stand-in, which
    comes after all ids) and ``text`` (binary).  Each task
    rolls a 64-bit hash over its texts, settles the windows that repeat among
    them and sends on the earliest of each, so a passage that a third of all
    texts share costs one row per task.  Rows come back packed, dealt by the
    hash of the document id into ``parts``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            offset = batch.column(2).to_numpy(zero_copy_only=False) * np.int64(_NO_ID)
            for a, b, data, ends in pieces(batch.column(1)):
                h, n = window_hashes(*word_hashes(data, ends), width)
                if not len(h):
                    continue
                own, at = np.repeat(ids[a:b], n), positions(n) + np.repeat(offset[a:b], n)
                first, later = _later(h, own, at)
                first.sort()  # in the order of the texts, ids and positions compress well
                rows = [_pack(p, *x) for p, *x in deal(top_bits(h[first], parts), h[first], own[first], at[first])]
                # Already settled; these pass through the exchange without a hash.
                if len(later):
                    order = later[np.lexsort((at[later], own[later]))]
                    where = np.random.default_rng(int(h[0])).integers(parts)
                    rows.append(_pack(int(where), h[:0], own[order], at[order]))
                yield _batch(rows)

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        settled = pa.compute.equal(pa.compute.binary_length(table["hashes"]), 0)
        _, ids, at = _unpack(table.filter(settled))
        h, i, p = _unpack(table.filter(pa.compute.invert(settled)))
        later = _later(h, i, p)[1] if len(h) else np.empty(0, np.int64)
        ids, at = np.concatenate((ids, i[later])), np.concatenate((at, p[later]))
        order = np.lexsort((at, ids))
        ids, at = ids[order], at[order]
        rows = [_pack(q, np.empty(0, "<u8"), *x) for q, *x in deal(document_part(ids, parts), ids, at)]
        return pa.Table.from_batches([_batch(rows)]) if rows else table.slice(0, 0)

    return docs.select("id", "text", "no_id").mapInArrow(scan, _PACKED).groupBy("part").applyInArrow(settle, _PACKED)


def top_bits(h: np.ndarray, parts: int) -> np.ndarray:
    """The part of the hash range that each hash lies in; ``parts`` is a power of two."""
    return (h >> np.uint64(65 - parts.bit_length())).astype(np.int64)


def document_part(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part of each document id; the same rule as the column ``part`` of the documents."""
    return ((ids ^ (ids >> 17)) & (parts - 1)).astype(np.int64)


def without_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text as it is, less the words of the spans.

    Of the line breaks before and after a span, the longer run stays.
    """
    if not spans:
        return text
    words = [m.span() for m in re.finditer(rb"[^ \t\n\x0b\x0c\r]+", text)]
    out, done = [], 0
    for span in spans:
        a, b = span["start"], span["end"]
        before = text[words[a - 1][1] if a else 0: words[a][0]]
        after = text[words[b - 1][1]: words[b][0] if b < len(words) else len(text)]
        gap = max(after, before, key=lambda x: x.count(b"\n")) if a else b""
        if b"\n" in after:  # what follows keeps its own indentation
            gap = gap[: gap.rfind(b"\n") + 1] + after[after.rfind(b"\n") + 1:]
        out += [text[done: words[a][0] - len(before)], gap]
        done = words[b - 1][1] + len(after)
    return b"".join(out) + text[done:]


def remove_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text",
                             carry: Sequence[str] = (), keep_blanks: bool = False) -> DataFrame:
    """Every document without the words that a repeated window covers.

    A window is ``width`` consecutive words.  It repeats when the same words
    also start earlier: in a document with a smaller id, or earlier in the
    same one.  Windows are judged on the texts as given; overlapping ones merge
    into the longest intervals to remove.

    ``id_col`` must be an integer.  Texts with a null id come after all others,
    in the order of their hashes.  Null, empty and short texts lose nothing.
    Repeated rows with the same id, or with no id and the same text, are one
    document, so they lose nothing to each other.  An empty table gives an
    empty result.

    Returns ``id_col``, ``n_words``, ``n_removed``, ``removed`` (intervals of
    word positions, the end not included), ``kept`` (the words left, joined
    by single spaces; with ``keep_blanks``, by the text's own blanks and line
    breaks) and ``carried``, a struct of the ``carry`` columns.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).isNull().alias("no_id"), F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text))
                        .alias("id"), text.cast("binary").alias("text"),
                        F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    parts = parts_for(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0)
    found = repeated_windows(sized, width, parts)
    part = F.col("id").bitwiseXOR(F.shiftright("id", 17)).bitwiseAND(F.lit(parts - 1)).cast("int")

    def cut(texts: pa.Table, windows: pa.Table) -> pa.Table:
        _, ids, at = _unpack(windows)
        order = np.lexsort((at, ids))
        ids, at = ids[order], at[order]
        out: dict[str, list] = {c: [] for c in ("n_words", "n_removed", "removed", "kept")}
        own, no_id = texts["id"].to_numpy(), texts["no_id"].to_pylist()
        ranges = zip(np.searchsorted(ids, own), np.searchsorted(ids, own, "right"), strict=True)
        for text, none, (a, b) in zip(texts["text"], no_id, ranges, strict=True):
            words = text.as_py().split()
            spans, left, done = [], [], 0
            p = at[a:b]
            p = p[(p >= _NO_ID) == none] % _NO_ID
            if len(p):
                new = np.concatenate(([True], p[1:] > p[:-1] + width))
                last = np.concatenate((np.flatnonzero(new)[1:] - 1, [len(p) - 1]))
                for s, e in zip(p[new].tolist(), (p[last] + width).tolist(), strict=True):
                    spans.append({"start": s, "end": e})
                    left += words[done:s]
                    done = e
            left = left + words[done:] if spans else words
            kept = without_spans(text.as_py(), spans) if keep_blanks else b" ".join(left)
            for c, x in zip(out, (len(words), len(words) - len(left), spans, kept.decode()), strict=True):
                out[c].append(x)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"id": texts["id"], "no_id": texts["no_id"], "n_words": pa.array(out["n_words"], pa.int64()),
                         "n_removed": pa.array(out["n_removed"], pa.int64()),
                         "removed": pa.array(out["removed"], span), "kept": pa.array(out["kept"], pa.string()),
                         "carried": texts["carried"]})

    done = sized.withColumn("part", part).groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        cut, StructType([sized.schema["id"], sized.schema["no_id"]]).add("n_words", "long").add("n_removed", "long")
        .add("removed", ArrayType(StructType().add("start", "long").add("end", "long"))).add("kept", "string").add(sized.schema["carried"]))
    return done.select(F.when(~F.col("no_id"), F.col("id")).cast(docs.schema[id_col].dataType).alias(id_col),
                       "n_words", "n_removed", "removed", "kept", "carried")
