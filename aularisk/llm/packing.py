"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aularisk.llm.tables import words

LENGTHS = (512, 1024, 2048, 4096, 8192)


def best_fit(lengths: Sequence[int], capacities: Sequence[int], overhead: int = 256,
             attention: int = 16384) -> tuple[list[int], list[int]]:
    """The bin of each piece, and the capacity of each bin.

    Pieces go longest first into the open bin with the least room that still
    holds them.  Where none does, a bin opens in the size with the least cost
    for what it can hold of the rest.  A bin costs its capacity, ``overhead``,
    and attention, which grows with the square of the capacity and equals the
    capacity at ``attention``.  So short pieces don't fill the longest
    sequences.  At the end each bin shrinks to the smallest capacity that
    holds its contents.
    """
    sizes, room, used, at = sorted(capacities), [], [], [0] * len(lengths)
    left = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        k = bisect_left(room, (n, -1))
        if k < len(room):
            free, b = room.pop(k)
        else:
            free = min((c for c in sizes if c >= n), key=lambda c: ((c + overhead + c * c / attention) / min(c, left), c))
            b = len(used)
            used.append(0)
        at[i] = b
        used[b] += n
        left -= n
        if free > n:
            insort(room, (free - n, b))
    return at, [next(c for c in sizes if c >= u) for u in used]


def pack_documents(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = LENGTHS,
                   cell_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    ``length`` is a document's length in the unit of ``capacities``.  By default
    both count words, plus an end mark for each document, and not tokens: a full
    sequence of 8192 words has more than 8192 tokens.  To fill a model's context,
    pass the documents' token counts.  Documents longer than the largest capacity are cut into pieces
    of that size and a rest; all others stay whole.  Documents are dealt by
    the hash of their id into cells of about ``cell_rows``, each packed by
    itself, so memory doesn't grow with the corpus and the loss at the cells'
    edges is one part-filled sequence each.

    Null and empty texts have length 1, the end mark.  Repeated rows are
    packed once each.  An empty table gives an empty result.

    Returns ``id_col``, ``piece``, ``start`` and ``length`` of the piece in the
    document, ``sequence`` (unique), ``capacity`` and ``offset`` in it.
    """
    length = F.size(words(F.col(text_col))) + 1 if length is None else length
    longest = max(capacities)
    cells = max(1, -(-docs.count() // cell_rows))
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(1)).cast("int").alias("n"))
    cut = sized.select("id", F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int").alias("cell"), "n", F.explode(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.col("n") / longest).cast("int") - 1, F.lit(0)))).alias("piece"))
    ready = cut.select("id", "cell", "piece", (F.col("piece") * longest).alias("start"),
                       F.least(F.col("n") - F.col("piece") * longest, F.lit(longest)).alias("length"))
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        n = cell["length"].to_numpy().astype(np.int64)
        at, sizes = best_fit(n.tolist(), capacities)
        bins = np.array(at, np.int64)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(n[order]) - n[order]
        first = np.searchsorted(bins[order], bins[order])
        offset = np.empty(len(n), np.int64)
        offset[order] = before - before[first]
        return pa.table({
            "id": cell["id"], "piece": cell["piece"], "start": cell["start"], "length": cell["length"],
            "sequence": (cell["cell"].to_numpy().astype(np.int64) << 32) + bins,
            "capacity": np.array(sizes, np.int32)[bins], "offset": offset.astype(np.int32)})

    return ready.groupBy("cell").applyInArrow(
        pack, f"id {kind}, piece int, start int, length int, sequence long, capacity int, offset int") \
        .withColumnRenamed("id", id_col)
