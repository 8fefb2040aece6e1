"""Groups of documents that share most of their five-word shingles.

The join is exact and works on a matrix of tokens (here shingles) by groups
of similar documents:

1. Shingles that only one document holds can't link it.  All shingles are
   dealt by hash, and every document learns which of its own are shared and
   by how many.  Most documents have too few shared ones and leave here.
2. Documents are partitioned into groups by linking each to a leader.
3. A group stores the union of its members' shared shingles.  A document
   meets the groups with which it has a rare shingle in common; only where
   the union holds enough of its shingles is the group opened and the members
   compared exactly.

Documents with equal sets count once, and groups that are already linked
aren't compared, so a large group of copies costs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aularisk.llm.hashing import mix, parts_for, pieces, positions, window_hashes, word_hashes
from aularisk.llm.substring_dedup import deal, document_part, top_bits
from aularisk.session import stored

_U = np.uint64
_PACKED = "part int, hashes binary, ids binary, counts binary"
_TYPES = {"hashes": "<u8", "ids": "<i8", "counts": "<u4"}
#: Stands for the count of a shingle that about a fiftieth of all documents hold.
_HOT = 0xFFFFFFFF


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    packed = [(p, *(x.astype(t).tobytes() for x, t in zip(xs, _TYPES.values(), strict=True))) for p, *xs in rows]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in packed], t) for i, t in enumerate(kinds)], ["part", *_TYPES])


def _columns(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in _TYPES.items()]


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first and last row, then text numbers and distinct shingles, sorted."""
    for a, b, data, ends in pieces(column):
        h, n = window_hashes(*word_hashes(data, ends, fold=True), width, short=True)
        own = np.repeat(np.arange(b - a, dtype=np.uint16 if b - a < 65536 else np.int64), n)
        order = np.argsort(h)
        order = order[np.argsort(own[order], kind="stable")]
        own, h = own[order].astype(np.int64), h[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (own[1:] != own[:-1])
        yield a, b, own[new], h[new]


def _classes(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Documents with their set's size and 128-bit hash; and the shingles that are very common.

    A shingle that a fiftieth of all documents hold is as common in some
    task's texts, where it is noticed.  At most 200 times the mean set's size
    of them can exist, however large the corpus is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for a, b, own, h in shingle_sets(batch.column(1), width):
                n = np.bincount(own, minlength=b - a)
                sums = []
                for salt in (1, 2):
                    c = np.concatenate((np.zeros(1, _U), np.cumsum(mix(h + _U(salt)), dtype=_U)))
                    e = np.cumsum(n)
                    sums.append((c[e] - c[e - n]).view(np.int64))
                yield pa.RecordBatch.from_arrays([ids[a:b], *map(pa.array, (n, *sums))], ["id", "n", "key1", "key2"])
                shared, count = np.unique(h, return_counts=True)
                often = count >= max(8, (b - a) // 100)
                if often.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(int(often.sum()), pa.int64()), *map(pa.array, (
                            -count[often], shared[often].view(np.int64), np.zeros(int(often.sum()), np.int64)))],
                        ["id", "n", "key1", "key2"])

    found = stored(docs.mapInArrow(run, "id long, n long, key1 long, key2 long"), "shingle-sets")
    sets = found.where("n >= 0")
    least = max(16, sets.count() // 200)
    hot = found.where("n < 0").groupBy("key1").agg(F.sum(-F.col("n")).alias("n")).where(F.col("n") >= least)
    return sets, np.sort(np.array([r.key1 for r in hot.select("key1").collect()], np.int64).view(_U))


def _in_sorted(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(x), bool)
    return known[np.minimum(np.searchsorted(known, x), len(known) - 1)] == x


def _begins(x: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.concatenate((np.ones(min(1, len(x)), bool), x[1:] != x[:-1]))


def _run_lengths(x: np.ndarray) -> np.ndarray:
    """For every value, the length of the run of equal values it is in."""
    n = np.diff(np.append(np.flatnonzero(_begins(x)), len(x)))
    return np.repeat(n, n)


def shared_shingles(docs: DataFrame, hot: np.ndarray, width: int, pct: int, parts: int) -> DataFrame:
    """The documents that may have a partner, with the shingles they share with others.

    Two sets with a similarity of ``pct`` have a shingle in common among the
    rarest ``n - ceil(pct * n / 100) + 1`` of each.  ``prefix`` says how many
    of those the document shares with anyone; ``tokens`` holds all shared
    ones, rarest first.
    """
    hot_list = docs.sparkSession.sparkContext.broadcast(hot)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = hot_list.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b, own, h in shingle_sets(batch.column(1), width):
                n = np.bincount(own, minlength=b - a)
                is_hot = _in_sorted(h, common)
                who, cold = ids[a:b][own], ~is_hot
                none = np.empty(0, np.int64)
                rows = [(p, *x, none) for p, *x in deal(top_bits(h[cold], parts), h[cold], who[cold])]
                # Sizes, as shingle 0, and common shingles need no counting and pass through.
                rows.append((int(mix(np.array([a + len(h)], _U))[0] % _U(parts)),
                             np.concatenate((np.zeros(b - a, _U), h[is_hot])),
                             np.concatenate((ids[a:b], who[is_hot])),
                             np.concatenate((n, np.full(int(is_hot.sum()), _HOT)))))
                yield _rows(rows)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        open_ = pa.compute.equal(pa.compute.binary_length(table["counts"]), 0)
        h, ids, _ = _columns(table.filter(open_))
        passed = _columns(table.filter(pa.compute.invert(open_)))
        order = np.argsort(h, kind="stable")
        h, ids = h[order], ids[order]
        several = _run_lengths(h) > 1
        h, ids = h[several], ids[several]
        # A document that has several rows holds its shingles once.
        order = np.lexsort((ids, h))
        h, ids = h[order], ids[order]
        new = _begins(h) | _begins(ids)
        h, ids = h[new], ids[new]
        size = _run_lengths(h)
        out = [np.concatenate(x) for x in zip((h[size > 1], ids[size > 1], size[size > 1]), passed, strict=True)]
        rows = list(deal(document_part(out[1], parts), *out))
        return pa.Table.from_batches([_rows(rows)]) if rows else table.slice(0, 0)

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        h, ids, count = _columns(table)
        order = np.lexsort((h, count, h != 0, ids))
        h, ids, count = h[order], ids[order], count[order].astype(np.int64)
        new = _begins(h) | _begins(ids)  # common shingles come once for each row of a document
        h, ids, count = h[new], ids[new], count[new]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(h)), bool), ids[1:] != ids[:-1])))
        out: dict[str, list] = {"id": [], "n": [], "prefix": [], "tokens": []}
        for a, b in zip(first, np.append(first[1:], len(h)), strict=True):
            tokens = h[a:b][h[a:b] != 0]
            n = int(count[a])
            prefix = n - -(-pct * n // 100) + 1 - (n - len(tokens))
            if n and prefix > 0:
                for c, x in zip(out, (int(ids[a]), n, min(prefix, len(tokens)), tokens.tobytes()), strict=True):
                    out[c].append(x)
        return pa.table(out, pa.schema([("id", pa.int64()), ("n", pa.int64()), ("prefix", pa.int32()),
                                        ("tokens", pa.binary())]))

    counted = docs.mapInArrow(scan, _PACKED).groupBy("part").applyInArrow(count, _PACKED)
    return counted.groupBy("part").applyInArrow(choose, "id long, n long, prefix int, tokens binary")


def linked(x: np.ndarray, nx: int, y: np.ndarray, ny: int, pct: int) -> bool:
    """Whether two sets are similar enough, from their sizes and shared shingles."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= pct * (nx + ny - both)


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root``: the smallest node reachable over ``links`` (a, b), for linked nodes.

    Every node hooks on to its smallest neighbour, chains of hooks are
    shortened by doubling, and links between different roots go another round.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    roots = None
    while not links.isEmpty():
        hooks = links.groupBy("a").agg(F.min("b").alias("b"))
        hooks = stored(hooks.select(F.col("a").alias("node"), F.col("b").alias("root")), "hooks")
        while True:
            up = hooks.select(F.col("node").alias("root"), F.col("root").alias("up"))
            longer = stored(hooks.join(up, "root", "left").select(
                "node", F.coalesce("up", "root").alias("root"), F.col("up").isNotNull().alias("moved")), "hooks")
            hooks = longer.select("node", "root")
            if longer.where("moved").isEmpty():
                break
        ends = [hooks.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"]
        across = links.join(ends[0], "a", "left").join(ends[1], "b", "left").select(
            F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")).where("a != b")
        links = stored(across.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        if roots is None:
            roots = hooks
        else:
            up = hooks.select(F.col("node").alias("root"), F.col("root").alias("up"))
            moved = roots.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
            roots = stored(moved.unionByName(hooks.join(roots.select("node"), "node", "left_anti")), "roots")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _regroup(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``group`` of all sets after following ``links`` between groups."""
    roots = connect(links).select(F.col("node").alias("group"), "root")
    return stored(sets.select("id", "group").join(roots, "group", "left")
                  .select("id", F.coalesce("root", "group").alias("group")), "groups")


def _to_leaders(sets: DataFrame, tokens: DataFrame, groups: DataFrame, pct: int) -> DataFrame:
    """Links between groups found by comparing every set with one leader.

    A rare shingle's leader is its set in the smallest group.  A set tries the
    leader with which it shares most rare shingles.
    """
    at = tokens.join(groups, "id")
    lead = at.groupBy("h").agg(F.min(F.struct("group", "id")).alias("lead"), F.max("group").alias("most")) \
        .where(F.col("lead.group") < F.col("most")).select("h", "lead")
    best = at.join(lead, "h").where(F.col("group") != F.col("lead.group")).groupBy("id", "group", "lead") \
        .agg(F.count(F.lit(1)).alias("same")).groupBy("id", "group").agg(F.max_by("lead", F.struct("same", "lead"))
                                                                     .alias("lead"))
    pairs = best.select("id", "group", F.col("lead.id").alias("other"), F.col("lead.group").alias("other_group")) \
        .join(sets.select("id", "n", "tokens"), "id") \
        .join(sets.select(F.col("id").alias("other"), F.col("n").alias("n2"), F.col("tokens").alias("tokens2")), "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, t, n2, t2 = (batch.column(i).to_pylist() for i in range(2, 6))
            ok = [linked(np.frombuffer(x, "<u8"), a, np.frombuffer(y, "<u8"), b, pct)
                  for x, a, y, b in zip(t, n, t2, n2, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return pairs.select(F.col("group").alias("a"), F.col("other_group").alias("b"), "n", "tokens", "n2", "tokens2") \
        .mapInArrow(compare, "a long, b long")


def _open_groups(sets: DataFrame, tokens: DataFrame, groups: DataFrame, pct: int, block: int = 64,
                 queries: int = 4096) -> DataFrame:
    """All remaining links between groups, found through the unions of blocks of a group's sets."""
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = stored(groups.join(sizes, "group").select(
        "id", "group", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")), "blocks")
    at = tokens.join(placed, "id")
    mixed = at.groupBy("h").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("h")
    at = stored(at.join(mixed, "h").select("h", "id", "group", "block", "n", "rest"), "open-shingles")
    # Sets of the later group are held against blocks of the earlier one.  From the
    # first shingle that two sets share, neither has more than its rest to share,
    # which must be enough for their sizes.
    target = at.groupBy("h", F.col("group").alias("to"), F.col("block").alias("to_block")) \
        .agg(F.max("rest").alias("to_rest"), F.min("n").alias("to_n"))
    enough = (100 + pct) * F.least("rest", "to_rest") >= pct * (F.col("n") + F.col("to_n"))
    pairs = stored(at.join(target, (at["h"] == target["h"]) & (F.col("group") > F.col("to")) & enough)
                   .select("id", "group", "to", "to_block").distinct(), "queries")
    salts = pairs.groupBy("to", "to_block").agg(F.ceil(F.count(F.lit(1)) / queries).cast("int").alias("salts"))
    asked = pairs.join(salts, ["to", "to_block"]).withColumn("salt", F.pmod(F.xxhash64("id"), "salts").cast("int")) \
        .join(sets.select("id", "n", "tokens"), "id")
    members = salts.join(placed.select("id", F.col("group").alias("to"), F.col("block").alias("to_block")),
                         ["to", "to_block"]).join(sets.select("id", "n", "tokens"), "id") \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    key = ["to", "to_block", "salt"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        own = [np.frombuffer(t, "<u8") for t in right["tokens"].to_pylist()]
        n = right["n"].to_numpy()
        joined = np.concatenate(own) if own else np.empty(0, _U)
        member = np.repeat(np.arange(len(own)), [len(t) for t in own])
        union, links = np.unique(joined), set()
        for group, size, t in zip(left["group"].to_pylist(), left["n"].to_pylist(), left["tokens"].to_pylist(), strict=True):
            q = np.sort(np.frombuffer(t, "<u8"))
            if group in links or 100 * int(_in_sorted(q, union).sum()) < pct * size:
                continue
            both = np.bincount(member[_in_sorted(joined, q)], minlength=len(own))
            if (100 * both >= pct * (size + n - both)).any():
                links.add(group)
        to = right["to"][0].as_py() if len(right) else 0
        return pa.table({"a": pa.array(list(links), pa.int64()), "b": pa.array([to] * len(links), pa.int64())})

    # toDF gives both sides columns of their own, though they stem from the same tables.
    asked = asked.select(*key, "group", "n", "tokens").toDF(*key, "group", "n", "tokens")
    members = members.select(*key, "n", "tokens").toDF(*key, "n", "tokens")
    return asked.groupBy(*key).cogroup(members.groupBy(*key)).applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, pct: int = 75, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document with the group it reaches over links of similar texts.

    A document's set holds its distinct runs of ``width`` words, A-Z in lower
    case; a text with fewer words is one run.  Two documents link when their
    sets' intersection is at least ``pct`` percent of the union.

    ``id_col`` must be an integer.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows with a null id come back ungrouped
    (null).  Rows repeated with the same id and text are one document.  An empty
    table gives an empty result.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    that the document reaches, itself included.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    read = docs.select(F.col(id_col).cast("long").alias("id"), text)
    known = read.where(F.col("id").isNotNull())
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    keys, hot = _classes(read, width)
    first = keys.where("n > 0 and id is not null").groupBy("key1", "key2").agg(F.min("id").alias("first"))
    shared = shared_shingles(known, hot, width, pct, parts_for(size))
    sets = stored(stored(shared, "shared-shingles").join(first.select(F.col("first").alias("id")), "id"), "sets")

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(1).to_numpy()
            cut = [t.as_buffer()[: 8 * k] for t, k in zip(batch.column(2), n.tolist(), strict=True)]
            h = np.frombuffer(b"".join(cut), "<i8")
            shared = pa.compute.binary_length(batch.column(2)).to_numpy() // 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), n)), pa.array(h), pa.array(np.repeat(batch.column(3).to_numpy(), n)),
                 pa.array(np.repeat(shared, n) - positions(n))], ["id", "h", "n", "rest"])

    # ``rest`` counts the set's shared shingles from this one on, in an order that all sets have in common.
    tokens = sets.select("id", "prefix", "tokens", "n").mapInArrow(rare, "id long, h long, n long, rest long")
    several = tokens.groupBy("h").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("h")
    tokens = stored(tokens.join(several, "h"), "rare-shingles")
    groups = tokens.select("id").distinct().withColumn("group", F.col("id"))
    for _ in range(2):
        groups = _regroup(groups, _to_leaders(sets, tokens, groups, pct))
    groups = _regroup(groups, _open_groups(sets, tokens, groups, pct))
    return keys.join(first, ["key1", "key2"], "left").join(groups.withColumnRenamed("id", "first"), "first", "left") \
        .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("n").alias("n_shingles"),
                F.when(F.col("n") == 0, F.col("id")).when(F.col("id").isNotNull(), F.coalesce("group", "first"))
                .cast(docs.schema[id_col].dataType).alias("component_id"))
