"""Token-id files compressed by grammars, readable from any position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aularisk.llm.bpe import encoder, shared_file

_HASH_BITS = 20


def repair(ids: np.ndarray, first_rule: int, min_count: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs of ids by new ids until no pair is frequent.

    Returns the shortened sequence and the rules: row ``k`` holds the two ids
    that ``first_rule + k`` stands for.  A round replaces every pair seen at
    least ``min_count`` times; in a run of overlapping pairs every other one
    from the left.  That leaves no such pair behind, so the next round looks
    only at pairs that hold one of the new ids.
    """
    seq, rules, newest = ids.astype("<u4"), [], first_rule
    at = np.arange(len(seq) - 1)
    while len(at) >= min_count:
        pairs = (seq[at].astype(np.uint64) << np.uint64(32)) | seq[at + 1]
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _HASH_BITS)).astype(np.int32)
        # Only pairs in well-filled slots can be frequent; those are counted exactly.
        full = (np.bincount(slot, minlength=1 << _HASH_BITS) >= min_count)[slot]
        keys, which, counts = np.unique(pairs[full], return_inverse=True, return_counts=True)
        often = counts >= min_count
        at, which = at[full][often[which]], which[often[which]]
        if not len(at):
            break
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        take = (np.arange(len(at)) - run) % 2 == 0
        at, which = at[take], which[take]
        seq[at] = (np.cumsum(often) - 1 + newest)[which]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
        chosen = keys[often]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1))
        newest += len(chosen)
        at -= np.arange(len(at))
        at = np.stack([at - 1, at], 1).ravel()
        at = at[(np.diff(at, prepend=-1) > 0) & (at >= 0) & (at < len(seq) - 1)]
    return seq, (np.concatenate(rules) if rules else np.empty((0, 2))).astype("<u4")


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    out = np.ones(len(rules), np.int64)
    done = 0
    while done < len(rules):  # rules refer to earlier ones only, a round at a time
        newest = rules[done:].max(1).astype(np.int64) - first_rule
        late = np.flatnonzero(newest >= done)
        end = done + int(late[0]) if len(late) else len(rules)
        part = rules[done:end].astype(np.int64) - first_rule
        out[done:end] = np.where(part >= 0, out[np.maximum(part, 0)], 1).sum(1)
        done = end
    return out


def expand(seq: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a sequence of ids and rules stands for."""
    while len(rules) and len(at := np.flatnonzero(seq >= first_rule)):
        sizes = np.ones(len(seq), np.int64)
        sizes[at] = 2
        to = (np.cumsum(sizes) - sizes)[at]
        pair = rules[seq[at] - first_rule]
        seq = np.repeat(seq, sizes)
        seq[to], seq[to + 1] = pair[:, 0], pair[:, 1]
    return seq


def read_range(seq: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int,
               start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, without expanding what stands before."""
    sizes = np.where(seq >= first_rule, lengths[np.maximum(seq.astype(np.int64) - first_rule, 0)], 1) \
        if len(lengths) else np.ones(len(seq), np.int64)
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, [start, start + count - 1], "right") if count else (0, -1)
    before = int(ends[a] - sizes[a]) if count else 0
    return expand(seq[a: b + 1], rules, first_rule)[start - before: start - before + count]


def _planes(x: np.ndarray) -> bytes:
    """32-bit integers with their first bytes first, then their second and so on; this compresses well."""
    return x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(b: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(4, -1).T).view("<u4").ravel()


BLOCKS = ("part int, first_id long, n_ids long, first_rule long, docs array<{kind}>, doc_lengths binary, "
          "rules binary, rule_lengths binary, sequence binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, block_ids: int = 1 << 20,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all texts below ``path``, in ascending id order.

    Documents are dealt into ranges of ids, and each range is written as
    blocks of about ``block_ids`` ids.  A block has a grammar of its own: the
    sequence with frequent pairs replaced, the rules, and how many ids each
    rule stands for.  ``end_id`` follows every document.  Null and empty texts
    consist of it alone; rows with null ids come first; rows with the same id
    follow one another in the order of their texts.
    """
    name = shared_file(docs, tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part, first_id = encoder(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        first_rule = coder.tokenizer.get_vocab_size(with_added_tokens=True)
        names, coded, lengths, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(coded)
            seq, rules = repair(ids, first_rule)
            row = [part, first_id, len(ids), first_rule, names, _planes(np.concatenate(lengths)),
                   _planes(rules.ravel()), _planes(expansion_lengths(rules, first_rule)), _planes(seq)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], heads)

        types, heads = None, ["part", "first_id", "n_ids", "first_rule", "docs", "doc_lengths", "rules", "rule_lengths",
                              "sequence"]
        for batch in batches:
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(batch.schema.types[0]), *[pa.binary()] * 4]
            for a, b, ids, sizes in coder.encode_column(batch.column(1)):
                names += batch.column(0).slice(a, b - a).to_pylist()
                coded.append(np.insert(ids, np.cumsum(sizes), end_id))
                lengths.append(sizes + 1)
                size += len(coded[-1])
                if size >= block_ids:
                    yield flush()
                    names, coded, lengths, size, first_id = [], [], [], 0, first_id + size
        if coded:
            yield flush()

    docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text") \
        .mapInArrow(run, BLOCKS.format(kind=kind)).write.option("compression", "zstd").parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of the files, with the ids before each one as ``start``."""
    blocks = spark.read.parquet(path)
    # One row per task that wrote, so this stays small at any size of the corpus.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("first_id"))


def _sequence(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """The compressed sequence of a block, and its rules."""
    return _from_planes(row["sequence"].as_py()), _from_planes(row["rules"].as_py()).reshape(-1, 2)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``id``, ``start`` (ids before it), ``n_tokens`` and ``ids``."""
    blocks = _placed_blocks(spark, path)
    kind = blocks.schema["docs"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(i)[row] for i, c in enumerate(batch.schema.names)}
                ids = expand(*_sequence(one), one["first_rule"].as_py()).astype("<i4")
                ends = np.cumsum(_from_planes(one["doc_lengths"].as_py()), dtype=np.int64)
                begins = np.concatenate(([0], ends[:-1]))
                for a in range(0, len(ends), 500):
                    b = min(a + 500, len(ends))
                    cut = np.concatenate((begins[a:b], ends[b - 1: b])) - begins[a]
                    yield pa.RecordBatch.from_arrays([
                        one["docs"].values.slice(a, b - a), pa.array(begins[a:b] + one["start"].as_py()),
                        pa.array(ends[a:b] - begins[a:b]),
                        pa.ListArray.from_arrays(cut.astype(np.int32), pa.array(ids[begins[a]: ends[b - 1]]))],
                        ["id", "start", "n_tokens", "ids"])

    return blocks.select("docs", "start", "first_rule", "doc_lengths", "rules", "sequence") \
        .mapInArrow(run, f"id {kind}, start long, n_tokens long, ids array<int>")


def read_token_ranges(ranges: DataFrame, path: str, cell: int = 1 << 20) -> DataFrame:
    """The ids at given places of the files: ``start``, ``count`` and ``ids``.

    ``ranges`` has ``start`` (from 0) and ``count``; each distinct range gives
    one row.  Ids beyond the end are left out, so such a range gives fewer or
    none, as do a null or negative start and a null count.  Ranges meet blocks
    in cells of ``cell`` ids, and only the rules a range needs are expanded.
    """
    def cells(first: str, n: str) -> Column:
        return F.explode(F.sequence(F.expr(f"{first} div {cell}"), F.expr(f"({first} + {n} - 1) div {cell}")))

    ranges = ranges.select(F.col("start").cast("long"), F.col("count").cast("long")).distinct()
    blocks = _placed_blocks(ranges.sparkSession, path).withColumnRenamed("start", "block_start")
    wanted = ranges.where("start >= 0 and count > 0").withColumn("cell", cells("start", "count"))
    places = blocks.select("part", "first_id", "block_start", "n_ids").withColumn("cell", cells("block_start", "n_ids"))
    met = places.join(wanted, "cell").where("start < block_start + n_ids and block_start < start + count") \
        .groupBy("part", "first_id").agg(F.collect_set(F.struct("start", "count")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(i)[row] for i, c in enumerate(batch.schema.names)}
                seq, rules = _sequence(one)
                lengths, begin = _from_planes(one["rule_lengths"].as_py()), one["block_start"].as_py()
                for r in one["ranges"].as_py():
                    a = max(r["start"], begin)
                    n = min(r["start"] + r["count"], begin + one["n_ids"].as_py()) - a
                    ids = read_range(seq, rules, lengths, one["first_rule"].as_py(), a - begin, n)
                    yield pa.RecordBatch.from_pylist(
                        [{"start": r["start"], "count": r["count"], "at": a, "ids": ids.tolist()}],
                        pa.schema({"start": pa.int64(), "count": pa.int64(), "at": pa.int64(), "ids": pa.list_(pa.int32())}))

    found = blocks.drop("docs", "doc_lengths").join(met, ["part", "first_id"]) \
        .mapInArrow(run, "start long, count long, at long, ids array<int>").groupBy("start", "count") \
        .agg(F.flatten(F.array_sort(F.collect_list(F.struct("at", "ids")))["ids"]).alias("ids"))
    same = F.col("r.start").eqNullSafe(F.col("f.start")) & F.col("r.count").eqNullSafe(F.col("f.count"))
    return ranges.alias("r").join(found.alias("f"), same, "left") \
        .select("r.start", "r.count", F.coalesce("f.ids", F.array().cast("array<int>")).alias("ids"))
