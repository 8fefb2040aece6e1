"""Placing documents in shards by a tree of weighted hash draws."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aularisk.session import stored


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, its place and its share of the data."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def regular_tree(shards: int, added: int = 0, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards in racks and regions, and ``added`` later ones; names hold no slash.

    Each later shard is a region of its own.  No other region's weight changes,
    so it takes documents only into itself.
    """
    return [Shard(i, f"region{i // (per_rack * racks)}", f"rack{i // per_rack}") for i in range(shards)] \
        + [Shard(i, f"single{i}", f"single{i}") for i in range(shards, shards + added)]


def place(df: DataFrame, key: str, tree: list[Shard], out: str) -> DataFrame:
    """``df`` with the shard number of ``key``: a draw among regions, then racks, then shards.

    Each draw depends on the key and on one child only.  When a weight changes,
    keys move only into or out of the subtrees whose weights changed.  A null
    key is placed like any other value.
    """
    nodes: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight > 0:
            path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"]
            for parent, child in zip(path, path[1:], strict=False):
                children = nodes.setdefault(parent, {})
                children[child] = children.get(child, 0.0) + s.weight
    if not nodes:
        raise ValueError("the tree needs a shard with a positive weight")
    text = F.coalesce(F.col(key).cast("string"), F.lit("\0null"))
    below = F.create_map(*[x for parent, children in nodes.items() for x in (F.lit(parent), F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")) for name, weight in children.items()]))])

    def draw(child: Column) -> Column:
        """Exponential with the child's weight as its rate: the smallest wins as often as its share."""
        bits = F.shiftrightunsigned(F.xxhash64(text, child["name"]), 11)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(below, node), draw))["name"]
    return df.withColumn(out, F.substring_index(node, "/", -1).cast("int"))


def number_within(df: DataFrame, key: str, order: list[str], out: str, parts: int = 64) -> DataFrame:
    """Gapless numbers from 0 within each value of ``key``.

    Each key is numbered in ``parts`` hash buckets that start where the
    earlier ones end, so no task needs all rows of a key.
    """
    df = df.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = df.groupBy(key, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(key, "__part").orderBy(*order)
    return df.withColumn("__i", F.row_number().over(inside)).join(F.broadcast(starts), [key, "__part"]) \
        .withColumn(out, F.col("__start") + F.col("__i") - 1).drop("__part", "__i", "__start")


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None,
                    id_col: str = "doc_id", text_col: str = "text", parts: int = 64) -> DataFrame:
    """Every document's shard, its slot there, and its shard in a ``grown`` tree.

    ``size`` is the text's UTF-8 length plus 8 bytes for the id.  Null texts
    count as empty.  Rows with the same id share a shard and have slots of
    their own.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = place(docs.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")),
        id_col, tree, "shard")
    placed = place(placed, id_col, grown, "grown_shard") if grown \
        else placed.withColumn("grown_shard", F.lit(None).cast("int"))
    placed = stored(placed, "placed-documents")  # read twice: to count and to number
    return number_within(placed, "shard", [id_col, "size", "text_crc32"], "slot", parts)
