"""Per-key selections and the student-year window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def student_window(key: str = "alumno_id", order: str = "anio_academico") -> WindowSpec:
    """Window over one student's rows in year order."""
    return Window.partitionBy(key).orderBy(order)


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by ``keys`` into all of the session's shuffle partitions.

    Without a number, Spark merges partitions by their compressed size.  Wide
    rows take many times that much memory in the sorts and windows that follow.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    Written as ``max(struct(order..., row...))`` per key, a declarative
    aggregate Spark combines map-side.  A key holding a large share of the
    rows is reduced inside each task before the shuffle instead of being
    gathered into one window partition; ties are broken by the row's own
    values, so the choice is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others]).alias("__best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others]).select(*df.columns)


def dedup_on_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the smallest row over all other columns.

    Rows sharing a key may differ in columns the key does not cover; this
    keeps the same one on every run and engine (columns compared in order,
    NULLs first).  Rows are dealt by key before they are compared: nearly every
    key is unique, and comparing first would sort all rows of a scan in memory.
    """
    others = [c for c in df.columns if c != key]
    best = df.repartition(key).groupBy(key).agg(F.min(F.struct(*others)).alias("__row"))
    return best.select(key, "__row.*").select(*df.columns)


def bucketed_row_number(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                        out: str = "row_number") -> DataFrame:
    """``row_number()`` over ``partitionBy(key)`` ordered by the ``order``
    columns (ascending, NULLs first), computed without gathering one key's
    rows into one task.

    ``bucket`` must be non-decreasing in the order (for example the day of
    the first order column).  Rows are numbered inside each (key, bucket);
    each bucket then adds the count of the key's earlier buckets, a running
    sum over the small per-bucket counts.  A key holding a large share of
    the rows is spread over its buckets.
    """
    d = dealt_out(df.withColumn("__b", bucket), key, "__b")
    local = Window.partitionBy(key, "__b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    d = d.withColumn("__local", F.row_number().over(local))
    counts = d.groupBy(key, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__off"))
    j = d.join(offsets, [key, "__b"], "inner")
    return j.withColumn(out, (F.col("__off") + F.col("__local")).cast("int")) \
        .drop("__b", "__local", "__off")


def bucketed_transitions(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                         value: str, prev_out: str, next_out: str) -> DataFrame:
    """Every pair of consecutive values of a key, ordered by the ``order``
    columns (ascending, NULLs first), as (previous, next) rows; computed per
    (key, bucket) and stitched across bucket boundaries from each bucket's
    first and last value."""
    d = df.withColumn("__b", bucket)
    local = Window.partitionBy(key, "__b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = (d.select(F.lag(value).over(local).alias(prev_out), F.col(value).alias(next_out),
                      F.row_number().over(local).alias("__rn"))
             .where(F.col("__rn") > 1).drop("__rn"))
    # Struct order is field by field, ascending with NULLs first: the
    # same order as the window.
    rank = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)])
    ends = d.groupBy(key, "__b").agg(F.min_by(value, rank).alias("__first"),
                                     F.max_by(value, rank).alias("__last"))
    over = Window.partitionBy(key).orderBy("__b")
    edges = (ends.select(F.lag("__last").over(over).alias(prev_out),
                         F.col("__first").alias(next_out),
                         F.row_number().over(over).alias("__rn"))
             .where(F.col("__rn") > 1).drop("__rn"))
    return inner.unionByName(edges)
