"""Operators against brute-force versions on made-up rows.

The rows include a hot key with most of the rows, same-time ties and NULLs.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from aularisk.operators.windows import (
    bucketed_row_number, bucketed_transitions, dedup_on_key, latest_per_key)


def _status_rows(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.6 else rnd.randint(1, 20)
        ts = base + dt.timedelta(days=rnd.randint(0, 30), hours=rnd.choice([0, 0, 5]))
        rows.append((key, ts, rnd.choice(["A", "P", None]), rnd.choice(["x", "y", None])))
    return rows


def test_bucketed_row_number_equals_window(spark):
    df = spark.createDataFrame(_status_rows(), "k long, t timestamp, c string, m string")
    order = ["t", "c", "m"]
    got = bucketed_row_number(df, "k", order, F.to_date("t"), "rn")
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = df.withColumn("rn", F.row_number().over(w).cast("int"))
    def norm(d):
        return Counter(tuple(r) for r in d.select("k", "t", "c", "m", "rn").collect())
    assert norm(got) == norm(want)


def test_bucketed_transitions_equal_window(spark):
    df = spark.createDataFrame(_status_rows(seed=11), "k long, t timestamp, c string, m string")
    # Rows tied on (t, c, m) carry the same c, so ties cannot change the pairs.
    order = ["t", "c", "m"]
    got = bucketed_transitions(df, "k", order, F.to_date("t"), "c", "a", "b")
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = (df.select(F.lag("c").over(w).alias("a"), F.col("c").alias("b"),
                      F.row_number().over(w).alias("rn")).where("rn > 1").drop("rn"))
    def count(d):
        return Counter(tuple(r) for r in d.collect())
    assert count(got) == count(want)


def test_dedup_on_key_keeps_smallest_row(spark):
    rows = [("k1", 2, "b"), ("k1", 1, None), ("k1", 1, "a"), ("k2", None, "z"), ("k2", None, "z")]
    got = dedup_on_key(spark.createDataFrame(rows, "key string, x int, y string"), "key")
    assert sorted(tuple(r) for r in got.collect()) == [("k1", 1, None), ("k2", None, "z")]


def test_latest_per_key_with_undated_first(spark):
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, None, "b"), (2, dt.date(2019, 1, 1), "c"),
            (2, dt.date(2021, 1, 1), "d")]
    df = spark.createDataFrame(rows, "p long, f date, v string")
    got = latest_per_key(df, ["p"], [F.col("f").isNull(), F.col("f")])
    assert sorted(tuple(r) for r in got.collect()) == [(1, None, "b"), (2, dt.date(2021, 1, 1), "d")]


def test_numbering_keeps_its_partitions_apart(spark):
    rows = spark.range(2000).selectExpr("id % 100 k", "id v")
    got = bucketed_row_number(rows, "k", ["v"], F.floor(F.col("v") / 500))
    assert got.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert got.where("row_number != floor(v / 100) + 1").count() == 0
