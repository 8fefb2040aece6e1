"""Compaction, mart refreshes and views of stored tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aularisk.plans import pipeline
from aularisk.session import new_folder
from aularisk.sources.multi import discover_sources, jdbc_options
from aularisk.sources.resources import HISTORY_SCHEMA
from aularisk.sources.warehouse import Warehouse
from aularisk.streaming.history_ingest import start_history_ingest
from fakes import FakeRaw, evaluation
from test_loads import FrameSource

NAME = "historia_academica"


def _history(spark, data_dir, rows):
    return FakeRaw(spark, f"{data_dir}/sf0.001", historia_academica=rows)[NAME]


def _load(wh, frame, *sources):
    return wh.load(NAME, [FrameSource(s, {NAME: frame}) for s in sources or ("a",)])


def _content(df):
    return sorted(map(repr, df.collect()))


def test_a_source_with_only_the_basic_view(spark, data_dir):
    folder = new_folder(spark, "test-views")
    full = _history(spark, data_dir, [evaluation(1, 2020, "P", "8", source_db="main", nua="x")])
    full.write.parquet(f"{folder}/{NAME}.parquet")
    basic = _history(spark, data_dir, [evaluation(i, 2020, "P", "8", source_db=s, renglon=i)
                                       for i in (2, 3) for s in ("annex", "main")])
    basic.select("alumno", "elemento", "fecha", "nota", "resultado", "anio_academico", "source_db",
                 F.lit(12345678901).alias("nua"), F.to_timestamp(F.lit("2020-01-02 10:00:00")).alias("fecha_vigencia")) \
        .write.parquet(f"{folder}/{NAME}_basica.parquet")
    wh = Warehouse.create(spark, "test-views")
    _, statuses = wh.load(NAME, discover_sources(spark, folder, NAME, f"{NAME}_basica"))
    assert {s.source_db: (s.status, s.rows) for s in statuses} == {"annex": ("fallback", 2), "main": ("loaded", 1)}
    got = wh.read(NAME)
    assert [(f.name, f.dataType) for f in got.schema][:-1] == [(f.name, f.dataType) for f in HISTORY_SCHEMA]
    assert sorted((r.source_db, r.alumno, r.nua, r.fecha_vigencia, r.folio) for r in got.collect()) == [
        ("annex", 2, "12345678901", dt.date(2020, 1, 2), None), ("annex", 3, "12345678901", dt.date(2020, 1, 2), None),
        ("main", 1, "x", None, 1)]


def test_failed_sources_are_reported(spark, data_dir, caplog):
    wh = Warehouse.create(spark, "test-report")
    good = FrameSource("good", {NAME: _history(spark, data_dir, [evaluation(1, 2020, "P", "8")])})
    pipeline.report(wh.load(NAME, [good, FrameSource("bad", {})])[1])
    assert "historia_academica of bad: failed" in caplog.text
    with pytest.raises(RuntimeError, match="no source"):
        pipeline.report(wh.load(NAME, [FrameSource("bad", {})])[1])


def test_a_new_stream_checkpoint_keeps_stored_rows(spark, data_dir):
    landing, wh = new_folder(spark, "test-landing"), Warehouse.create(spark, "test-checkpoints")
    for i in (1, 2):
        _history(spark, data_dir, [evaluation(i, 2020, "P", "8")]).coalesce(1).write.parquet(f"{landing}/{i}")
        start_history_ingest(spark, wh, f"{landing}/{i}", checkpoint=new_folder(spark, "checkpoint")).awaitTermination()
    assert sorted(r.alumno for r in wh.read(NAME).collect()) == [1, 2]


def test_jdbc_queries_can_be_partitioned():
    options = jdbc_options("jdbc:x", " SELECT a FROM t; ", {"user": "u"}, "a", 0, 100, 4)
    assert options["dbtable"] == "(SELECT a FROM t) q" and "query" not in options
    assert (options["partitionColumn"], options["numPartitions"], options["user"]) == ("a", "4", "u")
    assert jdbc_options("jdbc:x", "sga_alumnos")["dbtable"] == "sga_alumnos"
