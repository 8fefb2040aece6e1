"""Loads into a warehouse: marks, reruns, stops, failures and fallbacks.

Each test uses a new warehouse folder; all rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aularisk.sources.multi import FolderSource
from aularisk.sources.raw import normalize_types, read_raw_table
from aularisk.sources.resources import RESOURCES
from aularisk.sources.warehouse import Warehouse
from fakes import FakeRaw, evaluation


@dataclass
class FrameSource:
    """A source serving in-memory tables; listed tables fail to read."""

    name: str
    tables: dict
    failing: tuple = ()

    def read(self, table: str) -> DataFrame:
        if table in self.failing or table not in self.tables:
            raise IOError(f"{table} is not readable in {self.name}")
        return self.tables[table]


@pytest.fixture()
def wh(spark):
    return Warehouse.create(spark, "test-warehouse")


def _history(spark, data_dir, rows):
    return FakeRaw(spark, f"{data_dir}/sf0.001", historia_academica=rows)["historia_academica"]


def test_cursor_is_strict_and_skips_nulls(spark, data_dir, wh):
    days = [dt.date(2020, 4, 30), dt.date(2020, 5, 1), dt.date(2020, 5, 2), None]
    h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8", fecha=d, renglon=i)
                                   for i, d in enumerate(days)])
    run, st = wh.load("historia_academica", [FrameSource("acad_main", {"historia_academica": h})],
                      backfill="2020-05-01")
    got = [r.fecha for r in wh.appended("historia_academica", run).collect()]
    assert got == [dt.date(2020, 5, 2)]
    assert st[0].mark_date == dt.date(2020, 5, 2)


def test_bad_backfill_is_ignored(spark, data_dir, wh):
    h = _history(spark, data_dir, [evaluation(1, 1950, "P", "8")])
    run, _ = wh.load("historia_academica", [FrameSource("s", {"historia_academica": h})],
                     backfill="not-a-date")
    assert wh.appended("historia_academica", run).count() == 1


def test_rerun_appends_nothing_and_new_rows_load(spark, data_dir, wh):
    first = _history(spark, data_dir, [evaluation(1, 2020, "P", "8"),
                                       evaluation(1, 2020, "P", "8")])
    src = FrameSource("acad_main", {"historia_academica": first})
    run, st = wh.load("historia_academica", [src])
    assert st[0].rows == 1                      # repeats share a fingerprint
    run, st = wh.load("historia_academica", [src])
    assert st[0].rows == 0
    later = first.unionByName(_history(spark, data_dir, [evaluation(2, 2021, "P", "9")]))
    run, st = wh.load("historia_academica", [FrameSource("acad_main",
                                                         {"historia_academica": later})])
    assert st[0].rows == 1 and wh.read("historia_academica").count() == 2


def test_marks_are_per_source(spark, data_dir, wh):
    a = _history(spark, data_dir, [evaluation(1, 2020, "P", "8", source_db="a")])
    b = _history(spark, data_dir, [evaluation(2, 2015, "P", "8", source_db="b")])
    wh.load("historia_academica", [FrameSource("a", {"historia_academica": a}),
                                   FrameSource("b", {"historia_academica": b})])
    marks = {r.source_db: r.mark_date for r in wh.marks().collect()}
    assert marks == {"a": dt.date(2020, 6, 1), "b": dt.date(2015, 6, 1)}


def test_failed_source_loads_nothing_and_others_load(spark, data_dir, wh):
    h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8")])
    good = FrameSource("good", {"historia_academica": h})
    bad = FrameSource("bad", {"historia_academica": h}, failing=("historia_academica",))
    _, st = wh.load("historia_academica", [bad, good])
    status = {s.source_db: s.status for s in st}
    assert status == {"bad": "failed", "good": "loaded"}
    assert [r.source_db for r in wh.read("historia_academica").collect()] == ["good"]


def test_fallback_query_is_used_when_primary_fails(spark, data_dir, wh):
    h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8")])
    src = FrameSource("s", {"historia_academica": h, "historia_academica_basica": h},
                      failing=("historia_academica",))
    _, st = wh.load("historia_academica", [src])
    assert (st[0].status, st[0].query, st[0].rows) == ("fallback", "historia_academica_basica", 1)


def test_stop_between_write_and_mark_is_invisible_and_resumes(spark, data_dir, wh):
    rows = [evaluation(1, 2020, "P", "8", source_db="a"), evaluation(2, 2020, "D", "2",
                                                                     source_db="b")]
    h = _history(spark, data_dir, rows)
    sources = [FrameSource("a", {"historia_academica": h.where("source_db = 'a'")}),
               FrameSource("b", {"historia_academica": h.where("source_db = 'b'")})]

    class Stop(Exception):
        pass

    def stop(resource, source, path):
        raise Stop()

    with pytest.raises(Stop):
        wh.load("historia_academica", sources, on_written=stop)
    assert not wh.exists("raw", "historia_academica")
    wh.load("historia_academica", sources)
    stored = wh.read("historia_academica")
    assert stored.count() == 2 and stored.select("dwh_pk").distinct().count() == 2
    assert wh.marks().count() == 2


def test_replace_keeps_previous_version_when_every_source_fails(spark, data_dir, wh):
    students = FakeRaw(spark, f"{data_dir}/sf0.001", students=[
        dict(alumno=1, persona=1, propuesta=1, plan_version_id=1, resultado_asp="A",
             source_db="s")])["students"]
    wh.load("students", [FrameSource("s", {"students": students})])
    _, st = wh.load("students", [FrameSource("s", {}, failing=("students",))])
    assert st[0].status == "failed"
    assert wh.read("students").count() == 1


def test_folder_sources_and_pushdown(spark, data_dir):
    src = FolderSource(spark, f"{data_dir}/sf0.001", "acad_main")
    r = RESOURCES["academic"]
    df = r.after_mark(r.shape(src.read("academic")), dt.date(2020, 1, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "fecha_nota" in plan and "source_db" in plan
    assert df.where(F.col("source_db") != "acad_main").count() == 0


def test_timestamp_cursor_from_a_source_is_aligned_to_dates(spark, data_dir, wh):
    h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8")])
    h = h.withColumn("fecha", F.to_timestamp(F.lit("2020-06-01 13:45:00")))
    run, st = wh.load("historia_academica", [FrameSource("s", {"historia_academica": h})])
    got = wh.appended("historia_academica", run)
    assert dict(got.dtypes)["fecha"] == "date" and st[0].mark_date == dt.date(2020, 6, 1)


def test_stream_written_rows_are_not_loaded_again(spark, data_dir, wh):
    from aularisk.streaming.history_ingest import process_batch
    h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8", source_db="s"),
                                   evaluation(2, 2021, "P", "9", source_db="s")])
    process_batch(wh, "feed", h.where("alumno = 1"), 0)
    run, st = wh.load("historia_academica", [FrameSource("s", {"historia_academica": h})])
    assert st[0].rows == 1 and wh.read("historia_academica").count() == 2
    assert wh._candidate_paths(RESOURCES["historia_academica"], "s", st[0].mark_date) == [
        c.path for c in wh._commits("raw", "historia_academica") if c.query == "stream:feed"]


def test_similar_source_names_keep_their_own_rows(spark, data_dir, wh):
    h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8")])
    wh.load("historia_academica", [FrameSource(n, {"historia_academica": h}) for n in ("db-a", "db_a")])
    assert sorted(r.source_db for r in wh.read("historia_academica").collect()) == ["db-a", "db_a"]


def test_a_failing_source_keeps_its_rows_of_a_replaced_table(spark, data_dir, wh):
    e = FakeRaw(spark, f"{data_dir}/sf0.001", elementos=[dict(elemento=1)])["elementos"]
    good = [FrameSource(n, {"elementos": e}) for n in ("a", "b")]
    wh.load("elementos", good)
    _, st = wh.load("elementos", [good[0], FrameSource("b", {})])
    assert [s.status for s in st] == ["loaded", "failed"]
    assert sorted(r.source_db for r in wh.read("elementos").collect()) == ["a", "b"]


def test_a_source_with_fewer_columns_leaves_the_others_whole(spark, data_dir, wh):
    h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8")])
    basic = h.drop("observaciones", "origen", "folio")
    run, _ = wh.load("historia_academica", [FrameSource("full", {"historia_academica": h}),
                                            FrameSource("less", {"historia_academica": basic})])
    got = wh.appended("historia_academica", run)
    assert {"observaciones", "origen", "folio"} <= set(got.columns)
    assert got.count() == 2


def test_later_rows_of_the_marks_day_load(spark, data_dir, wh):
    def at(hour, row):
        h = _history(spark, data_dir, [evaluation(1, 2020, "P", "8", renglon=row)])
        return h.withColumn("fecha", F.to_timestamp(F.lit(f"2020-06-01 {hour}:00:00")))

    wh.load("historia_academica", [FrameSource("s", {"historia_academica": at("09", 1)})])
    both = at("09", 1).unionByName(at("18", 2))
    run, _ = wh.load("historia_academica", [FrameSource("s", {"historia_academica": both})])
    assert [r.renglon for r in wh.appended("historia_academica", run).collect()] == [2]
    run, _ = wh.load("historia_academica", [FrameSource("s", {"historia_academica": both})])
    assert wh.appended("historia_academica", run).count() == 0
