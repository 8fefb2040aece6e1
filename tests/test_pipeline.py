"""A stored warehouse refresh gives the same tables as the direct jobs."""

from __future__ import annotations

import pytest

from aularisk import jobs
from aularisk.plans import pipeline
from aularisk.sources.warehouse import Warehouse

TABLES = [("silver", "dim_student"), ("silver", "fact_academic_performance"),
          ("silver", "fact_dropout"), ("silver", "fact_student_status_history"),
          ("gold", "mart_cohort_analysis"), ("gold", "mart_student_engagement"),
          ("gold", "temporal_features"), ("gold", "training_dataset"),
          ("gold", "mart_student_risk_features")]


def _rows(df):
    # Means are compared to 9 places: summation order moves the last bit.
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = Warehouse.create(spark, "test-refresh")
    summary = pipeline.full_refresh(wh, pipeline.folder_sources(spark, folder))
    return folder, wh, {(r.layer, r.tabla): r.filas for r in summary.collect()}


@pytest.mark.parametrize("layer,name", TABLES)
def test_stored_tables_equal_direct_jobs(spark, refreshed, layer, name):
    folder, wh, counts = refreshed
    stored = wh.read(name, layer)
    direct = getattr(jobs, name)(spark, folder)
    assert stored.columns == direct.columns
    assert counts[(layer, name)] == stored.count()
    assert _rows(stored) == _rows(direct)


def test_tables_built_from_gold_read_it_as_stored(refreshed, monkeypatch):
    _, wh, _ = refreshed
    files = {}
    monkeypatch.setattr(wh, "write_table", lambda layer, name, df, *_: files.update({name: df.inputFiles()}))
    pipeline.rebuild_gold(wh)
    for name, part in (("training_dataset", "temporal_features"),
                       ("mart_student_risk_features", "mart_student_academic_summary")):
        assert any(f"/gold/{part}/" in f for f in files[name])
        assert not any("/silver/fact_academic_performance/" in f for f in files[name])


def test_rows_are_sorted_once_for_their_year_folders(refreshed, monkeypatch):
    _, wh, _ = refreshed
    plans = {}
    monkeypatch.setattr(wh, "write_table", lambda layer, name, df, *_: plans.update(
        {name: df._jdf.queryExecution().optimizedPlan().toString()}))
    pipeline.rebuild_silver(wh)
    for name in pipeline.PARTITIONED_BY_YEAR:
        assert plans[name].startswith("Sort [anio_academico#")
    assert plans["dim_student"].startswith("Sort [alumno_id#")
