"""Each query equals its reference SQL, run on DuckDB over the same tables.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from aularisk import jobs
from aularisk.plans.sqlref import VIEWS, compose
import compare

# Query name -> reference view, where the names differ.
LOAD_VIEWS = {
    "load_students": "landed_students",
    "load_historia_incremental": "landed_historia",
    "load_academic_incremental": "landed_academic",
    "load_census_incremental": "landed_census",
    "load_dropout_incremental": "landed_dropout",
    "load_perdida_incremental": "landed_perdida",
    "load_status_history_incremental": "landed_status",
    "load_exam_inscriptions_incremental": "landed_exams",
    "load_course_inscriptions_incremental": "landed_courses",
    "load_reinscriptions_incremental": "landed_reinscriptions",
}
PLAIN_LOADS = {"load_personas": "personas", "load_elementos": "elementos",
               "load_attendance": "attendance"}

QUERIES = sorted(n for n in VIEWS if hasattr(jobs, n)) + sorted(LOAD_VIEWS) + sorted(PLAIN_LOADS)
DATASETS = ("sf0.001", "odd")


def _sql(name: str) -> str:
    if name in PLAIN_LOADS:
        return f"SELECT * FROM {PLAIN_LOADS[name]}"
    return compose(LOAD_VIEWS.get(name, name))


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return request.param, folder, compare.duck_connection(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, dataset, name):
    _, folder, con = dataset
    result = getattr(jobs, name)(spark, folder)
    assert compare.diff(result, con, _sql(name)) is None


@pytest.mark.parametrize("name", ["risk_distribution", "academic_trends", "dropout_by_year_in_program"])
def test_report_order_matches(spark, dataset, name):
    _, folder, con = dataset
    result = getattr(jobs, name)(spark, folder)
    assert [r[0] for r in compare.spark_rows(result)] == [r[0] for r in compare.duck_rows(con, _sql(name))]
