"""Dropout by group and definition, and repeated dimension keys, against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from aularisk import jobs
from aularisk.plans.analytics import GROUP_ATTRIBUTES, dropout_by_attribute, dropout_definitions
from aularisk.plans.quality import DIMENSION_KEYS, dimension_key_audit
from fakes import FakeRaw, dropout, student


@pytest.fixture(scope="module")
def made_up(spark, data_dir):
    day = dt.date(2019, 4, 1)
    entry = {i: dt.date(y, 3, 1) for i, y in ((1, 2017), (2, 2018), (3, 2017), (4, 2018), (5, 2025), (6, 2016))}
    return FakeRaw(
        spark, f"{data_dir}/sf0.001",
        students=[student(i, fecha_ingreso=d, modalidad="P" if i % 2 else None) for i, d in entry.items()]
        + [student(1, fecha_ingreso=dt.date(2018, 3, 1), propuesta=2, modalidad="P")],
        personas=[dict(persona=1000 + i, sexo="F" if i < 3 else "M", source_db="acad_main") for i in range(1, 6)],
        perdida_regularidades=[dropout(1, 2019, 1), dropout(1, 2019, 2), dropout(3, 2018, 3), dropout(4, 2023, 4),
                               dropout(6, 2017, 5)],
        attendance=[dict(alumno=1, anio_academico=2019, porc_asistencia=80, source_db="acad_main"),
                    dict(alumno=2, anio_academico=2018, porc_asistencia=80, source_db="acad_main")],
        course_inscriptions=[dict(alumno=3, elemento_id=1, fecha_inscripcion=dt.datetime(2019, 12, 31, 23), source_db="acad_main")],
        exam_inscriptions=[dict(alumno=4, elemento_id=1, fecha_mesa_examen=day, source_db="acad_main")] * 3)


def test_group_sums_are_those_of_all_students(spark, data_dir):
    students = {r.alumno_id for r in jobs.static_features(spark, f"{data_dir}/sf0.001").select("alumno_id").collect()}
    lost = {r.alumno_id for r in jobs.fact_dropout(spark, f"{data_dir}/sf0.001").select("alumno_id").collect()}
    total, dropouts = Counter(), Counter()
    for r in jobs.dropout_by_attribute(spark, f"{data_dir}/sf0.001").collect():
        total[r.atributo] += r.estudiantes
        dropouts[r.atributo] += r.desertores
    assert total == dict.fromkeys(GROUP_ATTRIBUTES, len(students))
    assert dropouts == dict.fromkeys(GROUP_ATTRIBUTES, len(students & lost))


def test_key_counts(spark):
    tables = {n: spark.createDataFrame([], f"{k} long") for n, k in DIMENSION_KEYS.items()}
    tables["dim_student"] = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,), (None,), (None,)], "alumno_id long")
    got = {r.dimension: tuple(r)[1:] for r in dimension_key_audit(tables).collect()}
    assert got.pop("dim_student") == (8, 3, 2, 5, 2, 3)
    assert set(got) == set(DIMENSION_KEYS) - {"dim_student"} and set(got.values()) == {(0, 0, 0, 0, 0, 0)}
