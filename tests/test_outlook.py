"""Outlook analyses against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aularisk import jobs

START = dt.datetime(2024, 1, 1, 22)


def pairs_won(rows: list[tuple]) -> float | None:
    lost, kept = ([v for v, y in rows if y == x and v is not None] for x in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in lost for b in kept)
    return won / len(lost) / len(kept) if lost and kept else None


def facts(spark, more: bool = False):
    """Silver tables of one student, with later facts too if ``more``."""
    day, late = dt.date, [dt.date(2022, 5, 1)] if more else []
    exams = [(day(2019, 6, 1), 2019, "8", 1), (day(2020, 2, 28), 2019, "x", 0), (day(2020, 2, 29), 2019, "4", 1),
             (day(2021, 7, 1), 2021, "6", 1), (None, 2018, "9", 1), *[(d, 2021, "1", 0) for d in late]]
    silver = {
        "fact_academic_performance": spark.createDataFrame(
            [(1, *e) for e in exams], "alumno_id long, fecha_evaluacion date, anio_academico int, nota string, aprobado_flag int"),
        "fact_reinscription": spark.createDataFrame(
            [(1, day(2020, 3, 1), 2020)], "alumno_id long, fecha_reinscripcion date, anio_academico int"),
        "fact_dropout": spark.createDataFrame(
            [(1, day(2021, 2, 28), 2021), (2, day(2022, 2, 28), 2021), *[(1, d, 2021) for d in late]],
            "alumno_id long, fecha_dropout date, anio_academico int"),
        "fact_course_enrollment": spark.createDataFrame(
            [(1, d) for d in [day(2019, 3, 1), *late]], "alumno_id long, fecha_inscripcion date"),
        "fact_student_status_history": spark.createDataFrame(
            [(1, d) for d in [day(2018, 1, 1), *late]], "alumno_id long, fecha_cambio date"),
        "fact_attendance": spark.createDataFrame([(1, 2019, 80.0), (1, 2019, 60.0)],
                                                 "alumno_id long, anio_academico int, porc_asistencia double"),
        "dim_student": spark.createDataFrame([(1, 7), (1, 7)], "alumno_id long, persona_id long")}
    census = spark.createDataFrame([(7, day(2018, 5, 1), 10, True), (7, day(2020, 5, 1), 20, None), (7, None, 5, True),
                                    *[(7, d, 40, False) for d in late]],
                                   "persona long, fecha date, trabajo_hora_sem int, beca boolean")
    return silver, census


def test_exam_types_of_all_sources(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    packed = spark.read.parquet(f"{folder}/source_codes.parquet").where("rel_instancias is not null").collect()
    want = sorted(((r.rel_instancias.instancia, r.rel_instancias.nombre, r.source_db) for r in packed), key=str)
    assert sorted((tuple(r) for r in jobs.load_instancias(spark, folder).collect()), key=str) == want
