"""Report filters (cohort range, programme and faculty names) against SQL."""

from __future__ import annotations

import pytest

from aularisk import jobs
from aularisk.plans.sqlref import compose
import compare


@pytest.fixture(scope="module")
def setup(data_dir):
    folder = f"{data_dir}/sf0.001"
    con = compare.duck_connection(folder)
    cells = f"({compose('mart_cohort_analysis')})"
    names = con.execute(f"SELECT DISTINCT propuesta_nombre, facultad_nombre FROM {cells} "
                        "WHERE propuesta_nombre IS NOT NULL AND facultad_nombre IS NOT NULL "
                        "ORDER BY 1, 2 LIMIT 3").fetchall()
    return folder, con, cells, [n[0] for n in names], [n[1] for n in names]


def _where(lo, hi, programs, faculties):
    cond = ["cohorte IS NOT NULL"]
    if lo is not None:
        cond.append(f"cohorte >= {lo}")
    if hi is not None:
        cond.append(f"cohorte <= {hi}")
    if programs:
        cond.append("propuesta_nombre IN (" + ", ".join(f"'{p}'" for p in programs) + ")")
    if faculties:
        cond.append("facultad_nombre IN (" + ", ".join(f"'{f}'" for f in faculties) + ")")
    return " AND ".join(cond)


@pytest.mark.parametrize("lo,hi,use_programs,use_faculties", [
    (2015, 2020, False, False), (None, 2018, True, False), (2016, None, False, True),
    (None, None, True, True), (2030, None, False, False)])
def test_cohort_trend_and_kpis_with_filters(spark, setup, lo, hi, use_programs, use_faculties):
    folder, con, cells, programs, faculties = setup
    p = programs if use_programs else []
    f = faculties if use_faculties else None
    where = _where(lo, hi, p, f)
    trend_sql = (f"SELECT cohorte, CAST(sum(total_estudiantes) AS BIGINT), "
                 f"CAST(sum(total_desertores) AS BIGINT), CAST(sum(total_retenidos) AS BIGINT) "
                 f"FROM {cells} WHERE {where} GROUP BY cohorte")
    got = jobs.cohort_trend(spark, folder, lo, hi, p, f).select(
        "cohorte", "total_estudiantes", "total_desertores", "total_retenidos")
    assert compare.diff(got, con, trend_sql) is None
    kpi_sql = (f"SELECT CAST(sum(total_estudiantes) AS BIGINT), round(avg(promedio_notas_cohorte), 2)"
               f" FROM {cells} WHERE {where}")
    got = jobs.overall_kpis(spark, folder, lo, hi, p, f).select(
        "total_estudiantes", "promedio_notas_global")
    assert compare.diff(got, con, kpi_sql) is None


def test_faculty_comparison_ignores_faculty_filter_and_keeps_program_filter(spark, setup):
    folder, con, cells, programs, _ = setup
    where = _where(2014, None, programs, None) + " AND facultad_nombre IS NOT NULL"
    sql = (f"SELECT facultad_nombre, CAST(sum(total_estudiantes) AS BIGINT) FROM {cells} "
           f"WHERE {where} GROUP BY facultad_nombre")
    got = jobs.faculty_comparison(spark, folder, 2014, None, programs).select(
        "sede", "total_estudiantes")
    assert compare.diff(got, con, sql) is None


def test_faculty_lists_restrict_student_reports(spark, setup):
    folder, con, _, _, faculties = setup
    fac = ", ".join(f"'{f}'" for f in faculties[:1])
    sql = (f"SELECT a.anio_academico, count(DISTINCT a.alumno_id) "
           f"FROM ({compose('mart_student_academic_summary')}) a "
           f"JOIN ({compose('dim_student')}) d ON d.alumno_id = a.alumno_id "
           f"WHERE d.facultad_nombre IN ({fac}) GROUP BY a.anio_academico")
    got = jobs.academic_trends(spark, folder, faculties[:1]).select(
        "anio_academico", "estudiantes_activos")
    assert compare.diff(got, con, sql) is None
    dist = jobs.risk_distribution(spark, folder, ["No such faculty"])
    assert dist.count() == 0
