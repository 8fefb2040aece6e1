"""Cohort and risk reports against sums over the marts' rows in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from aularisk import jobs


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    df = jobs.mart_cohort_analysis(spark, f"{data_dir}/sf0.001")
    rows = df.collect()
    return spark.createDataFrame(rows, df.schema), [r for r in rows if r.cohorte is not None]


def pct(part, whole):
    return None if not whole else (2000 * part + whole) // (2 * whole) / 10


def mean(values):
    values = [float(v) for v in values if v is not None]
    return sum(values) / len(values) if values else None


def figures(cells):
    n, lost, stayed = (sum(getattr(r, c) for r in cells) for c in ("total_estudiantes", "total_desertores", "total_retenidos"))
    return dict(n=n, lost=lost, stayed=stayed, lost_pct=pct(lost, n), stayed_pct=pct(stayed, n),
                grade=mean(r.promedio_notas_cohorte for r in cells), passed=mean(r.tasa_aprobacion_cohorte_pct for r in cells))


def grouped(cells, *keys):
    out = defaultdict(list)
    for r in cells:
        if None not in (k := tuple(getattr(r, c) for c in keys)):
            out[k].append(r)
    return {k: figures(v) for k, v in out.items()}


def agrees(row, expected, **columns):
    for column, name in columns.items():
        a, b = row[column], expected[name]
        assert a == b or abs(a - b) <= (0.0501 if name == "passed" else 0.00501), (column, a, b)


def test_latest_risk_is_the_trends_last_year(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    trend = jobs.faculty_risk_trend(spark, folder).collect()
    last = max(r.anio_academico for r in trend)
    assert [tuple(r) for r in jobs.faculty_risk_summary(spark, folder).collect()] == [
        (r.sede, r.nivel_riesgo, r.cantidad_estudiantes) for r in trend if r.anio_academico == last]
