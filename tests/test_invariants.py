"""Invariants of the marts and panels on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aularisk import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_retained_plus_dropouts_is_students(spark, folder):
    m = jobs.mart_cohort_analysis(spark, folder)
    assert m.where(F.col("total_retenidos") + F.col("total_desertores")
                   != F.col("total_estudiantes")).count() == 0


def test_score_within_bounds(spark, folder):
    s = jobs.student_risk_score(spark, folder)
    assert s.where(~F.col("risk_score_heuristic").between(0, 11)).count() == 0


def test_last_running_sum_equals_total(spark, folder):
    g = jobs.mart_student_academic_summary(spark, folder)
    last = g.groupBy("alumno_id").agg(F.max_by("total_evaluaciones_acum", "anio_academico")
                                      .alias("acum"), F.sum("total_evaluaciones").alias("tot"))
    assert last.where(F.col("acum") != F.col("tot")).count() == 0


def test_spine_steps_and_single_last_row(spark, folder):
    s = jobs.student_year_spine(spark, folder)
    per = s.groupBy("alumno_id").agg(F.max("time_step").alias("mx"), F.count("*").alias("n"),
                                     F.sum("es_ultimo").alias("last"),
                                     F.max("n_steps").alias("ns"))
    assert per.where((F.col("mx") != F.col("n")) | (F.col("last") != 1)
                     | (F.col("ns") != F.col("n"))).count() == 0


def test_survival_is_monotone(spark, folder):
    c = jobs.cohort_survival_curve(spark, folder).orderBy("cohorte", "k").collect()
    by = {}
    for r in c:
        by.setdefault(r.cohorte, []).append(r.supervivencia)
    assert all(all(a >= b for a, b in zip(v, v[1:])) for v in by.values())


def test_results_do_not_depend_on_partition_count(spark, folder):
    def snapshot():
        # Means are compared to 9 places: summation order moves the last bit.
        rows = jobs.mart_cohort_analysis(spark, folder).collect()
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in rows), key=repr)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_approximate_distinct_within_five_percent(spark, folder):
    approx = jobs.distinct_students_per_course_approx(spark, folder)
    exact = (jobs.fact_academic_performance(spark, folder)
             .where(F.col("anio_academico").isNotNull())
             .groupBy("elemento_id", "anio_academico")
             .agg(F.count_distinct("alumno_id").alias("exact")))
    j = approx.join(exact, ["elemento_id", "anio_academico"], "full")
    bad = j.where(F.col("exact").isNull() | F.col("estudiantes_aprox").isNull()
                  | (F.abs(F.col("estudiantes_aprox") - F.col("exact")) > 0.05 * F.col("exact")))
    assert bad.count() == 0


def test_approximate_quartiles_within_rank_bound(spark, folder):
    from aularisk.functions.grades import lenient_number
    q = jobs.course_grade_quantiles_approx(spark, folder)
    grades = (jobs.fact_academic_performance(spark, folder)
              .select("elemento_id", lenient_number("nota").alias("g")).where("g is not null"))
    j = grades.join(q, "elemento_id")
    ranks = j.groupBy("elemento_id", "n_notas").agg(
        *[F.sum(F.when(F.col("g") < F.col(p), 1).otherwise(0)).alias(f"lt_{p}") for p in
          ("p25", "p50", "p75")],
        *[F.sum(F.when(F.col("g") <= F.col(p), 1).otherwise(0)).alias(f"le_{p}") for p in
          ("p25", "p50", "p75")],
        F.count("*").alias("n"))
    bad = ranks.where(F.col("n") != F.col("n_notas"))
    for p, qq in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        target = F.lit(qq) * F.col("n")
        slack = F.lit(0.01) * F.col("n") + 1
        bad = bad.unionByName(ranks.where((F.col(f"le_{p}") < target - slack)
                                          | (F.col(f"lt_{p}") > target + slack)))
    assert bad.count() == 0
    assert q.where(~((F.col("p25") <= F.col("p50")) & (F.col("p50") <= F.col("p75")))).count() == 0


def test_panel_lag_flag_is_one_or_null(spark, folder):
    t = jobs.temporal_features(spark, folder)
    assert t.where(F.col("tuvo_reinscripcion_anterior") == 0).count() == 0
    assert t.where(F.col("tuvo_reinscripcion_anterior") == 1).count() > 0


def test_training_sequence_metadata(spark, folder):
    d = jobs.training_dataset(spark, folder)
    per = d.groupBy("alumno_id").agg(F.count("*").alias("n"),
                                     F.max("sequence_length").alias("len"),
                                     F.min("sequence_length").alias("len_min"),
                                     F.sum("is_last_observation").alias("last"))
    assert per.where((F.col("n") != F.col("len")) | (F.col("len") != F.col("len_min"))
                     | (F.col("last") < 1)).count() == 0


@pytest.mark.parametrize("name, key", [
    ("static_features", ["alumno_id"]), ("temporal_features", ["alumno_id", "anio_academico"]),
    ("training_dataset", ["alumno_id", "anio_academico"])])
def test_feature_tables_have_one_row_per_key(spark, folder, name, key):
    table = getattr(jobs, name)(spark, folder)
    assert table.groupBy(*key).count().where("count > 1").count() == 0
