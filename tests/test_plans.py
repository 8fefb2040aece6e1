"""Physical plans stay on the JVM, prune columns and avoid all-pairs joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aularisk import jobs
from aularisk.sources.raw import RAW_TABLES

CHECKED = ["mart_student_academic_summary", "mart_student_engagement",
           "mart_student_risk_features", "mart_cohort_analysis", "temporal_features",
           "training_dataset", "cohort_trend", "faculty_risk_summary", "risk_distribution",
           "course_year_outcomes", "status_transition_counts", "raw_duplicate_audit",
           "orphan_key_audit", "year_to_year_retention", "cohort_survival_curve",
           "course_dropout_association", "dim_periodo", "dim_facultad"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_udf_and_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.grade_text_profile(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<nota:string>" in plan
    plan = _plan(jobs.student_year_signups(spark, f"{data_dir}/sf0.001"))
    assert "catedra_nombre" not in plan and "periodo_lectivo" not in plan


@pytest.mark.parametrize("name", ["fact_academic_performance", "mart_cohort_analysis", "training_dataset",
                                  "student_year_spine", "course_year_outcomes"])
def test_history_is_read_without_unused_columns(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for unused in ("observaciones", "nro_resolucion", "fecha_vigencia"):
        assert unused not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.fact_course_enrollment(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(fecha_inscripcion)" in plan


def test_yearly_panel_aggregates_without_row_expansion(spark, data_dir):
    plan = _plan(jobs.temporal_features(spark, f"{data_dir}/sf0.001"))
    assert "Expand" not in plan
    assert plan.count("Window") == 1


def test_status_numbering_partitions_by_student_and_day(spark, data_dir):
    plan = _plan(jobs.fact_student_status_history(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(alumno_id" in plan and "__b" in plan


@pytest.mark.parametrize("name", [
    "course_grade_quantiles_approx", "distinct_students_per_course_approx", "dropout_predictor_strength",
    "fact_academic_performance", "student_year_median_grade", "temporal_features", "training_dataset",
])
def test_history_is_dealt_by_fingerprint_before_it_is_sorted(spark, data_dir, name):
    # Sorted first, all rows of a scan would be in one task's memory.
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    compared = plan.split("partial_min(struct(alumno")
    assert len(compared) > 1
    assert all("Exchange hashpartitioning(dwh_pk" in below.split("FileScan")[0] for below in compared[1:])


def test_year_end_features_read_the_history_once(spark, data_dir):
    plan = _plan(jobs.features_known_at_year_end(spark, f"{data_dir}/sf0.001"))
    assert plan.count("partial_min(struct(alumno") == 1


def test_duplicate_audit_deals_rows_before_it_counts_them(spark, data_dir):
    plan = _plan(jobs.raw_duplicate_audit(spark, f"{data_dir}/sf0.001"))
    assert plan.count("REPARTITION_BY_COL") == len(RAW_TABLES)


def test_panel_keeps_its_partitions_apart(spark, data_dir):
    panel = jobs.temporal_features(spark, f"{data_dir}/sf0.001")
    assert panel.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
