"""The dropout models: held-out quality and repeatable scores."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aularisk import jobs
from aularisk.plans import models
from aularisk.plans.models import dropout_sequence_forecaster, yearly_activity
from aularisk.session import stored


def test_classifier_beats_chance_on_later_years(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = jobs.dropout_risk_classifier(spark, folder).cache()
    labels = jobs.dropout_label_panel(spark, folder)
    j = (scores.join(labels, ["alumno_id", "anio_academico"])
         .withColumn("label", F.col("dropout_next_year").cast("double")))
    assert scores.count() == j.count() == scores.select("alumno_id", "anio_academico").distinct().count()
    assert j.where(~F.col("anio_academico").between(2022, 2024)).count() == 0
    assert j.where(~F.col("probabilidad").between(0, 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidad",
                                        labelCol="label").evaluate(j)
    assert auc >= 0.62
    again = jobs.dropout_risk_classifier(spark, folder)
    diff = scores.join(again.withColumnRenamed("probabilidad", "p2"),
                       ["alumno_id", "anio_academico"])
    assert diff.where(F.abs(F.col("probabilidad") - F.col("p2")) > 1e-12).count() == 0


def test_forecaster_gives_each_horizon_per_student(spark, data_dir):
    f = jobs.dropout_sequence_forecaster(spark, f"{data_dir}/sf0.001")
    per = f.groupBy("alumno_id").agg(F.count("*").alias("n"),
                                     F.countDistinct("horizonte").alias("h"))
    assert per.where((F.col("n") != 3) | (F.col("h") != 3)).count() == 0
    assert f.where(~F.col("probabilidad").between(0, 1)).count() == 0


def test_forecast_features_are_stored_once_per_panel_row(spark, data_dir, monkeypatch):
    kept = []

    def keep(df, name):
        kept.append(stored(df, name))
        return kept[-1]

    panel = stored(jobs.training_dataset(spark, f"{data_dir}/sf0.001"), "panel")
    monkeypatch.setattr(models, "stored", keep)
    forecast = dropout_sequence_forecaster(panel)
    assert [df.count() for df in kept] == [panel.select("alumno_id", "time_step").distinct().count()]
    assert forecast.count() == 3 * panel.select("alumno_id").distinct().count()


def test_later_facts_leave_earlier_activity_unchanged(spark):
    at = "alumno_id long, anio_academico int, porc_asistencia double, total_inasistencias int"
    re = "alumno_id long, anio_academico int, fecha_reinscripcion timestamp"
    ex = "alumno_id long, fecha_mesa_examen date"

    def year(attendance, reinscriptions, exams):
        facts = [spark.createDataFrame(rows, schema) for rows, schema in
                 ((attendance, at), (reinscriptions, re), (exams, ex))]
        return [tuple(r) for r in yearly_activity(*facts).where("anio_academico = 2020").collect()]

    r, e = (1, 2020, dt.datetime(2020, 3, 1)), (1, dt.date(2020, 7, 1))
    before = year([], [r], [e])
    assert before == [(1, 2020, None, None, 1, 1)]
    late = (1, 2020, dt.datetime(2021, 2, 1))
    assert year([(1, 2023, 90.0, 2)], [r, late], [e, (1, dt.date(2023, 7, 1))]) == before


def test_forecasts_beat_a_constant_on_held_out_years(spark, data_dir):
    panel = stored(jobs.training_dataset(spark, f"{data_dir}/sf0.01"), "panel")
    known = panel.where("anio_academico <= 2020")
    forecast = dropout_sequence_forecaster(known, train_last_year=2020)
    later = panel.where("anio_academico > 2020").select("alumno_id", "time_step", "dropout_flag")
    last = known.groupBy("alumno_id").agg(F.max("time_step").alias("last"))
    seen = forecast.join(last, "alumno_id").join(later, "alumno_id") \
        .where("time_step - last <= horizonte").groupBy("alumno_id", "horizonte") \
        .agg(F.first("probabilidad").alias("p"), F.max("dropout_flag").alias("y"), F.count("*").alias("n")) \
        .where("n = horizonte").withColumn("label", F.col("y").cast("double"))
    seen = seen.cache()
    for h in (1, 2, 3):
        auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(
            seen.where(F.col("horizonte") == h))
        assert auc > 0.55, (h, auc)  # a constant forecast has 0.5


def test_facts_count_from_the_year_in_which_they_were_known(spark):
    import datetime as dt

    from aularisk.plans.models import by_year_known

    # Made-up facts: dated before, in and after their academic year, and undated.
    rows = [(1, 2020, dt.date(2019, 12, 1)), (2, 2020, dt.date(2020, 5, 1)), (3, 2020, dt.date(2021, 2, 1)),
            (4, 2020, None), (5, None, dt.date(2020, 1, 1))]
    facts = spark.createDataFrame(rows, "alumno_id long, anio_academico int, fecha date")
    assert {r.alumno_id: r.anio_academico for r in by_year_known(facts, "fecha").collect()} == {1: 2020, 2: 2020, 3: 2021}
