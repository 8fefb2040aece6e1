"""Dropout models trained and scored with Spark ML.

Both models read only what is known about a student by the end of a year:
that year's and earlier marts, facts dated no later than the year, and the
student's entry data.  Later dropouts, status changes and surveys are left
out, as are whole-sequence columns such as the sequence length.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aularisk.operators.flags import flag
from aularisk.session import stored

SEED = 42
TRAIN_LAST_YEAR = 2021
SCORE_YEARS = (2022, 2024)
HORIZONS = (1, 2, 3)

ACADEMIC_FEATURES = (
    "total_evaluaciones", "materias_cursadas", "promedio_notas", "nota_minima",
    "nota_maxima", "materias_aprobadas", "materias_reprobadas", "materias_ausente",
    "tasa_aprobacion", "tasa_reprobacion", "tasa_ausentismo", "total_evaluaciones_acum",
    "materias_aprobadas_acum", "materias_reprobadas_acum", "promedio_historico",
    "tasa_aprobacion_historica", "variacion_promedio", "variacion_tasa_aprobacion")
ENGAGEMENT_FEATURES = ("promedio_asistencia", "total_inasistencias",
                       "reinscripciones_anio", "examenes_inscriptos")


def _filled(df: DataFrame, cols) -> tuple[DataFrame, list[str]]:
    """NULLs as 0 plus a 0/1 'missing' column per feature."""
    out, names = [], []
    for c in cols:
        out.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"))
        out.append(flag(F.col(c).isNull()).cast("double").alias(f"m_{c}"))
        names += [f"f_{c}", f"m_{c}"]
    return df.select("*", *out), names


def by_year_known(facts: DataFrame, date: str) -> DataFrame:
    """Dated facts, each under its academic year or, where it is dated later, the year of its date."""
    year = F.greatest(F.col("anio_academico"), F.year(date)).cast("int")
    return facts.where(F.col(date).isNotNull() & F.col("anio_academico").isNotNull()).withColumn("anio_academico", year)


def yearly_activity(attendance: DataFrame, reinscription: DataFrame, exams: DataFrame) -> DataFrame:
    """Attendance, re-enrolments and exam sign-ups per student and year.

    Each year is summed up from its own facts, so later ones never change it.
    Re-enrolments dated after their year aren't counted.
    """
    year = F.col("anio_academico").cast("int").alias("anio_academico")
    known = F.year("fecha_reinscripcion") <= F.col("anio_academico")
    facts = attendance.select("alumno_id", year, "porc_asistencia", "total_inasistencias") \
        .unionByName(reinscription.where(known).select("alumno_id", year, F.lit(1).alias("r")), True) \
        .unionByName(exams.select("alumno_id", F.year("fecha_mesa_examen").alias("anio_academico"),
                                  F.lit(1).alias("e")), True)
    return facts.groupBy("alumno_id", "anio_academico").agg(
        F.avg("porc_asistencia").alias("promedio_asistencia"),
        F.sum("total_inasistencias").alias("total_inasistencias"),
        F.count("r").alias("reinscripciones_anio"), F.count("e").alias("examenes_inscriptos"))


def risk_features(label_panel: DataFrame, academic_summary: DataFrame,
                  activity: DataFrame, dim_student: DataFrame,
                  fact_status: DataFrame) -> tuple[DataFrame, list[str]]:
    """One feature row per (student, spine year), with the next-year label."""
    entry = dim_student.groupBy("alumno_id").agg(F.min("anio_ingreso").alias("anio_ingreso"))
    status = (fact_status.groupBy("alumno_id",
                                  F.year("fecha_cambio").cast("int").alias("anio_academico"))
              .agg(F.count(F.lit(1)).alias("cambios_anio")))
    ap = academic_summary.select("alumno_id", "anio_academico", *ACADEMIC_FEATURES)
    j = (label_panel.join(ap, ["alumno_id", "anio_academico"], "left")
         .join(activity, ["alumno_id", "anio_academico"], "left")
         .join(entry, "alumno_id", "left")
         .join(status, ["alumno_id", "anio_academico"], "left"))
    w = Window.partitionBy("alumno_id").orderBy("anio_academico").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    j = j.select(
        "*",
        (F.col("anio_academico") - F.col("anio_ingreso")).alias("anios_desde_ingreso"),
        F.sum("dropout_en_anio").over(w).alias("dropouts_hasta_anio"),
        F.sum(F.coalesce(F.col("cambios_anio"), F.lit(0))).over(w).alias("cambios_hasta_anio"),
        (F.col("anio_academico") - F.lag("anio_academico").over(
            Window.partitionBy("alumno_id").orderBy("anio_academico"))).alias("gap_anterior"))
    cols = [*ACADEMIC_FEATURES, *ENGAGEMENT_FEATURES, "time_step", "dropout_en_anio",
            "anios_desde_ingreso", "dropouts_hasta_anio", "cambios_hasta_anio", "gap_anterior"]
    return _filled(j, cols)


def _gbt(features: list[str], label: str) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol=label, maxIter=40, maxDepth=4,
                      stepSize=0.1, seed=SEED)])


def dropout_risk_classifier(features: DataFrame, names: list[str],
                            train_last_year: int = TRAIN_LAST_YEAR,
                            score_years: tuple[int, int] = SCORE_YEARS) -> DataFrame:
    """Train on past student-years, score later ones: P(dropout next year)."""
    labelled = stored(features.where(F.col("dropout_next_year").isNotNull()).withColumn(
        "label", F.col("dropout_next_year").cast("double")), "risk-features")
    train = labelled.where(F.col("anio_academico") <= train_last_year)
    model = _gbt(names, "label").fit(train)
    lo, hi = score_years
    scored = model.transform(labelled.where(F.col("anio_academico").between(lo, hi)))
    return scored.select("alumno_id", "anio_academico",
                         vector_to_array("probability")[1].alias("probabilidad"))


SEQUENCE_FEATURES = (
    "time_step", "anios_desde_ingreso", "total_evaluaciones", "materias_cursadas",
    "promedio_notas", "materias_aprobadas", "materias_reprobadas", "tasa_aprobacion",
    "tasa_ausentismo", "creditos_obtenidos", "promedio_asistencia", "total_inasistencias",
    "inscripciones_cursada", "examenes_inscriptos", "tuvo_reinscripcion", "reinscripciones",
    "cambios_estado_anio", "materias_aprobadas_acum", "materias_reprobadas_acum",
    "creditos_acum", "promedio_historico", "tasa_aprobacion_historica",
    "promedio_notas_anterior", "tasa_aprobacion_anterior", "tuvo_reinscripcion_anterior",
    "variacion_promedio", "variacion_tasa_aprobacion", "variacion_materias", "dropout_flag",
    "post_pandemia", "edad_al_anio")


def dropout_sequence_forecaster(training: DataFrame, horizons=HORIZONS,
                                train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    """Multi-horizon forecast of dropout within the next h observed years.

    Each panel row is stacked once per horizon h with the label 'a dropout
    in the next h rows' (only where h later rows exist) and h as a feature;
    one boosted-tree model learns all horizons.  Every student's last
    observed row is then forecast for each horizon.
    """
    panel = (training.groupBy("alumno_id", "time_step")
             .agg(F.first("anio_academico").alias("anio_academico"),
                  *[F.max(c).alias(c) for c in SEQUENCE_FEATURES if c != "time_step"]))
    w = Window.partitionBy("alumno_id").orderBy("time_step")
    last = F.max("time_step").over(Window.partitionBy("alumno_id"))
    ahead = []
    for h in horizons:
        ahead.append(F.max("dropout_flag").over(w.rowsBetween(1, h)).alias(f"_y{h}"))
    panel, names = _filled(panel.select("*", last.alias("_last"), *ahead), SEQUENCE_FEATURES)
    # Stored once per panel row; the copies per horizon are made when it is read.
    panel = stored(panel.select("alumno_id", "anio_academico", "time_step", "_last", *[f"_y{h}" for h in horizons], *names),
                   "forecast-features")
    stacked = panel.select("*", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizonte"))
    label = F.coalesce(*[F.when(F.col("horizonte") == h, F.col(f"_y{h}")) for h in horizons])
    enough = F.col("time_step") + F.col("horizonte") <= F.col("_last")
    data = stacked.select("*", F.when(enough, label).cast("double").alias("label"),
                          F.col("horizonte").cast("double").alias("horizonte_d"))
    train = data.where(F.col("label").isNotNull() & (F.col("anio_academico") <= train_last_year))
    model = _gbt([*names, "horizonte_d"], "label").fit(train)
    origin = data.where(F.col("time_step") == F.col("_last"))
    return model.transform(origin).select(
        "alumno_id", F.col("anio_academico").alias("anio_origen"),
        F.col("horizonte").cast("int").alias("horizonte"),
        vector_to_array("probability")[1].alias("probabilidad"))
