"""Further analyses of retention, courses and data over the silver layer.

Panel questions (the student-year spine, labels, gaps, retention from one
year to the next), course outcomes, cohort survival and sketches for
approximate course statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aularisk.functions.grades import lenient_number, strict_number
from aularisk.operators.flags import flag
from aularisk.operators.windows import bucketed_transitions, latest_per_key, student_window
from aularisk.plans.sqlref import lenient_sql, register, strict_sql
from aularisk.sources.resources import census_tie_order

# Years since entry covered by the survival curve.
SURVIVAL_HORIZON = 10
# Years after the entry year in which a dropout is linked to entry courses.
ENTRY_DROPOUT_WINDOW = 1
# Quartiles and the sketch accuracy (rank error 1/accuracy of n).
QUARTILES = (0.25, 0.5, 0.75)
QUANTILE_ACCURACY = 10000
# Entries of the distinct-count sketch as a power of two: counts up to it are
# exact, larger ones have a relative standard error of under 1%.
DISTINCT_LOG_ENTRIES = 14


def grade_text_profile(historia: DataFrame) -> DataFrame:
    """Each distinct raw grade text, its frequency and both readings."""
    return (historia.where(F.col("nota").isNotNull())
            .groupBy("nota").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("nota", "n_rows", strict_number("nota").alias("strict_value"),
                    lenient_number("nota").alias("lenient_value")))


def census_current_per_person(census: DataFrame) -> DataFrame:
    """Each person's most recent dated survey over all sources."""
    dated = census.where(F.col("fecha").isNotNull())
    return latest_per_key(dated, ["persona"], [F.col("fecha")])


def student_year_spine(fact_academic: DataFrame, fact_reinscription: DataFrame,
                       fact_dropout: DataFrame) -> DataFrame:
    """Distinct (student, year) with an evaluation, re-enrolment or dropout,
    numbered per student."""
    years = (fact_academic.select("alumno_id", "anio_academico")
             .unionByName(fact_reinscription.select("alumno_id", "anio_academico"))
             .unionByName(fact_dropout.select("alumno_id", "anio_academico"))
             .where(F.col("alumno_id").isNotNull() & F.col("anio_academico").isNotNull())
             .distinct())
    w = student_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("alumno_id"))
    step = F.row_number().over(w)
    return (years.select("alumno_id", F.col("anio_academico").cast("int").alias("anio_academico"),
                         step.cast("int").alias("time_step"), n.cast("int").alias("n_steps"))
            .withColumn("es_ultimo", flag(F.col("time_step") == F.col("n_steps"))))


#: Attributes by which groups of students are compared.
GROUP_ATTRIBUTES = (
    "sexo", "modalidad", "tipo_ingreso", "estado_civil", "cantidad_hijos", "vive_con", "cobertura_salud", "tipo_vivienda",
    "trabajo_existe", "beca", "tecnologia_int_casa", "tecnologia_pc_casa", "nivel_estudio_previo",
    "residencia_departamento", "origen_departamento")


def dropout_by_attribute(static_features: DataFrame, fact_dropout: DataFrame) -> DataFrame:
    """Students, dropouts and the dropout rate per value of each social or personal attribute.

    Each student's attributes become rows of name and text, so that all are
    counted in one scan.  A missing value is a group of its own.
    """
    lost = fact_dropout.select("alumno_id").distinct().withColumn("_lost", F.lit(1))
    pairs = F.array(*[F.struct(F.lit(c).alias("atributo"), F.col(c).cast("string").alias("valor"))
                      for c in GROUP_ATTRIBUTES])
    return (static_features.join(lost, "alumno_id", "left").select("_lost", F.inline(pairs))
            .groupBy("atributo", "valor")
            .agg(F.count(F.lit(1)).alias("estudiantes"), F.count("_lost").alias("desertores"))
            .withColumn("tasa", F.col("desertores") / F.col("estudiantes")))


def dropout_definitions(dim_student: DataFrame, fact_dropout: DataFrame, fact_enrollment: DataFrame,
                        fact_attendance: DataFrame, fact_exam: DataFrame, anio: int | None = None) -> DataFrame:
    """Per student and entry year: dropout by three definitions, as of a year.

    Loss of standing, loss within two years of entry, and a year without
    attendance, course or exam sign-ups.  The year is by default the last with
    attendance; students who enter later are left out.  A student's loss years
    are a short list and activity is one row per student, so no join repeats
    students.
    """
    year = F.lit(anio) if anio is not None else fact_attendance.agg(F.max("anio_academico")).scalar()
    losses = (fact_dropout.where(F.col("anio_academico") <= year).groupBy("alumno_id")
              .agg(F.collect_set("anio_academico").alias("_losses")))
    active = (fact_attendance.select("alumno_id", "anio_academico")
              .union(fact_enrollment.select("alumno_id", F.year("fecha_inscripcion")))
              .union(fact_exam.select("alumno_id", F.year("fecha_mesa_examen")))
              .where(F.col("anio_academico") == year).select("alumno_id").distinct().withColumn("_active", F.lit(1)))
    students = dim_student.where(F.col("anio_ingreso") <= year).select("alumno_id", "anio_ingreso").distinct()
    early = F.arrays_overlap("_losses", F.array(F.col("anio_ingreso"), F.col("anio_ingreso") + 1))
    return students.join(losses, "alumno_id", "left").join(active, "alumno_id", "left").select(
        "alumno_id", F.col("anio_ingreso").cast("int").alias("anio_ingreso"),
        flag(F.col("_losses").isNotNull()).alias("perdida_regularidad"),
        flag(F.col("_active").isNull()).alias("inactividad"),
        flag(F.coalesce(early, F.lit(False))).alias("desercion_temprana"))


def dropout_label_panel(spine: DataFrame, fact_dropout: DataFrame) -> DataFrame:
    """Per spine row: dropout that year, and in the next observed year."""
    drops = (fact_dropout.select("alumno_id", "anio_academico").distinct()
             .withColumn("_d", F.lit(1)))
    j = spine.join(drops, ["alumno_id", "anio_academico"], "left")
    now = F.coalesce(F.col("_d"), F.lit(0))
    return j.select("alumno_id", "anio_academico", "time_step",
                    now.cast("int").alias("dropout_en_anio"),
                    F.lead(now).over(student_window()).cast("int").alias("dropout_next_year"))


def enrolment_gaps(spine: DataFrame) -> DataFrame:
    """Spine years followed by at least one missing year."""
    nxt = F.lead("anio_academico").over(student_window())
    s = spine.select("alumno_id", "anio_academico", nxt.alias("anio_siguiente"))
    return (s.where(F.col("anio_siguiente") > F.col("anio_academico") + 1)
            .select("alumno_id", "anio_academico", F.col("anio_siguiente").cast("int"),
                    (F.col("anio_siguiente") - F.col("anio_academico") - 1).cast("int")
                    .alias("anios_sin_actividad")))


def course_year_outcomes(fact_academic: DataFrame) -> DataFrame:
    """Per course and year: evaluations, students, outcomes, pass rate and
    mean grade.  Partial aggregation and the (course, year, student)
    exchange of the distinct count spread the dominant course over tasks."""
    f = fact_academic.where(F.col("anio_academico").isNotNull()
                            & F.col("elemento_id").isNotNull())
    g = f.groupBy("elemento_id", "anio_academico").agg(
        F.count(F.lit(1)).alias("evaluaciones"),
        F.count_distinct("alumno_id").alias("estudiantes"),
        F.sum("aprobado_flag").cast("long").alias("aprobadas"),
        F.sum("reprobado_flag").cast("long").alias("reprobadas"),
        F.sum("ausente_flag").cast("long").alias("ausentes"),
        F.avg(lenient_number("nota")).alias("promedio_nota"))
    decided = F.col("aprobadas") + F.col("reprobadas")
    return g.select("elemento_id", F.col("anio_academico").cast("int"), "evaluaciones",
                    "estudiantes", "aprobadas", "reprobadas", "ausentes",
                    F.try_divide(F.col("aprobadas").cast("double"), decided.cast("double"))
                    .alias("tasa_aprobacion"), "promedio_nota")


def status_transition_counts(alumnos_hist_calidad: DataFrame) -> DataFrame:
    """How often each status follows another for the same student id."""
    h = alumnos_hist_calidad.where(F.col("alumno").isNotNull() & F.col("fecha").isNotNull())
    order = ["fecha", "calidad", "motivo_calidad"]
    # Pairs are found per student and day and stitched across days, so one
    # id with very many changes is spread over tasks.
    pairs = bucketed_transitions(h, "alumno", order, F.to_date("fecha"), "calidad",
                                 "calidad_desde", "calidad_hasta")
    return (pairs.groupBy("calidad_desde", "calidad_hasta")
            .agg(F.count(F.lit(1)).alias("transiciones")))


def _first_dropout_offsets(dim_student: DataFrame, fact_dropout: DataFrame) -> DataFrame:
    members = (dim_student.where(F.col("anio_ingreso").isNotNull())
               .select("anio_ingreso", "alumno_id").distinct())
    first = fact_dropout.groupBy("alumno_id").agg(F.min("anio_academico").alias("_first"))
    return (members.join(first, "alumno_id", "left")
            .select(F.col("anio_ingreso").alias("cohorte"), "alumno_id",
                    (F.col("_first") - F.col("anio_ingreso")).alias("offset")))


def cohort_survival_curve(dim_student: DataFrame, fact_dropout: DataFrame,
                          horizon: int = SURVIVAL_HORIZON) -> DataFrame:
    """Per cohort and k = 0..horizon: members not yet lost to dropout."""
    per_offset = (_first_dropout_offsets(dim_student, fact_dropout)
                  .groupBy("cohorte", "offset").agg(F.count(F.lit(1)).alias("n")))
    ks = per_offset.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("k"))
    g = ks.groupBy("cohorte", "k").agg(
        F.sum("n").alias("estudiantes"),
        F.sum(F.when(F.col("offset") <= F.col("k"), F.col("n")).otherwise(0))
        .alias("desertores_acum"))
    return g.select(F.col("cohorte").cast("int"), F.col("k").cast("int"),
                    F.col("estudiantes").cast("long"), F.col("desertores_acum").cast("long"),
                    (1 - F.col("desertores_acum") / F.col("estudiantes")).alias("supervivencia"))


def course_dropout_association(dim_student: DataFrame, fact_academic: DataFrame,
                               fact_dropout: DataFrame,
                               window: int = ENTRY_DROPOUT_WINDOW) -> DataFrame:
    """Per course: students evaluated in it in their entry year, and how
    many of them lost standing in the entry year or the next."""
    entry = (dim_student.where(F.col("anio_ingreso").isNotNull())
             .select("alumno_id", "anio_ingreso").distinct())
    ev = (fact_academic.where(F.col("anio_academico").isNotNull()
                              & F.col("elemento_id").isNotNull())
          .select("elemento_id", "alumno_id", F.col("anio_academico").alias("anio_ingreso"))
          .distinct())
    pairs = ev.join(entry, ["alumno_id", "anio_ingreso"], "inner")
    drops = fact_dropout.select("alumno_id", F.col("anio_academico").alias("_y"))
    dropped = (entry.join(drops, "alumno_id", "inner")
               .where(F.col("_y").between(F.col("anio_ingreso"), F.col("anio_ingreso") + window))
               .select("alumno_id", "anio_ingreso").distinct()
               .withColumn("_dropped", F.lit(True)))
    j = pairs.join(dropped, ["alumno_id", "anio_ingreso"], "left")
    g = j.groupBy("elemento_id").agg(
        F.count_distinct("alumno_id").alias("estudiantes"),
        F.count_distinct(F.when(F.col("_dropped"), F.col("alumno_id"))).alias("desertores"))
    return g.select("elemento_id", "estudiantes", "desertores",
                    (F.col("desertores") / F.col("estudiantes")).alias("tasa"))


def student_year_median_grade(fact_academic: DataFrame) -> DataFrame:
    """Per student and year: the exact median of parsable grades.

    ``median`` keeps one count per distinct value, so its buffer grows with
    the distinct grades of a group, not with its rows.
    """
    f = (fact_academic.where(F.col("anio_academico").isNotNull())
         .select("alumno_id", "anio_academico", lenient_number("nota").alias("g")))
    return f.groupBy("alumno_id", "anio_academico").agg(
        F.median("g").alias("mediana_nota"), F.count("g").alias("n_notas"))


def student_year_signups(fact_course: DataFrame) -> DataFrame:
    """Per student and calendar year of sign-up: sign-ups, distinct courses,
    first and last sign-up time."""
    f = fact_course.where(F.col("fecha_inscripcion").isNotNull())
    return (f.groupBy("alumno_id", F.year("fecha_inscripcion").cast("int").alias("anio"))
            .agg(F.count(F.lit(1)).alias("inscripciones"),
                 F.count_distinct("elemento_id").alias("materias"),
                 F.min("fecha_inscripcion").alias("primera"),
                 F.max("fecha_inscripcion").alias("ultima")))


def year_to_year_retention(spine: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Per programme and year: active students and how many are active the
    next year; years before the last spine year only."""
    prog = (dim_student.where(F.col("propuesta_id").isNotNull())
            .select("alumno_id", "propuesta_id").distinct())
    sp = spine.select("alumno_id", "anio_academico")
    members = sp.join(prog, "alumno_id", "inner")
    nxt = sp.select("alumno_id", (F.col("anio_academico") - 1).alias("anio_academico"),
                    F.lit(1).alias("_next"))
    last_year = sp.agg(F.max("anio_academico")).scalar()
    j = (members.where(F.col("anio_academico") < last_year)
         .join(nxt, ["alumno_id", "anio_academico"], "left"))
    g = j.groupBy("propuesta_id", "anio_academico").agg(
        F.count_distinct("alumno_id").alias("activos"),
        F.count_distinct(F.when(F.col("_next") == 1, F.col("alumno_id")))
        .alias("activos_siguiente"))
    return g.select("propuesta_id", F.col("anio_academico").cast("int"), "activos",
                    "activos_siguiente",
                    (F.col("activos_siguiente") / F.col("activos")).alias("tasa_retencion"))


def program_year_dropout_rate(spine: DataFrame, fact_dropout: DataFrame,
                              dim_student: DataFrame) -> DataFrame:
    """Per programme and academic year: active students (a spine row that
    year), how many of them lost standing that year, and the rate."""
    prog = (dim_student.where(F.col("propuesta_id").isNotNull())
            .select("alumno_id", "propuesta_id").distinct())
    active = spine.select("alumno_id", "anio_academico").join(prog, "alumno_id", "inner")
    drops = (fact_dropout.where(F.col("anio_academico").isNotNull())
             .select("alumno_id", "anio_academico").distinct().withColumn("_d", F.lit(1)))
    j = active.join(drops, ["alumno_id", "anio_academico"], "left")
    g = j.groupBy("propuesta_id", "anio_academico").agg(
        F.count_distinct("alumno_id").alias("activos"),
        F.count_distinct(F.when(F.col("_d") == 1, F.col("alumno_id"))).alias("desertores"))
    return g.select("propuesta_id", F.col("anio_academico").cast("int"), "activos",
                    "desertores", (F.col("desertores") / F.col("activos")).alias("tasa_desercion"))


def course_grade_quantiles_approx(fact_academic: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per course: exact grade count and sketch quartiles (rank error at
    most n/accuracy).  The sketch merges map-side, so the dominant course
    is summarised in every task before one merge."""
    f = (fact_academic.select("elemento_id", lenient_number("nota").alias("g"))
         .where(F.col("g").isNotNull()))
    q = F.percentile_approx("g", list(QUARTILES), accuracy)
    g = f.groupBy("elemento_id").agg(F.count("g").alias("n_notas"), q.alias("_q"))
    return g.select("elemento_id", "n_notas", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def distinct_students_per_course_approx(fact_academic: DataFrame,
                                        log_entries: int = DISTINCT_LOG_ENTRIES) -> DataFrame:
    """Per course and year: a theta-sketch count of distinct students, exact for small groups."""
    f = fact_academic.where(F.col("anio_academico").isNotNull())
    return (f.groupBy("elemento_id", F.col("anio_academico").cast("int").alias("anio_academico"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("alumno_id", log_entries)).alias("estudiantes_aprox")))


# ------------------------------------------------------------ reference SQL
# DuckDB statements of each analysis (see aularisk.plans.sqlref).  The two
# sketch-based analyses have none: their results are defined by error bounds.

GRADE_TEXT_PROFILE_SQL = register("grade_text_profile", f"""
SELECT nota, count(*) AS n_rows, {strict_sql("nota")} AS strict_value,
       {lenient_sql("nota")} AS lenient_value
FROM historia_academica WHERE nota IS NOT NULL GROUP BY nota
""")

CENSUS_CURRENT_PER_PERSON_SQL = register("census_current_per_person", f"""
SELECT * FROM census WHERE fecha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY persona
                           ORDER BY fecha DESC, {census_tie_order(())}) = 1
""")

STUDENT_YEAR_SPINE_SQL = register("student_year_spine", """
SELECT alumno_id, CAST(anio_academico AS INTEGER) AS anio_academico,
       CAST(row_number() OVER (PARTITION BY alumno_id ORDER BY anio_academico) AS INTEGER)
         AS time_step,
       CAST(count(*) OVER (PARTITION BY alumno_id) AS INTEGER) AS n_steps,
       CASE WHEN anio_academico = max(anio_academico) OVER (PARTITION BY alumno_id)
            THEN 1 ELSE 0 END AS es_ultimo
FROM (SELECT alumno_id, anio_academico FROM fact_academic_performance
      UNION SELECT alumno_id, anio_academico FROM fact_reinscription
      UNION SELECT alumno_id, anio_academico FROM fact_dropout)
WHERE alumno_id IS NOT NULL AND anio_academico IS NOT NULL
""")

DROPOUT_LABEL_PANEL_SQL = register("dropout_label_panel", """
SELECT s.alumno_id, s.anio_academico, s.time_step,
       CASE WHEN d.alumno_id IS NULL THEN 0 ELSE 1 END AS dropout_en_anio,
       CAST(lead(CASE WHEN d.alumno_id IS NULL THEN 0 ELSE 1 END)
            OVER (PARTITION BY s.alumno_id ORDER BY s.anio_academico) AS INTEGER)
         AS dropout_next_year
FROM student_year_spine s
LEFT JOIN (SELECT DISTINCT alumno_id, anio_academico FROM fact_dropout) d
  ON d.alumno_id = s.alumno_id AND d.anio_academico = s.anio_academico
""")

ENROLMENT_GAPS_SQL = register("enrolment_gaps", """
SELECT alumno_id, anio_academico, anio_siguiente,
       CAST(anio_siguiente - anio_academico - 1 AS INTEGER) AS anios_sin_actividad
FROM (SELECT alumno_id, anio_academico,
             lead(anio_academico) OVER (PARTITION BY alumno_id ORDER BY anio_academico)
               AS anio_siguiente
      FROM student_year_spine)
WHERE anio_siguiente > anio_academico + 1
""")

COURSE_YEAR_OUTCOMES_SQL = register("course_year_outcomes", f"""
SELECT elemento_id, anio_academico, count(*) AS evaluaciones,
       count(DISTINCT alumno_id) AS estudiantes,
       CAST(sum(aprobado_flag) AS BIGINT) AS aprobadas,
       CAST(sum(reprobado_flag) AS BIGINT) AS reprobadas,
       CAST(sum(ausente_flag) AS BIGINT) AS ausentes,
       CAST(sum(aprobado_flag) AS DOUBLE)
         / nullif(sum(aprobado_flag) + sum(reprobado_flag), 0) AS tasa_aprobacion,
       avg({lenient_sql("nota")}) AS promedio_nota
FROM fact_academic_performance
WHERE anio_academico IS NOT NULL AND elemento_id IS NOT NULL
GROUP BY elemento_id, anio_academico
""")

STATUS_TRANSITION_COUNTS_SQL = register("status_transition_counts", """
SELECT calidad_desde, calidad_hasta, count(*) AS transiciones
FROM (SELECT lag(calidad) OVER w AS calidad_desde, calidad AS calidad_hasta,
             row_number() OVER w AS rn
      FROM alumnos_hist_calidad WHERE alumno IS NOT NULL AND fecha IS NOT NULL
      WINDOW w AS (PARTITION BY alumno ORDER BY fecha, calidad NULLS FIRST,
                   motivo_calidad NULLS FIRST))
WHERE rn > 1 GROUP BY calidad_desde, calidad_hasta
""")

register("cohort_members", """
SELECT m.cohorte, m.alumno_id, f.first_drop - m.cohorte AS offset_years
FROM (SELECT DISTINCT anio_ingreso AS cohorte, alumno_id FROM dim_student
      WHERE anio_ingreso IS NOT NULL) m
LEFT JOIN (SELECT alumno_id, min(anio_academico) AS first_drop FROM fact_dropout
           GROUP BY alumno_id) f ON f.alumno_id = m.alumno_id
""")

COHORT_SURVIVAL_CURVE_SQL = register("cohort_survival_curve", """
SELECT CAST(m.cohorte AS INTEGER) AS cohorte, CAST(k.k AS INTEGER) AS k,
       count(*) AS estudiantes,
       count(*) FILTER (WHERE m.offset_years <= k.k) AS desertores_acum,
       1 - count(*) FILTER (WHERE m.offset_years <= k.k) / count(*) AS supervivencia
FROM cohort_members m, range(0, 11) k(k)
GROUP BY m.cohorte, k.k
""")

COURSE_DROPOUT_ASSOCIATION_SQL = register("course_dropout_association", """
WITH entry AS (SELECT DISTINCT alumno_id, anio_ingreso FROM dim_student
               WHERE anio_ingreso IS NOT NULL),
pairs AS (SELECT DISTINCT f.elemento_id, f.alumno_id, e.anio_ingreso
          FROM fact_academic_performance f
          JOIN entry e ON e.alumno_id = f.alumno_id AND e.anio_ingreso = f.anio_academico
          WHERE f.elemento_id IS NOT NULL),
dropped AS (SELECT DISTINCT e.alumno_id, e.anio_ingreso FROM entry e
            JOIN fact_dropout d ON d.alumno_id = e.alumno_id
            WHERE d.anio_academico BETWEEN e.anio_ingreso AND e.anio_ingreso + 1)
SELECT p.elemento_id, count(DISTINCT p.alumno_id) AS estudiantes,
       count(DISTINCT CASE WHEN d.alumno_id IS NOT NULL THEN p.alumno_id END) AS desertores,
       count(DISTINCT CASE WHEN d.alumno_id IS NOT NULL THEN p.alumno_id END)
         / count(DISTINCT p.alumno_id) AS tasa
FROM pairs p LEFT JOIN dropped d
  ON d.alumno_id = p.alumno_id AND d.anio_ingreso = p.anio_ingreso
GROUP BY p.elemento_id
""")

STUDENT_YEAR_MEDIAN_GRADE_SQL = register("student_year_median_grade", f"""
SELECT alumno_id, anio_academico, median(g) AS mediana_nota, count(g) AS n_notas
FROM (SELECT alumno_id, anio_academico, {lenient_sql("nota")} AS g
      FROM fact_academic_performance WHERE anio_academico IS NOT NULL)
GROUP BY alumno_id, anio_academico
""")

STUDENT_YEAR_SIGNUPS_SQL = register("student_year_signups", """
SELECT alumno_id, CAST(year(fecha_inscripcion) AS INTEGER) AS anio, count(*) AS inscripciones,
       count(DISTINCT elemento_id) AS materias, min(fecha_inscripcion) AS primera,
       max(fecha_inscripcion) AS ultima
FROM fact_course_enrollment WHERE fecha_inscripcion IS NOT NULL
GROUP BY alumno_id, year(fecha_inscripcion)
""")

YEAR_TO_YEAR_RETENTION_SQL = register("year_to_year_retention", """
WITH members AS (SELECT DISTINCT p.propuesta_id, s.anio_academico, s.alumno_id
                 FROM student_year_spine s
                 JOIN (SELECT DISTINCT alumno_id, propuesta_id FROM dim_student
                       WHERE propuesta_id IS NOT NULL) p ON p.alumno_id = s.alumno_id)
SELECT m.propuesta_id, m.anio_academico, count(*) AS activos,
       count(n.alumno_id) AS activos_siguiente, count(n.alumno_id) / count(*) AS tasa_retencion
FROM members m
LEFT JOIN student_year_spine n
  ON n.alumno_id = m.alumno_id AND n.anio_academico = m.anio_academico + 1
WHERE m.anio_academico < (SELECT max(anio_academico) FROM student_year_spine)
GROUP BY m.propuesta_id, m.anio_academico
""")

PROGRAM_YEAR_DROPOUT_RATE_SQL = register("program_year_dropout_rate", """
SELECT a.propuesta_id, a.anio_academico, count(DISTINCT a.alumno_id) AS activos,
       count(DISTINCT CASE WHEN d.alumno_id IS NOT NULL THEN a.alumno_id END) AS desertores,
       count(DISTINCT CASE WHEN d.alumno_id IS NOT NULL THEN a.alumno_id END)
         / count(DISTINCT a.alumno_id) AS tasa_desercion
FROM (SELECT DISTINCT s.alumno_id, s.anio_academico, p.propuesta_id
      FROM student_year_spine s
      JOIN (SELECT DISTINCT alumno_id, propuesta_id FROM dim_student
            WHERE propuesta_id IS NOT NULL) p ON p.alumno_id = s.alumno_id) a
LEFT JOIN (SELECT DISTINCT alumno_id, anio_academico FROM fact_dropout
           WHERE anio_academico IS NOT NULL) d
  ON d.alumno_id = a.alumno_id AND d.anio_academico = a.anio_academico
GROUP BY a.propuesta_id, a.anio_academico
""")

ORPHAN_KEY_AUDIT_SQL = register("orphan_key_audit", " UNION ALL ".join(
    f"SELECT '{f}' AS fact, count(*) AS filas, "
    f"count(*) FILTER (WHERE alumno_id NOT IN (SELECT alumno_id FROM dim_student)) "
    f"AS filas_huerfanas FROM {f}"
    for f in ("fact_course_enrollment", "fact_academic_performance",
              "fact_exam_inscription", "fact_attendance", "fact_reinscription",
              "fact_dropout", "fact_student_status_history")))

RAW_DUPLICATE_AUDIT_SQL = register("raw_duplicate_audit", " UNION ALL ".join(
    f"SELECT '{t}' AS tabla, (SELECT count(*) FROM {t}) AS filas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS filas_distintas, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS filas_repetidas"
    for t in ("students", "personas", "elementos", "historia_academica", "academic",
              "attendance", "census", "perdida_regularidades", "alumnos_hist_calidad",
              "exam_inscriptions", "course_inscriptions", "reinscripciones")))
