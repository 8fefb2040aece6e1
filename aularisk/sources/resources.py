"""The raw-layer resources: what each source table becomes when loaded.

Each resource reads one extract table from every source, shapes it, and is
either replaced on each load or appended past a per-source cursor mark.
``first_load`` gives what a first full load stores, computed directly from
an extract, which is what the silver layer reads when no warehouse is kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aularisk.functions.fingerprint import HISTORY_FINGERPRINT_FIELDS, fingerprint
from aularisk.functions.grades import strict_number
from aularisk.operators.filters import in_or_null
from aularisk.operators.windows import dedup_on_key, latest_per_key
from aularisk.plans.sqlref import fingerprint_sql, register, strict_sql

# The first load reads everything after this mark, unless a backfill
# start date is given.
DEFAULT_START = dt.date(1900, 1, 1)
# Application results that count as admitted (NULL: no application).
ADMITTED_RESULTS = ("A", "P")


def _identity(df: DataFrame) -> DataFrame:
    return df


def _students(df: DataFrame) -> DataFrame:
    return df.where(in_or_null("resultado_asp", ADMITTED_RESULTS)).drop("resultado_asp")


def _academic(df: DataFrame) -> DataFrame:
    cols = [strict_number("nota_cursada").alias("nota_cursada") if c == "nota_cursada"
            else F.col(c) for c in df.columns]
    return df.where(F.col("anio_academico").isNotNull()).select(*cols)


def _dropout(df: DataFrame) -> DataFrame:
    return df.select("alumno", "anio_academico", F.col("fecha").alias("fecha_dropout"),
                     "source_db")


def _census(df: DataFrame) -> DataFrame:
    # The newest survey per person and source; an undated survey counts as
    # the newest (and is then dropped by the cursor filter).
    return latest_per_key(df, ["source_db", "persona"],
                          [F.col("fecha").isNull(), F.col("fecha")])


# Types pinned on history rows, whatever a source's view reports.
HISTORY_TYPE_HINTS = {
    "dwh_pk": "string", "nro_resolucion": "string", "nro_resolucion_descripcion": "string",
    "reconocimiento_nro_tramite": "string", "reconocimiento_nro_tramite_original": "string",
    "reconocimiento_tipo_tramite": "string", "reconocimiento_act": "string", "nua": "string",
    "fecha_vigencia": "date",
}


#: The full history view, which all sources' rows are stored as.
HISTORY_SCHEMA = T.StructType([
    T.StructField("alumno", T.LongType()), T.StructField("persona", T.LongType()),
    T.StructField("elemento", T.LongType()), T.StructField("elemento_revision", T.LongType()),
    T.StructField("instancia", T.LongType()), T.StructField("fecha", T.DateType()),
    T.StructField("id_acta", T.LongType()), T.StructField("folio", T.LongType()),
    T.StructField("renglon", T.LongType()), T.StructField("evaluacion", T.LongType()),
    T.StructField("comision", T.LongType()), T.StructField("actividad_codigo", T.StringType()),
    T.StructField("nota", T.StringType()), T.StructField("nota_descripcion", T.StringType()),
    T.StructField("resultado", T.StringType()),
    T.StructField("resultado_descripcion", T.StringType()),
    T.StructField("tipo", T.StringType()), T.StructField("origen", T.StringType()),
    T.StructField("periodo_lectivo", T.LongType()), T.StructField("plan_version", T.LongType()),
    T.StructField("anio_academico", T.IntegerType()), T.StructField("creditos", T.IntegerType()),
    T.StructField("pct_asistencia", T.DecimalType(38, 9)),
    T.StructField("nro_resolucion", T.StringType()), T.StructField("fecha_vigencia", T.DateType()),
    T.StructField("nua", T.StringType()), T.StructField("observaciones", T.StringType()),
    T.StructField("source_db", T.StringType()),
])


#: History columns that later layers read, besides those of the fingerprint.
#: In the table they stand before the others, so leaving the others out doesn't
#: change which of the rows with one fingerprint is the smallest.
HISTORY_USED = (
    *HISTORY_FINGERPRINT_FIELDS, "nota_descripcion", "resultado_descripcion", "tipo", "origen",
    "periodo_lectivo", "plan_version", "anio_academico", "creditos", "pct_asistencia", "source_db",
)


def apply_type_hints(df: DataFrame, hints: dict[str, str]) -> DataFrame:
    """Cast the hinted columns a frame has; others keep their types."""
    cols = [F.col(c).cast(hints[c]).alias(c) if c in hints else F.col(c) for c in df.columns]
    return df.select(*cols)


def align_cursor_type(df: DataFrame, col: str, kind: str) -> DataFrame:
    """Give a cursor column a type that keeps all its detail.

    A date becomes midnight where marks are timestamps, and text becomes the
    resource's type.  A timestamp stays one even where marks are dates: cut to
    its day, later rows of the mark's day would never load.  NULL stays NULL.
    """
    target = "timestamp" if kind == "timestamp" else "date"
    current = dict(df.dtypes).get(col)
    if current is None or current == target or current.startswith("timestamp"):
        return df
    return df.withColumn(col, F.col(col).cast(target))


@dataclass(frozen=True)
class Resource:
    """How one raw table is loaded.

    name:        raw-layer table name
    table:       extract table read from each source
    mode:        'replace' (rewritten every load) or 'append' (cursor)
    cursor:      cursor column of the shaped rows (append only)
    cursor_kind: 'date' or 'timestamp'
    shape:       per-source shaping applied before the cursor filter
    key:         fingerprint column that stored rows must not repeat
    fallback:    extract table to read when ``table`` fails for a source
    optional:    a failing source is reported and skipped
    schema:      what every source's rows are stored as, also where a view has less
    used:        the columns that later layers read, where they are fewer than the table's
    """

    name: str
    table: str
    mode: str
    shape: Callable[[DataFrame], DataFrame] = _identity
    cursor: str | None = None
    cursor_kind: str | None = None
    key: str | None = None
    fallback: str | None = None
    optional: bool = False
    hints: tuple = ()
    used: tuple[str, ...] = ()
    schema: T.StructType | None = None

    def complete(self, df: DataFrame) -> DataFrame:
        """One source's extract with all columns of the table's schema, in its types.

        What the source lacks is NULL.  The cursor keeps its detail, and columns
        beyond the schema stay.
        """
        if self.schema is None:
            return df
        have = dict(df.dtypes)
        known = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in have
                 else F.col(f.name) if f.name == self.cursor or have[f.name] == f.dataType.simpleString()
                 else F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
        return df.select(*known, *[c for c in df.columns if c not in self.schema.fieldNames()])

    def prepare(self, df: DataFrame) -> DataFrame:
        """Shape one source's extract and align its cursor's type."""
        df = self.shape(df)
        if self.cursor is not None:
            df = align_cursor_type(df, self.cursor, self.cursor_kind)
        return apply_type_hints(df, dict(self.hints)) if self.hints else df

    def start_mark(self, backfill: str | None = None):
        """The mark of a first load: the valid ISO date or time given, else 1900-01-01."""
        start = dt.datetime.combine(DEFAULT_START, dt.time())
        if backfill:
            try:
                start = dt.datetime.fromisoformat(str(backfill))
            except ValueError:
                pass
        return start if self.cursor_kind == "timestamp" else start.date()

    def after_mark(self, df: DataFrame, mark) -> DataFrame:
        """Rows whose cursor is non-NULL and strictly after ``mark``.

        The literal is typed like the cursor, so the predicate reaches the
        Parquet or JDBC scan.
        """
        c = F.col(self.cursor)
        lit = F.lit(mark).cast("timestamp" if isinstance(mark, dt.datetime) else "date")
        return df.where(c.isNotNull() & (c > lit))

    def with_key(self, df: DataFrame) -> DataFrame:
        if self.key is None:
            return df
        return df.withColumn(self.key, fingerprint(df))

    def first_load(self, extract: DataFrame, backfill: str | None = None) -> DataFrame:
        """What a first full load stores from a multi-source ``extract``.

        Shaping and cursor marks are per source: ``source_db`` is part of
        every per-source key, so one pass over all sources is equivalent.
        """
        df = self.prepare(extract)
        if self.mode == "append":
            df = self.after_mark(df, self.start_mark(backfill))
        if self.key is not None:
            df = dedup_on_key(self.with_key(df), self.key)
        return df


RESOURCES: dict[str, Resource] = {r.name: r for r in (
    Resource("students", "students", "replace", shape=_students),
    Resource("personas", "personas", "replace"),
    Resource("elementos", "elementos", "replace"),
    Resource("attendance", "attendance", "replace"),
    Resource("historia_academica", "historia_academica", "append",
             cursor="fecha", cursor_kind="date", key="dwh_pk",
             fallback="historia_academica_basica", optional=True,
             hints=tuple(HISTORY_TYPE_HINTS.items()), used=HISTORY_USED,
             schema=HISTORY_SCHEMA),
    Resource("academic", "academic", "append", shape=_academic,
             cursor="fecha_nota", cursor_kind="date"),
    Resource("census", "census", "append", shape=_census,
             cursor="fecha", cursor_kind="date"),
    Resource("dropout", "perdida_regularidades", "append", shape=_dropout,
             cursor="fecha_dropout", cursor_kind="date"),
    Resource("perdida_regularidades", "perdida_regularidades", "append",
             cursor="fecha", cursor_kind="date"),
    Resource("alumnos_hist_calidad", "alumnos_hist_calidad", "append",
             cursor="fecha", cursor_kind="timestamp"),
    Resource("exam_inscriptions", "exam_inscriptions", "append",
             cursor="fecha_mesa_examen", cursor_kind="date", optional=True),
    Resource("course_inscriptions", "course_inscriptions", "append",
             cursor="fecha_inscripcion", cursor_kind="timestamp"),
    Resource("reinscripciones", "reinscripciones", "append",
             cursor="fecha_reinscripcion", cursor_kind="timestamp"),
)}


def resource(name: str) -> Resource:
    return RESOURCES[name]


# ------------------------------------------------------------ reference SQL
# What a first full load stores, per raw-layer table, over the raw extracts.

_HISTORY_PARTS = [("persona", "long"), ("alumno", "long"), ("elemento", "long"),
                  ("elemento_revision", "long"), ("instancia", "long"), ("fecha", "date"),
                  ("id_acta", "long"), ("folio", "long"), ("renglon", "long"),
                  ("evaluacion", "long"), ("comision", "long"),
                  ("actividad_codigo", "text"), ("nota", "text"), ("resultado", "text")]

# Rows sharing a fingerprint: the smallest over all columns, NULLs first.
_HISTORY_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "alumno", "persona", "elemento", "elemento_revision", "instancia", "fecha", "id_acta",
    "folio", "renglon", "evaluacion", "comision", "actividad_codigo", "nota",
    "nota_descripcion", "resultado", "resultado_descripcion", "tipo", "origen",
    "periodo_lectivo", "plan_version", "anio_academico", "creditos", "pct_asistencia",
    "nro_resolucion", "fecha_vigencia", "nua", "observaciones", "source_db"))

LANDED_STUDENTS_SQL = register("landed_students", """
SELECT * EXCLUDE (resultado_asp) FROM students
WHERE resultado_asp IS NULL OR resultado_asp IN ('A', 'P')
""")

LANDED_HISTORIA_SQL = register("landed_historia", f"""
SELECT * FROM (
  SELECT *, {fingerprint_sql("source_db", _HISTORY_PARTS)} AS dwh_pk
  FROM historia_academica WHERE fecha > DATE '1900-01-01')
QUALIFY row_number() OVER (PARTITION BY dwh_pk ORDER BY {_HISTORY_ORDER}) = 1
""")

HISTORY_BY_FINGERPRINT_SQL = register("history_by_fingerprint", f"""
SELECT * FROM (
  SELECT *, {fingerprint_sql("source_db", _HISTORY_PARTS)} AS dwh_pk FROM historia_academica)
QUALIFY row_number() OVER (PARTITION BY dwh_pk ORDER BY {_HISTORY_ORDER}) = 1
""")

LANDED_ACADEMIC_SQL = register("landed_academic", f"""
SELECT * REPLACE ({strict_sql("nota_cursada")} AS nota_cursada) FROM academic
WHERE anio_academico IS NOT NULL AND fecha_nota > DATE '1900-01-01'
""")

# Census columns after the person key, in table order.
CENSUS_FIELDS = (
    "fecha", "estado_civil", "estado_civil_desc", "union_pareja", "cantidad_hijos",
    "situacion_padre", "situacion_madre", "cobertura_salud", "tipo_vivienda",
    "tipo_vivienda_desc", "vive_con", "periodo_lectivo_calle", "periodo_lectivo_numero",
    "periodo_lectivo_departamento", "periodo_lectivo_departamento_desc",
    "periodo_lectivo_localidad", "periodo_lectivo_localidad_desc", "periodo_lectivo_barrio",
    "periodo_lectivo_codigo_postal", "procedencia_calle", "procedencia_numero",
    "procedencia_departamento", "procedencia_departamento_desc", "procedencia_localidad",
    "procedencia_localidad_desc", "procedencia_barrio", "procedencia_codigo_postal",
    "trabajo_existe", "trabajo_existe_desc", "trabajo_hora_sem", "beca",
    "costeos_estudios_familiar", "costeos_estudios_plan_social", "costeos_estudios_trabajo",
    "costeos_estudios_beca", "costeos_estudios_otro", "costeos_estudios_descripcion",
    "tecnologia_int_casa", "tecnologia_pc_casa", "tecnologia_int_movil", "deportes",
    "disc_auditiva", "disc_visual", "disc_motora", "disc_otra", "otra_descripcion",
    "nivel_estudio", "nivel_estudio_desc", "institucion", "institucion_desc",
    "institucion_otra", "colegio", "colegio_desc", "colegio_otra", "source_db")


def census_tie_order(keys: tuple[str, ...]) -> str:
    """Among surveys of equal date, the largest row wins (NULLs smallest)."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in CENSUS_FIELDS if c not in keys)


LANDED_CENSUS_SQL = register("landed_census", f"""
SELECT * FROM (
  SELECT * FROM census
  QUALIFY row_number() OVER (PARTITION BY source_db, persona
                             ORDER BY fecha IS NULL DESC, fecha DESC NULLS LAST,
                                      {census_tie_order(("source_db",))}) = 1)
WHERE fecha > DATE '1900-01-01'
""")

LANDED_DROPOUT_SQL = register("landed_dropout", """
SELECT alumno, anio_academico, fecha AS fecha_dropout, source_db
FROM perdida_regularidades WHERE fecha > DATE '1900-01-01'
""")

LANDED_PERDIDA_SQL = register("landed_perdida", """
SELECT * FROM perdida_regularidades WHERE fecha > DATE '1900-01-01'
""")

LANDED_STATUS_SQL = register("landed_status", """
SELECT * FROM alumnos_hist_calidad WHERE fecha > TIMESTAMP '1900-01-01 00:00:00'
""")

LANDED_EXAMS_SQL = register("landed_exams", """
SELECT * FROM exam_inscriptions WHERE fecha_mesa_examen > DATE '1900-01-01'
""")

LANDED_COURSES_SQL = register("landed_courses", """
SELECT * FROM course_inscriptions WHERE fecha_inscripcion > TIMESTAMP '1900-01-01 00:00:00'
""")

LANDED_REINSCRIPTIONS_SQL = register("landed_reinscriptions", """
SELECT * FROM reinscripciones WHERE fecha_reinscripcion > TIMESTAMP '1900-01-01 00:00:00'
""")

LOAD_MARKS_SQL = register("load_marks", """
SELECT 'historia_academica' AS resource, source_db, max(fecha) AS mark_date,
       CAST(NULL AS TIMESTAMP) AS mark_ts FROM landed_historia GROUP BY source_db
UNION ALL SELECT 'academic', source_db, max(fecha_nota), NULL FROM landed_academic GROUP BY source_db
UNION ALL SELECT 'census', source_db, max(fecha), NULL FROM landed_census GROUP BY source_db
UNION ALL SELECT 'dropout', source_db, max(fecha_dropout), NULL FROM landed_dropout GROUP BY source_db
UNION ALL SELECT 'perdida_regularidades', source_db, max(fecha), NULL FROM landed_perdida
          GROUP BY source_db
UNION ALL SELECT 'alumnos_hist_calidad', source_db, NULL, max(fecha) FROM landed_status
          GROUP BY source_db
UNION ALL SELECT 'exam_inscriptions', source_db, max(fecha_mesa_examen), NULL FROM landed_exams
          GROUP BY source_db
UNION ALL SELECT 'course_inscriptions', source_db, NULL, max(fecha_inscripcion)
          FROM landed_courses GROUP BY source_db
UNION ALL SELECT 'reinscripciones', source_db, NULL, max(fecha_reinscripcion)
          FROM landed_reinscriptions GROUP BY source_db
""")
