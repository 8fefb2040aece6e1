"""Raw student-record extracts stored as Parquet, one table per name.

An extract folder holds ``<name>.parquet`` (a file or a folder of files) for
each table below, every row tagged with the ``source_db`` it came from.
Timestamps arrive without a zone; they are read as session-zone timestamps
(the library pins the session zone to UTC, so wall-clock values are kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = (
    "students", "personas", "elementos", "historia_academica", "academic",
    "attendance", "census", "perdida_regularidades", "alumnos_hist_calidad",
    "exam_inscriptions", "course_inscriptions", "reinscripciones",
)

# Columns each table must carry; others pass through untouched.
REQUIRED_COLUMNS = {
    "students": ("alumno", "persona", "propuesta", "see_institucion",
                 "fecha_ingreso", "resultado_asp", "source_db"),
    "personas": ("persona", "fecha_nacimiento", "source_db"),
    "elementos": ("elemento", "materia_codigo", "materia_nombre", "source_db"),
    "historia_academica": ("alumno", "elemento", "fecha", "nota", "resultado",
                           "anio_academico", "source_db"),
    "academic": ("alumno", "anio_academico", "nota_cursada", "fecha_nota",
                 "source_db"),
    "attendance": ("alumno", "anio_academico", "porc_asistencia", "source_db"),
    "census": ("persona", "fecha", "source_db"),
    "perdida_regularidades": ("perdida_regularidad", "alumno", "anio_academico",
                              "fecha", "source_db"),
    "alumnos_hist_calidad": ("alumno", "fecha", "calidad", "source_db"),
    "exam_inscriptions": ("alumno", "elemento_id", "fecha_mesa_examen",
                          "source_db"),
    "course_inscriptions": ("alumno", "elemento_id", "fecha_inscripcion",
                            "source_db"),
    "reinscripciones": ("alumno", "anio_academico", "fecha_reinscripcion",
                        "source_db"),
}


def normalize_types(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as session timestamps; keep the rest."""
    cols = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast("timestamp").alias(f.name))
            changed = True
        else:
            cols.append(F.col(f.name))
    return df.select(*cols) if changed else df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw extract table, with its required columns checked."""
    df = normalize_types(spark.read.parquet(table_path(folder, name)))
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return df


class RawTables:
    """Lazy access to the raw extract tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw_table(self.spark, self.folder, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return self[name]
