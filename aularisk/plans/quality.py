"""Data-quality audits over the raw and silver layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_TABLES = ("fact_course_enrollment", "fact_academic_performance",
               "fact_exam_inscription", "fact_attendance", "fact_reinscription",
               "fact_dropout", "fact_student_status_history")


#: The column that should name one row of each dimension.
DIMENSION_KEYS = {
    "dim_periodo": "anio_academico", "dim_propuesta": "propuesta_id", "dim_facultad": "facultad_id",
    "dim_plan_version": "plan_version_id", "dim_elemento": "elemento_id", "dim_instancia": "instancia_id",
    "dim_ubicacion": "ubicacion_id", "dim_persona": "persona_id", "dim_census": "persona_id",
    "dim_student": "alumno_id",
}


def dimension_key_audit(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Per dimension: rows, and rows whose key is missing or shared, which multiply joined facts.

    Counted from the number of rows per key, so a key with many rows is reduced
    within each task.  An empty dimension has a row of zeros.
    """
    parts = []
    for name, key in DIMENSION_KEYS.items():
        n, known = F.col("n"), F.col("key").isNotNull()
        keys = dimensions[name].groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        total = {"filas": F.sum("n"), "claves": F.count("key"),
                 "claves_repetidas": F.count_if(known & (n > 1)),
                 "filas_repetidas": F.sum(F.when(known & (n > 1), n)),
                 "filas_sin_clave": F.sum(F.when(~known, n)), "max_filas": F.max(F.when(known, n))}
        parts.append(keys.agg(F.lit(name).alias("dimension"), *[
            F.coalesce(x, F.lit(0)).cast("long").alias(c) for c, x in total.items()]))
    return reduce(DataFrame.unionByName, parts)


def orphan_key_audit(dim_student: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact: rows, and rows whose student id is not in dim_student.

    Each fact is first reduced to a row count per student id (map-side, so
    an id holding many rows costs nothing extra), then those counts meet
    the distinct known ids in a left join without row multiplication.
    """
    ids = (dim_student.select("alumno_id").where(F.col("alumno_id").isNotNull()).distinct()
           .withColumn("_known", F.lit(1)))
    parts = []
    for name in FACT_TABLES:
        per_id = facts[name].groupBy("alumno_id").agg(F.count(F.lit(1)).alias("_n"))
        f = per_id.join(ids, "alumno_id", "left")
        parts.append(f.agg(F.lit(name).alias("fact"),
                           F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("filas"),
                           F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))),
                                      F.lit(0)).cast("long").alias("filas_huerfanas")))
    return reduce(DataFrame.unionByName, parts)


def raw_duplicate_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows (all columns, NULLs equal) and
    repeated rows."""
    parts = []
    for name, df in tables.items():
        # Group by every column: each group is one distinct row, its count
        # the copies.  Rows are dealt first, so no task holds the distinct rows of a whole scan.
        groups = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(name).alias("tabla"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("filas"),
            F.count(F.lit(1)).alias("filas_distintas"))
            .withColumn("filas_repetidas", F.col("filas") - F.col("filas_distintas")))
    return reduce(DataFrame.unionByName, parts)
