"""Small raw tables built in tests, with the extracts' own schemas."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from aularisk.sources.raw import RAW_TABLES, normalize_types, read_raw_table

AS_OF = dt.date(2026, 6, 1)


def _typed(v, dtype):
    if v is not None and isinstance(dtype, T.DecimalType):
        return decimal.Decimal(str(v))
    return v


class FakeRaw(dict):
    """Raw tables: the given rows, every other table empty."""

    def __init__(self, spark: SparkSession, schema_dir: str, **tables: list[dict]):
        super().__init__()
        for name in RAW_TABLES:
            schema = read_raw_table(spark, schema_dir, name).schema
            rows = [tuple(_typed(r.get(f.name), f.dataType) for f in schema.fields)
                    for r in tables.get(name, [])]
            self[name] = normalize_types(spark.createDataFrame(rows, schema))


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    return [tuple(r) for r in df.select(*cols).collect()]


def student(alumno: int, **kw) -> dict:
    base = dict(alumno=alumno, persona=alumno + 1000, propuesta=1, propuesta_nombre="Prog",
                plan_version_id=1, see_institucion="Facultad A", see_institucion_p="U",
                see_provincia="Mendoza", fecha_ingreso=dt.date(2018, 3, 1),
                resultado_asp="A", source_db="acad_main")
    base.update(kw)
    return base


def evaluation(alumno: int, year: int, resultado: str, nota: str | None = None, **kw) -> dict:
    base = dict(alumno=alumno, persona=alumno + 1000, elemento=kw.pop("elemento", 1),
                fecha=dt.date(year, 6, 1), nota=nota, resultado=resultado, tipo="EXAMEN",
                anio_academico=year, source_db="acad_main", folio=kw.pop("folio", 1),
                renglon=kw.pop("renglon", None))
    base.update(kw)
    return base


def dropout(alumno: int, year: int, event: int, **kw) -> dict:
    base = dict(perdida_regularidad=event, alumno=alumno, anio_academico=year,
                fecha=dt.date(year, 12, 1), source_db="acad_main")
    base.update(kw)
    return base
