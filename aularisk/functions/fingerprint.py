"""Row fingerprints for de-duplicating re-read history rows.

The fingerprint is the lower-case hex SHA-1 of the UTF-8 text that joins the
source name and a fixed list of fields with '|'.  Each field is written as
plain text (integers in decimal, dates as yyyy-mm-dd, text unchanged); NULL,
integer 0 and the empty string all write as ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The history fields a fingerprint covers, in order, after the source name.
HISTORY_FINGERPRINT_FIELDS = (
    "persona", "alumno", "elemento", "elemento_revision", "instancia", "fecha",
    "id_acta", "folio", "renglon", "evaluacion", "comision",
    "actividad_codigo", "nota", "resultado",
)


def fingerprint_part(c: Column, dtype: T.DataType) -> Column:
    """One field as fingerprint text."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(c.cast("string"))
    if isinstance(dtype, T.DateType):
        return F.coalesce(c.cast("string"), F.lit(""))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    if isinstance(dtype, T.DecimalType):
        return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(c.cast("string"))
    return F.coalesce(c.cast("string"), F.lit(""))


def fingerprint(df: DataFrame, source_col: str = "source_db",
                fields: tuple[str, ...] = HISTORY_FINGERPRINT_FIELDS) -> Column:
    """SHA-1 fingerprint column over ``source_col`` and ``fields``.

    A field missing from ``df`` fingerprints as empty text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(F.col(source_col).cast("string"), F.lit(""))]
    for name in fields:
        if name in types:
            parts.append(fingerprint_part(F.col(name), types[name]))
        else:
            parts.append(F.lit(""))
    return F.sha1(F.concat_ws("|", *parts).cast("binary"))
