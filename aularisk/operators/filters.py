"""Report filters and row selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def optional_filters(df: DataFrame, lo: int | None = None, hi: int | None = None,
                     programs: Sequence[str] | None = None,
                     faculties: Sequence[str] | None = None,
                     cohort_col: str = "cohorte",
                     program_col: str = "propuesta_nombre",
                     faculty_col: str = "facultad_nombre") -> DataFrame:
    """Inclusive cohort range and two exact-name lists, ANDed.

    A missing bound, or a list that is None or empty, applies no filter.
    """
    if lo is not None:
        df = df.where(F.col(cohort_col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(cohort_col) <= F.lit(hi))
    if programs:
        df = df.where(F.col(program_col).isin(list(programs)))
    if faculties:
        df = df.where(F.col(faculty_col).isin(list(faculties)))
    return df


def in_or_null(c: Column | str, values: Sequence[str]) -> Column:
    """Keep listed values and NULLs (so unmatched outer-join rows survive)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.isin(list(values))


def latest_period(df: DataFrame, col: str, among: DataFrame | None = None) -> DataFrame:
    """Rows holding the largest ``col`` of the table, or of ``among``.

    The maximum is an uncorrelated scalar subquery: Spark computes it once
    with a partial aggregate and filters with the value.
    """
    latest = (df if among is None else among).agg(F.max(col)).scalar()
    return df.where(F.col(col) == latest)
