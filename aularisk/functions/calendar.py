"""Calendar expressions for an academic year that starts in March.

Term 1 runs March to July and term 2 the rest of the year; January and
February belong to the academic year that began the March before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First month of the academic year and the last month of its first term.
YEAR_START_MONTH = 3
FIRST_TERM_LAST_MONTH = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def academic_year_of(d: Column | str, start_month: int = YEAR_START_MONTH) -> Column:
    """The academic year a date falls in."""
    d = _col(d)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def academic_term(d: Column | str, start_month: int = YEAR_START_MONTH,
                  first_term_last: int = FIRST_TERM_LAST_MONTH) -> Column:
    """1 for March-July, 2 for the other months."""
    m = F.month(_col(d))
    return F.when(m.between(start_month, first_term_last), 1).otherwise(2)


def period_start(year: Column | str, start_month: int = YEAR_START_MONTH) -> Column:
    """First day of academic year ``year``: March 1."""
    y = _col(year).cast("int")
    return F.make_date(y, F.lit(start_month), F.lit(1))


def period_end(year: Column | str) -> Column:
    """Last day of academic year ``year``: February 28 of the next year.

    Always the 28th, leap years included, as the warehouse has always done.
    """
    y = _col(year).cast("int")
    return F.make_date(y + 1, F.lit(2), F.lit(28))


def period_label(year: Column | str) -> Column:
    """Text such as '2023-2024'."""
    y = _col(year).cast("int")
    return F.concat_ws("-", y.cast("string"), (y + 1).cast("string"))


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed between two dates (not full years)."""
    return F.year(_col(end)) - F.year(_col(start))


def date_parts(d: Column | str) -> dict[str, Column]:
    """Year, month, day, quarter, ISO week and weekday (Sunday = 0)."""
    d = _col(d)
    return {
        "anio": F.year(d),
        "mes": F.month(d),
        "dia": F.dayofmonth(d),
        "trimestre": F.quarter(d),
        "semana_anio": F.weekofyear(d),
        "dia_semana": F.dayofweek(d) - 1,
    }


def date_names(d: Column | str) -> dict[str, Column]:
    """Full English day and month names."""
    d = _col(d)
    return {"nombre_dia": F.date_format(d, "EEEE"),
            "nombre_mes": F.date_format(d, "MMMM")}


def calendar_flags(d: Column | str) -> dict[str, Column]:
    """Weekend, first day of month and last day of month."""
    d = _col(d)
    return {
        "es_fin_de_semana": F.dayofweek(d).isin(1, 7),
        "es_primer_dia_mes": F.dayofmonth(d) == 1,
        "es_ultimo_dia_mes": d == F.last_day(d),
    }
