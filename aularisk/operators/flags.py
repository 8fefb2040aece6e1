"""0/1 flags, pattern classes, scores and risk tiers as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_in(c: Column | str, codes: Iterable[str]) -> Column:
    """1 if the value is one of ``codes`` (exact comparison), else 0."""
    return flag(_col(c).isin(list(codes)))


def classify_by_pattern(c: Column | str, rules: Sequence[tuple[str, str]],
                        default: str) -> Column:
    """Label of the first rule whose substring the text contains.

    Matching is exact: case-, accent- and space-sensitive.
    """
    c = _col(c)
    expr = None
    for needle, label in rules:
        cond = c.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def weighted_score(weights: Mapping[str, float], digits: int = 2) -> Column:
    """Sum of weight x value with NULL read as 0, rounded, uncapped."""
    total = None
    for name, w in weights.items():
        term = F.coalesce(F.col(name).cast("double"), F.lit(0.0)) * F.lit(float(w))
        total = term if total is None else total + term
    return F.round(total, digits)


def rule_score(rules: Sequence[tuple[Column, int]]) -> Column:
    """Sum of the points of every rule that holds."""
    total = F.lit(0)
    for cond, points in rules:
        total = total + F.when(cond, F.lit(points)).otherwise(F.lit(0))
    return total


# Fixed tier rules of the risk reports: pass rate and mean attendance.
HIGH_RISK_RATE, HIGH_RISK_ATTENDANCE = 0.3, 50
MEDIUM_RISK_RATE, MEDIUM_RISK_ATTENDANCE = 0.6, 70
TIER_ORDER = ("Alto", "Medio", "Bajo")


def risk_tier(rate: Column | str, attendance: Column | str) -> Column:
    """'Alto', 'Medio' or 'Bajo'.  A comparison with NULL is false, so
    missing attendance never raises a tier."""
    r, a = _col(rate), _col(attendance)
    high = F.coalesce(r < HIGH_RISK_RATE, F.lit(False)) | F.coalesce(a < HIGH_RISK_ATTENDANCE, F.lit(False))
    medium = F.coalesce(r < MEDIUM_RISK_RATE, F.lit(False)) | F.coalesce(a < MEDIUM_RISK_ATTENDANCE, F.lit(False))
    return F.when(high, "Alto").when(medium, "Medio").otherwise("Bajo")


def tier_rank(c: Column | str) -> Column:
    """Sort key that puts tiers in the order Alto, Medio, Bajo."""
    c = _col(c)
    return F.when(c == "Alto", 1).when(c == "Medio", 2).when(c == "Bajo", 3).otherwise(4)
