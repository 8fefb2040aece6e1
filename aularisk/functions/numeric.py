"""Ratios and exact rounding.

Rates over counts are rounded with integer arithmetic, half up, so the
result does not depend on how an engine prints or rounds binary doubles:
``round(scale * num / den, d)`` is ``((2 * num * scale * 10^d + den) div
(2 * den)) / 10^d`` for non-negative counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_ratio(num: Column | str, den: Column | str, digits: int,
                scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up to ``digits`` places, exactly.

    Both arguments must be non-negative integer counts.  NULL if den is 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    factor = scale * 10 ** digits
    numerator = F.lit(2 * factor).cast("long") * n + d
    quotient = F.call_function("div", numerator, F.lit(2).cast("long") * d)
    return F.when(d != 0, quotient.cast("double") / F.lit(float(10 ** digits)))
