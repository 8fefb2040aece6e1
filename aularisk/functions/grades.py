"""Reading grades and ids that arrive as free text.

Grades come as integers, ``7.50``, ``7,5``, ``7.``, padded values and words.
Two readings exist: a strict one used when loading course evaluations, and a
lenient one used by every mart.  Both are plain regular-expression guards in
front of a cast, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict: one or more ASCII digits, optionally a point and more digits.
STRICT_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]*)?\z"
# Lenient (after trimming spaces): optional sign, digits, optional point with
# digits, at least one digit anywhere ('.5', '-3', '7.').
LENIENT_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(c: Column | str, dtype: str = "decimal(38,9)") -> Column:
    """The number a grade text spells strictly, else NULL.

    '7', '7.', '7.50' read as numbers; '.5', '-3', ' 7', '7,5' and words do not.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_NUMBER_PATTERN), c.try_cast(dtype))


def lenient_number(c: Column | str) -> Column:
    """The grade as a double after trimming spaces, else NULL.

    Accepts an optional sign and a leading point ('.5', '-3', ' 8 ');
    rejects decimal commas and words.  The guard also keeps out forms a bare
    cast would accept, such as '7d' or 'NaN'.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(LENIENT_NUMBER_PATTERN), t.try_cast("double"))


def digits_to_id(c: Column | str) -> Column:
    """Text (or a number) made of digits after trimming, as a long id."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("long"))
