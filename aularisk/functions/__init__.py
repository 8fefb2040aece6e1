"""Column expressions: each function takes and returns ``Column`` objects."""

from aularisk.functions.calendar import (
    academic_term, academic_year_of, calendar_flags, date_names, date_parts,
    period_end, period_label, period_start, year_diff)
from aularisk.functions.fingerprint import fingerprint, fingerprint_part
from aularisk.functions.grades import digits_to_id, lenient_number, strict_number
from aularisk.functions.numeric import ratio, round_ratio

__all__ = [
    "academic_term", "academic_year_of", "calendar_flags", "date_names",
    "date_parts", "period_end", "period_label", "period_start", "year_diff",
    "fingerprint", "fingerprint_part", "digits_to_id", "lenient_number",
    "strict_number", "ratio", "round_ratio",
]
