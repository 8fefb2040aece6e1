"""Reusable DataFrame operators; column names are arguments."""

from aularisk.operators.flags import (
    classify_by_pattern, flag, flag_in, risk_tier, rule_score, weighted_score)
from aularisk.operators.filters import in_or_null, latest_period, optional_filters
from aularisk.operators.windows import (
    bucketed_row_number, bucketed_transitions, dedup_on_key, latest_per_key, student_window)
from aularisk.operators.aggregates import bounded_histogram

__all__ = [
    "classify_by_pattern", "flag", "flag_in", "risk_tier", "rule_score",
    "weighted_score", "in_or_null", "latest_period", "optional_filters",
    "bucketed_row_number", "bucketed_transitions", "dedup_on_key", "latest_per_key",
    "student_window", "bounded_histogram",
]
