"""Column expressions shared by the operators: exact measures and business labels."""

from leadflow.functions.labels import (
    bucket_order,
    canonical_stage,
    funnel_position,
    month_label,
    quarter_label,
    response_bucket,
    speed_fast_slow,
    speed_within_after,
    title_case,
)
from leadflow.functions.measures import (
    exact_ratio,
    flag_sum,
    mean_hours,
    mean_value,
    revenue0,
    won_count,
)

__all__ = [
    "bucket_order",
    "canonical_stage",
    "exact_ratio",
    "flag_sum",
    "funnel_position",
    "mean_hours",
    "mean_value",
    "month_label",
    "quarter_label",
    "response_bucket",
    "revenue0",
    "speed_fast_slow",
    "speed_within_after",
    "title_case",
    "won_count",
]
