"""Business labels derived from lead and history columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.schema import (
    BUCKET_LABELS,
    FAST_RESPONSE_HOURS,
    FUNNEL_STAGES,
    RESPONSE_BUCKETS,
    SPEED_AFTER,
    SPEED_FAST,
    SPEED_SLOW,
    SPEED_WITHIN,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(_col(c)))


def canonical_stage(stage_order: Column | str = "stage_order", stages=FUNNEL_STAGES) -> Column:
    """The funnel's stage name for a 1-based stage_order; NULL outside the funnel."""
    names = F.array(*[F.lit(s) for s in stages])
    so = _col(stage_order).cast("int")
    return F.when((so >= 1) & (so <= len(stages)), F.element_at(names, so))


def funnel_position(stage: Column | str, stages=FUNNEL_STAGES) -> Column:
    """1-based position of a stage name in the funnel, 0 when it is none of them."""
    names = F.array(*[F.lit(s) for s in stages])
    return F.coalesce(F.array_position(names, _col(stage)).cast("int"), F.lit(0))


def response_bucket(hours: Column | str = "response_hours", buckets=RESPONSE_BUCKETS) -> Column:
    """Response-time band with inclusive upper bounds; NULL hours give NULL.

    ``buckets`` is a sequence of (label, upper bound), the last bound being None.
    """
    h = _col(hours)
    expr = None
    for label, upper in buckets:
        if upper is None:
            expr = expr.when(h.isNotNull(), F.lit(label))
        elif expr is None:
            expr = F.when(h <= upper, F.lit(label))
        else:
            expr = expr.when(h <= upper, F.lit(label))
    return expr


def bucket_order(bucket: Column | str = "response_bucket") -> Column:
    """Display position 1-4 of a response band, 0 for NULL or an unknown label."""
    return funnel_position(bucket, BUCKET_LABELS)


def is_fast(hours: Column | str = "response_hours", threshold=FAST_RESPONSE_HOURS) -> Column:
    """Contacted within the target; NULL hours are not fast."""
    return F.coalesce(_col(hours) <= threshold, F.lit(False))


def speed_within_after(hours: Column | str = "response_hours", threshold=FAST_RESPONSE_HOURS) -> Column:
    return F.when(is_fast(hours, threshold), F.lit(SPEED_WITHIN)).otherwise(F.lit(SPEED_AFTER))


def speed_fast_slow(hours: Column | str = "response_hours", threshold=FAST_RESPONSE_HOURS) -> Column:
    return F.when(is_fast(hours, threshold), F.lit(SPEED_FAST)).otherwise(F.lit(SPEED_SLOW))


def month_label(d: Column | str = "date_created") -> Column:
    """English month label such as 'Jan 2024'."""
    return F.date_format(_col(d), "MMM yyyy")


def quarter_label(month_num: Column | str = "month_num") -> Column:
    """'Q1' to 'Q4' from a month number; NULL without one."""
    m = _col(month_num).cast("int")
    return F.concat(F.lit("Q"), (F.floor((m - 1) / 3) + 1).cast("int").cast("string"))
