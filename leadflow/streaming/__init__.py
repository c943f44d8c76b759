"""Continuously maintained funnel tables over streams of stage-history rows and lead snapshots."""

from leadflow.streaming.alerts import response_breaches, start_response_alerts, with_owner
from leadflow.streaming.jobs import (
    read_history_stream,
    read_leads_stream,
    run_until_caught_up,
    start_funnel_reach,
    start_lead_upserts,
    start_monthly_lead_counts,
    start_stage_entries_by_day,
)

__all__ = [
    "read_history_stream",
    "read_leads_stream",
    "response_breaches",
    "run_until_caught_up",
    "start_funnel_reach",
    "start_lead_upserts",
    "start_monthly_lead_counts",
    "start_response_alerts",
    "start_stage_entries_by_day",
    "with_owner",
]
