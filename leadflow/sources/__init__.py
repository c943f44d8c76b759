"""Reading the lead export and stage history, loading files with validation, and writing outputs."""

from leadflow.sources.tables import (
    read_funnel_stages,
    read_history_files,
    read_lead_sources,
    read_leads,
    read_raw_leads,
    read_response_buckets,
    read_stage_history,
    table_path,
)

__all__ = [
    "read_funnel_stages",
    "read_history_files",
    "read_lead_sources",
    "read_leads",
    "read_raw_leads",
    "read_response_buckets",
    "read_stage_history",
    "table_path",
]
