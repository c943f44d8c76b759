"""Multi-step jobs that write tables: cleaning, quality report, dashboard export, refresh, merges."""
