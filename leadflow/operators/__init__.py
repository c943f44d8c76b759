"""DataFrame-to-DataFrame operators of the lead funnel analysis."""
