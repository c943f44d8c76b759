"""leadflow: CRM lead-funnel analytics on Spark.

Cleans and audits a CRM lead export and its stage-transition history, then
computes channel performance, response-speed effects, funnel drop-off, trends,
deal-value tiers and the datasets behind a sales dashboard, as DataFrame
operators that scale with the cluster.
"""

__version__ = "0.1.0"
