"""Flow metrics for work items on Spark.

From a log of card status changes (a batch table or a stream), compute
throughput, cycle time, work in progress, aging work, service-level
attainment and forecasts, and store them as Parquet tables and a JSON
report. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans, prunes and pushes down
the work and the same code runs on a laptop or a large cluster.
"""

from flowmetrics.model import DEFAULT_WORKFLOW, EVENT_COLUMNS, EVENT_SCHEMA, Workflow

__all__ = ["DEFAULT_WORKFLOW", "EVENT_COLUMNS", "EVENT_SCHEMA", "Workflow"]
