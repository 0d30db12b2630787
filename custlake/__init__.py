"""custlake: customer and order analytics as Spark DataFrame and SQL jobs.

The package is organised by what a data team touches:

- ``functions``: column expressions shared by every job (date text parsing,
  text clean-up, time arithmetic that never depends on the session time zone).
- ``sources``: stored tables under ``root/db/schema/table``: read, create,
  overwrite with a staged swap, append, inventory, declared-schema extraction.
- ``operators``: the data work itself: the customer-order summary, data
  quality rules, current-state and change-feed merges, customer profiles,
  analytics, marketing attribution, sketches and models.
- ``plans``: session views and scopes, multi-step SQL jobs (run all, run by
  name, run as one script), the daily unified-customer job and incremental
  table merges.
- ``streaming``: Structured Streaming versions of click ingest, hourly click
  counts and the customer change feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
