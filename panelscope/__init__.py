"""panelscope: provider-network dashboard reports built as Spark DataFrame jobs.

The package turns appointment, schedule, roster and subscriber tables into
dashboard-ready reports: each provider's market share per city and per type
over short and long trailing windows, and a weekly operations scorecard.

Subpackages:

* ``sources``   -- table schemas, typed readers and table writers.
* ``functions`` -- ``Column`` builders (week labels, null-safe shares, keys).
* ``operators`` -- reusable DataFrame-to-DataFrame steps with no domain names.
* ``plans``     -- the models and reports themselves.
* ``streaming`` -- Structured Streaming jobs that keep the weekly metrics and
  the current-bookings table up to date as events arrive.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
