"""portolan: DataFrame jobs for epidemic time series, property-sale cleaning and
installment-loan reporting, written for Spark's planner.

Layout:

- ``sources``: table loading with declared schemas, and sinks (typed tables, staged
  tables, views, versioned outputs).
- ``functions``: column expressions (text-to-integer parsing, percentages, calendar-month
  arithmetic, address splitting, case-insensitive matching).
- ``operators``: reusable DataFrame operators (latest version per key, de-duplication,
  peer filling, gap runs, month series, isotonic fit).
- ``plans``: the reports and jobs, each a ``(spark, data_dir) -> DataFrame`` function
  backed by a pure ``DataFrame -> DataFrame`` core.
- ``streaming``: Structured Streaming versions of the ingest and running totals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
