"""fleetwise: fleet and delivery analytics on Apache Spark.

The package turns a carrier's raw exports (trucks, drivers, routes, loads,
trips, tracking events, utilization and driver metrics, fuel purchases,
repairs and safety incidents) into executive KPIs, truck performance tiers,
rule-based delay risk, unit economics, service levels and BI datasets.

Every report is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per report and can prune, push down and pick join
strategies itself.

Layout:

* ``sources``   - declared schemas, table loading, stored (merged) tables.
* ``functions`` - column expressions: exact rounding, strict time parsing,
  label normalization.
* ``operators`` - reusable table operations: typing and de-duplicating the
  raw feeds, current-state merges, validation, graph relaxation.
* ``plans``     - the reports themselves, grouped by business area.
* ``streaming`` - Structured Streaming jobs over the tracking and fuel feeds.
* ``jobs``      - one entry point per report taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
