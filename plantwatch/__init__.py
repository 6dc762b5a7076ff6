"""plantwatch: equipment sensor-failure analytics on Apache Spark.

The package turns landed sensor logs, a sensor-to-equipment map and equipment
records into typed silver tables and a day-partitioned gold star schema, then
answers failure questions over it.  Everything is expressed with the Spark
DataFrame API and built-in functions so Catalyst plans it and it runs the same
on a laptop or a cluster.

Subpackages:

* ``sources``   -- readers for landed raw inputs and table readers/writers.
* ``functions`` -- ``Column -> Column`` cleaning and typing expressions.
* ``operators`` -- reusable DataFrame operators (bounded joins, skew-safe
  ranking, time-ordered scans, sessions).
* ``plans``     -- the table builds, refresh jobs and analyses.
* ``streaming`` -- Structured Streaming versions of the fact load and the
  event-time reports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
