"""solarfleet: fleet analytics for solar inverters and batteries on Apache Spark.

Raw device messages become telemetry, a site and device registry, alerts, command
state, dashboards, access audits and weekly reports -- computed for the whole fleet
in one Spark plan rather than one device at a time.

Layout:
  sources/    readers for the stored tables, the landed message log and log lines
  functions/  Column-expression helpers (battery maths, time text, ordering)
  operators/  DataFrame -> DataFrame operators, one module per domain
  plans/      runnable jobs and queries: read tables from a folder, run operators,
              write snapshots and side outputs
  streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
