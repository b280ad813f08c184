"""clickflow: batch and streaming analytics for app-event logs, web traffic logs
and word streams, written as plain Spark DataFrame jobs.

Layout:

* ``functions``  column expressions (Java-style trim and split, strict number and
  time parsing, epoch-millisecond windows, text formats, a random-suffix UDF).
* ``operators``  DataFrame -> DataFrame building blocks (parsers with quarantine,
  skew-safe running aggregates, sliding windows, top-N, lateness rules,
  rule-based partitioning, per-partition enrichment).
* ``sources`` / ``sinks``  text, CSV, table, JDBC, topic and key-value connectors.
* ``plans``      the end-to-end jobs, one function per report, each taking the
  raw tables as DataFrames.
* ``streaming``  the same jobs driven by Structured Streaming with checkpoints.
"""

__all__ = ["session"]
