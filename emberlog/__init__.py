"""emberlog: telemetry log analytics on Spark.

Ingests JSON and OTLP log events, validates and enriches them once,
flags anomalies and security events, routes them to hot, cold and
dead-letter outputs, and computes per-service alerts, five-minute
feature payloads, a partitioned logs table with RED rollups, and
monitoring analytics over metric samples and fired alerts.

Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so the same code serves batch jobs and
Structured Streaming queries.
"""

__version__ = "0.1.0"
