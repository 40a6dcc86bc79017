"""Streaming notification job over the fired-alert stream.

Alerts are de-duplicated by id, routed to a receiver, and grouped into
incidents with a session window: an incident closes once no alert of its
(receiver, type, service) arrived for the resolve timeout. Each closed
incident is written once, with its notification schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.operators import notify as N
from emberlog.session import partitions_by_cores


def incident_rows(alerts: DataFrame, delay: str = "10 minutes",
                  timeout_ms: int = N.RESOLVE_TIMEOUT_MS) -> DataFrame:
    timed = (alerts.withColumn("event_time", F.timestamp_millis("triggered_at"))
             .withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(["alert_id"]))
    routed = N.route_alerts(timed)
    gap = f"{timeout_ms // 1000} seconds"
    grouped = routed.groupBy(*N.GROUP, "group_wait_s", "repeat_interval_s",
                             F.session_window("event_time", gap).alias("s")).agg(
        F.min("triggered_at").alias("first_at"), F.max("triggered_at").alias("last_at"),
        F.count(F.lit(1)).alias("alerts"), F.max("error_rate").alias("max_error_rate"),
        F.max(F.col("severity") == "CRITICAL").alias("any_critical"))
    return grouped.select(*N.GROUP, "first_at", "last_at",
                          (F.col("last_at") + F.lit(timeout_ms)).alias("resolved_at"),
                          "alerts", "max_error_rate", "any_critical", "group_wait_s",
                          "repeat_interval_s")


def start_notification_job(alerts: DataFrame, incidents_path: str, notices_path: str,
                           checkpoint: str, trigger: dict | None = None,
                           delay: str = "10 minutes"):
    """Write closed incidents and their notices; a replayed batch replaces
    its own output folder, so no notice is written twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.drop("group_wait_s", "repeat_interval_s").write.mode("overwrite")
         .parquet(f"{incidents_path.rstrip('/')}/batch={batch_id}"))
        (N.notification_times(batch).write.mode("overwrite")
         .parquet(f"{notices_path.rstrip('/')}/batch={batch_id}"))
        batch.unpersist()

    query = (incident_rows(alerts, delay).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).outputMode("append"))
    with partitions_by_cores(alerts.sparkSession):
        return query.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
