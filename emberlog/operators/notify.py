"""Alert notification analytics: receivers, incidents and notification times.

Receivers are matched on the labels alerts actually carry (``CRITICAL``,
``SECURITY_EVENT``). An incident groups one (receiver, alert type,
service)'s alerts until a gap of more than the resolve timeout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# First match wins: (receiver, group wait s, repeat interval s, condition).
RECEIVERS = [
    ("critical-alerts", 10, 3600, ("severity", "CRITICAL")),
    ("security-alerts", 0, 14400, ("alert_type", "SECURITY_EVENT")),
]
DEFAULT_RECEIVER = ("default", 30, 14400)
RESOLVE_TIMEOUT_MS = 300_000
GROUP = ["receiver", "alert_type", "service_name"]


def route_alerts(alerts: DataFrame) -> DataFrame:
    """Add ``receiver``, ``group_wait_s`` and ``repeat_interval_s``."""
    name = wait = repeat = None
    for receiver, w, r, (col, value) in RECEIVERS:
        cond = F.col(col) == F.lit(value)
        if name is None:
            name, wait, repeat = (F.when(cond, F.lit(receiver)), F.when(cond, F.lit(w)),
                                  F.when(cond, F.lit(r)))
        else:
            name, wait, repeat = (name.when(cond, F.lit(receiver)), wait.when(cond, F.lit(w)),
                                  repeat.when(cond, F.lit(r)))
    d_name, d_wait, d_repeat = DEFAULT_RECEIVER
    return alerts.select("*", name.otherwise(F.lit(d_name)).alias("receiver"),
                         wait.otherwise(F.lit(d_wait)).cast("int").alias("group_wait_s"),
                         repeat.otherwise(F.lit(d_repeat)).cast("int").alias("repeat_interval_s"))


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Verbatim re-deliveries share an alert id; keep one of each."""
    return alerts.dropDuplicates(["alert_id"])


def group_incidents(alerts: DataFrame, timeout_ms: int = RESOLVE_TIMEOUT_MS) -> DataFrame:
    """One row per incident: alerts of a group closer than the timeout to the
    previous one belong together; the incident resolves a timeout after its
    last alert."""
    routed = route_alerts(distinct_alerts(alerts))
    order = Window.partitionBy(*GROUP).orderBy("triggered_at", "alert_id")
    prev = F.lag("triggered_at").over(order)
    starts = routed.withColumn(
        "_new", F.when(prev.isNull() | (F.col("triggered_at") - prev > timeout_ms), 1).otherwise(0))
    numbered = starts.withColumn(
        "_incident", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*GROUP, "_incident").agg(
        F.min("triggered_at").alias("first_at"), F.max("triggered_at").alias("last_at"),
        (F.max("triggered_at") + F.lit(timeout_ms)).alias("resolved_at"),
        F.count_distinct("alert_id").alias("alerts"),
        F.min("window_start").alias("span_start"), F.max("window_end").alias("span_end"),
        F.max("error_rate").alias("max_error_rate"),
        F.max(F.col("severity") == "CRITICAL").alias("any_critical"),
        F.max("group_wait_s").alias("group_wait_s"),
        F.max("repeat_interval_s").alias("repeat_interval_s")).drop("_incident")


def notification_times(incidents: DataFrame) -> DataFrame:
    """First notice a group wait after the incident starts, then one per
    repeat interval while it fires; the first notice is always sent."""
    first = F.col("first_at") + F.col("group_wait_s").cast("bigint") * 1000
    step = F.col("repeat_interval_s").cast("bigint") * 1000
    times = F.sequence(first, F.greatest(first, F.col("resolved_at")), step)
    out = incidents.select(*GROUP, "first_at", F.posexplode(times).alias("_i", "notify_at"))
    return out.select(*GROUP, "first_at", "notify_at", (F.col("_i") + 1).cast("int")
                      .alias("notice_no"))
