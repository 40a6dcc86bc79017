"""One-minute alert counters and the four alert rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.config import AlertThresholds
from emberlog.functions.time import window_start_ms

ERROR_SEVERITIES = ["ERROR", "CRITICAL", "FATAL"]
ALERT_COLUMNS = ["alert_id", "service_name", "alert_type", "severity", "message",
                 "window_start", "window_end", "error_rate", "event_count", "triggered_at"]


def is_error(severity: Column) -> Column:
    """Upper-cased ERROR, CRITICAL or FATAL; a NULL severity counts as INFO."""
    return F.coalesce(F.upper(severity).isin(*ERROR_SEVERITIES), F.lit(False))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def counter_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        _count_if(is_error(F.col("severity"))).alias("errors"),
        _count_if(F.col("is_security_flag")).alias("security_events"),
        _count_if(F.col("f_connection_failure")).alias("connection_failures"),
        _count_if(F.col("f_has_gc_event")).alias("gc_events"),
    ]


def alert_counters(hot: DataFrame, window_sec: int = 60) -> DataFrame:
    """Per (service, epoch-aligned window): n, errors, security events,
    connection failures, GC events and the error rate."""
    size = window_sec * 1000
    keyed = hot.withColumn("window_start", window_start_ms(F.col("event_time"), window_sec))
    return (keyed.groupBy("service_name", "window_start").agg(*counter_aggregates())
            .select("service_name", "window_start",
                    (F.col("window_start") + F.lit(size)).alias("window_end"),
                    "n", "errors", "security_events", "connection_failures", "gc_events",
                    (F.col("errors") / F.col("n")).alias("error_rate")))


def alert_id(service: Column, alert_type: Column, window_start: Column) -> Column:
    """Deterministic id: equal across reruns, unique per (service, type, window)."""
    return F.md5(F.concat_ws("|", service, alert_type, window_start.cast("string")))


def threshold_alerts(counters: DataFrame, triggered_at: Column,
                     th: AlertThresholds = AlertThresholds()) -> DataFrame:
    """Zero to four alerts per window, with severity, message and stable id."""
    window_text = F.concat(F.lit(" for service '"), F.col("service_name"), F.lit("' in window ["),
                           F.col("window_start").cast("string"), F.lit(", "),
                           F.col("window_end").cast("string"), F.lit("]"))
    rate_head = F.concat(F.lit("Error rate "), F.format_string("%.2f", F.col("error_rate") * 100),
                         F.lit("% exceeds threshold "),
                         F.lit(f"{th.error_rate * 100:.2f}"), F.lit("%"))
    rules = [
        ("ERROR_RATE_THRESHOLD", F.col("error_rate") > F.lit(th.error_rate), rate_head),
        ("SECURITY_EVENT", F.col("security_events") > F.lit(th.security_events),
         F.concat(F.col("security_events").cast("string"), F.lit(" security events detected"))),
        ("CONNECTION_FAILURE_STORM", F.col("connection_failures") >= F.lit(th.connection_failures),
         F.concat(F.col("connection_failures").cast("string"), F.lit(" connection failures"))),
        ("GC_PRESSURE", F.col("gc_events") >= F.lit(th.gc_events),
         F.concat(F.col("gc_events").cast("string"), F.lit(" GC events"))),
    ]
    fired = F.filter(F.array(*[
        F.when(cond, F.named_struct(F.lit("alert_type"), F.lit(name), F.lit("head"), head))
        for name, cond, head in rules]), lambda r: r.isNotNull())
    out = counters.select("*", F.explode(fired).alias("rule"))
    return out.select(
        alert_id(F.col("service_name"), F.col("rule.alert_type"), F.col("window_start"))
        .alias("alert_id"),
        "service_name",
        F.col("rule.alert_type").alias("alert_type"),
        F.when(F.col("error_rate") > F.lit(th.critical_error_rate), F.lit("CRITICAL"))
        .otherwise(F.lit("WARNING")).alias("severity"),
        F.concat(F.col("rule.head"), window_text).alias("message"),
        "window_start", "window_end", "error_rate",
        F.col("n").alias("event_count"),
        triggered_at.cast("bigint").alias("triggered_at"))
