"""Anomaly and security flags, and deterministic sampling of metric events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.config import AnomalyThresholds
from emberlog.functions import json as J
from emberlog.functions import text as T
from emberlog.operators.features import body_text, severity_upper


def anomaly_rules(mf: Column, sev_upper: Column, th: AnomalyThresholds) -> list[tuple[str, Column]]:
    """The anomaly rules in order; when several match, the last one names the reason."""
    return [
        ("critical_severity", sev_upper.isin("CRITICAL", "FATAL")),
        ("high_gc_pause", mf["gc_pause_ms"] > F.lit(th.gc_pause_ms)),
        ("connection_failure", mf["connection_failure"]),
        ("server_error", mf["is_server_error"]),
        ("high_latency", mf["latency_ms"] > F.lit(th.latency_ms)),
        ("exception_detected", mf["has_exception"]),
    ]


def flag_anomalies(events: DataFrame, th: AnomalyThresholds = AnomalyThresholds(), ev: J.Fields | None = None) -> DataFrame:
    """Add ``is_anomalous``, ``is_security_flag`` and ``anomaly_reason``.

    A security phrase in the body overrides every other reason. An event that
    arrived already marked anomalous stays anomalous; a carried security flag
    is not trusted and is recomputed.
    """
    ev = ev or F.col("ev")
    if "_sev" not in events.columns:
        events = events.select("*", severity_upper(ev).alias("_sev"), body_text(ev).alias("_body"))
        events = events.select("*", T.folded(F.col("_body")).alias("_text"))
    sev = F.col("_sev")
    security = T.matches(F.col("_body"), T.SECURITY, F.col("_text"))
    chain = F.when(security, F.lit("security_event"))
    for name, cond in reversed(anomaly_rules(F.col("ml_features"), sev, th)):
        chain = chain.when(cond, F.lit(name))
    carried = J.is_true(J.get(ev, "is_anomalous"))
    staged = events.withColumn("_reason", chain)
    return (staged
            .withColumn("is_security_flag", F.coalesce(security, F.lit(False)))
            .withColumn("is_anomalous", F.col("_reason").isNotNull() | carried)
            .withColumn("anomaly_reason", F.coalesce(F.col("_reason"), F.lit("")))
            .drop("_reason", "_sev", "_body", "_text"))


def hash_bucket(text: Column) -> Column:
    """0-99 from the first 8 hex digits of the text's MD5."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(100)


def sample_bucket(trace_id: Column, span_id: Column) -> Column:
    """0-99 from the first 8 hex digits of md5(trace_id ':' span_id)."""
    return hash_bucket(F.concat(F.coalesce(trace_id, F.lit("")), F.lit(":"), F.coalesce(span_id, F.lit(""))))


def sample_metrics(events: DataFrame, th: AnomalyThresholds = AnomalyThresholds(), ev: J.Fields | None = None) -> DataFrame:
    """Mark about ``sample_percent``% of non-anomalous metric events anomalous
    (reason ``sampled_metric``). The draw hashes the trace and span ids, so
    replays give identical rows; nothing is dropped."""
    ev = ev or F.col("ev")
    bucket = sample_bucket(J.text(J.get(ev, "trace_id")), J.text(J.get(ev, "span_id")))
    sampled = F.col("is_metric") & ~F.col("is_anomalous") & (bucket < F.lit(th.sample_percent))
    return (events.withColumn("sampled", F.coalesce(sampled, F.lit(False)))
            .withColumn("is_anomalous", F.col("is_anomalous") | F.col("sampled"))
            .withColumn("anomaly_reason", F.when(F.col("sampled"), F.lit("sampled_metric"))
                        .otherwise(F.col("anomaly_reason"))))
