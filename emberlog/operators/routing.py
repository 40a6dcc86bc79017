"""Enrichment in one pass, and routing to the hot, cold and dead-letter outputs.

Routes are a set, not a partition: an invalid event that is also anomalous
goes to both hot and dead-letter. Cold holds events that are neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.config import AnomalyThresholds
from emberlog.functions import json as J
from emberlog.operators.features import RESOURCE_KEYS, add_features
from emberlog.operators.flags import flag_anomalies, sample_metrics
from emberlog.operators.validate import validate

ROUTES = ["hot", "dlq", "cold"]
#: The fields of an event that enrichment reads.
EVENT_FIELDS = ["timestamp", "trace_id", "span_id", "service", "service_name", "severity", "body", "http_status", "attributes",
                "duration_ms", "end_timestamp", "resource", "resources", "is_anomalous"]
FIELDS = "_fields"
#: The fields that it reads of objects among these.
INNER_FIELDS = {"service": ["name"], "attributes": ["http.status_code", "span.duration_ms", "retry", "retry.attempt"],
                "resource": list(RESOURCE_KEYS.values()), "resources": list(RESOURCE_KEYS.values())}


def enrich(events: DataFrame, now: Column, node: str | Column = "emberlog-node",
           th: AnomalyThresholds = AnomalyThresholds(), sample: bool = True) -> DataFrame:
    """Validation, features, flags and sampling as one narrow pass (no shuffle).

    Needs ``ev`` (VARIANT, NULL for unparsable input) and ``parsed``.
    Unparsable input is invalid with reason ``malformed_json`` and service
    'unknown'; it carries no features that could route it hot. The event's
    ``EVENT_FIELDS`` stay in the struct ``FIELDS``.
    """
    node_col = node if isinstance(node, Column) else F.lit(node)
    fields, ev = J.read_inner_fields(J.read_fields(events, "ev", EVENT_FIELDS, FIELDS), FIELDS, INNER_FIELDS)
    out = validate(fields, now, ev)
    out = add_features(out, now, F.col("timestamp_injected"), ev)
    out = flag_anomalies(out, th, ev)
    if sample:
        out = sample_metrics(out, th, ev)
    out = out.drop(*[f.column for f in ev.inner.values()])
    parsed = F.col("parsed")
    return (out
            .withColumn("aggregator_node", node_col)
            .withColumn("is_invalid", F.when(parsed, F.col("is_invalid")).otherwise(F.lit(True)))
            .withColumn("invalid_reason", F.when(parsed, F.col("invalid_reason"))
                        .otherwise(F.lit("malformed_json")))
            .withColumn("service_name", F.when(parsed, F.col("service_name"))
                        .otherwise(F.lit("unknown")))
            .withColumn("is_metric", parsed & F.col("is_metric"))
            .withColumn("is_anomalous", parsed & F.col("is_anomalous"))
            .withColumn("is_security_flag", parsed & F.col("is_security_flag"))
            .withColumn("anomaly_reason", F.when(parsed, F.col("anomaly_reason"))
                        .otherwise(F.lit(""))))


def is_hot(df: DataFrame | None = None) -> Column:
    return F.col("is_anomalous") | F.col("is_metric") | F.col("is_security_flag")


def is_dlq() -> Column:
    return F.col("is_invalid")


def is_cold() -> Column:
    return ~is_hot() & ~is_dlq()


def route_hot(events: DataFrame) -> DataFrame:
    return events.where(is_hot())


def route_dlq(events: DataFrame) -> DataFrame:
    return events.where(is_dlq())


def route_cold(events: DataFrame) -> DataFrame:
    return events.where(is_cold())


def with_routes(events: DataFrame) -> DataFrame:
    """One row per (event, route) the event belongs to, in column ``route``."""
    hot, dlq, cold = (F.lit(route) for route in ROUTES)
    routes = (F.when(is_hot() & is_dlq(), F.array(hot, dlq)).when(is_hot(), F.array(hot))
              .when(is_dlq(), F.array(dlq)).when(is_cold(), F.array(cold)))
    return events.withColumn("route", F.explode(routes))


def as_given(field: str, ev: J.Fields | None = None) -> Column:
    """A top-level field of the raw event as sent (NULL when absent or null).
    Needs ``ev``, ``raw`` and ``_jpath`` (the event's path in ``raw``)."""
    return J.as_sent(ev or F.col("ev"), F.col("raw"), F.col("_jpath"), field)
