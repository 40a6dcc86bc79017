"""Decoding records of the hot topic into typed hot events.

Values are enriched events as JSON. Undecodable values (truncated JSON,
non-objects) are skipped; unknown fields are ignored. Feature fields are
read with the accessor rules of the windowed aggregations: numbers only
count when they are JSON numbers, flags only when they are JSON ``true``,
and strings are read as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.functions import json as J
from emberlog.functions import time as TM

HOT_COLUMNS = ["topic_partition", "record_offset", "event_time", "service_name", "trace_id",
               "span_id", "severity", "is_anomalous", "is_metric", "is_security_flag",
               "anomaly_reason", "has_ml_features"]


#: The fields that are read of a record's value, and of the features in it.
EVENT_FIELDS = ["timestamp", "service_name", "trace_id", "span_id", "severity", "body", "is_anomalous", "is_metric", "is_security_flag",
                "anomaly_reason", "ml_features"]
FEATURE_FIELDS = ["connection_failure", "has_gc_event", "has_stack_trace", "http_status_class", "exception_type", "log_body_category", "gc_pause_ms",
                  "latency_ms", "span_duration_ms", "connection_wait_ms", "retry_attempt", "severity_num", "log_body_length_bytes"]


def _feature_number(mf: J.Fields, key: str) -> Column:
    return F.coalesce(J.number(J.get(mf, key)), F.lit(0.0))


def _feature_int(mf: J.Fields, key: str) -> Column:
    x = J.get(mf, key)
    return F.coalesce(F.when(J.is_number(x), F.try_variant_get(x, "$", "bigint")), F.lit(0))


def decode_hot_records(records: DataFrame) -> DataFrame:
    """Typed hot events, one per decodable record (re-sent records stay).

    Columns: the record's partition, offset and time; ``event_time`` (ms
    precision, falling back to the record time), ``event_time_ms``,
    ``fell_back``; the event's identity, severity, flags and reason;
    ``has_ml_features``; and the feature fields as ``f_<name>``.
    """
    staged = J.parse_once(records.select("topic_partition", "record_offset", "record_ts",
                                         "record_value"), "record_value").drop("record_value")
    staged = J.read_fields(staged.where(F.col("v").isNotNull() & (F.col("v_lead") == "{")), "v", EVENT_FIELDS, "_event")
    v = J.Fields("_event")
    ts_text = J.text(J.get(v, "timestamp"))
    mf = J.get(v, "ml_features")
    has_mf = J.is_object(mf)
    event_time = TM.event_time(ts_text, F.col("record_ts"))
    out = staged.select(
        "topic_partition", "record_offset", "record_ts",
        event_time.alias("event_time"),
        TM.event_time_fell_back(ts_text).alias("fell_back"),
        F.coalesce(J.string_or_null(J.get(v, "service_name")), F.lit("unknown")).alias("service_name"),
        J.text(J.get(v, "trace_id")).alias("trace_id"),
        J.text(J.get(v, "span_id")).alias("span_id"),
        J.text(J.get(v, "severity")).alias("severity"),
        J.text(J.get(v, "body")).alias("body"),
        J.is_string(J.get(v, "body")).alias("body_is_text"),
        J.is_true(J.get(v, "is_anomalous")).alias("is_anomalous"),
        J.is_true(J.get(v, "is_metric")).alias("is_metric"),
        J.is_true(J.get(v, "is_security_flag")).alias("is_security_flag"),
        J.text(J.get(v, "anomaly_reason")).alias("anomaly_reason"),
        has_mf.alias("has_ml_features"),
        mf.alias("_ml"))
    out, mf = J.read_fields(out, "_ml", FEATURE_FIELDS, "_mf").drop("_ml"), J.Fields("_mf")
    return out.select(
        "*",
        F.unix_millis("event_time").alias("event_time_ms"),
        J.is_true(J.get(mf, "connection_failure")).alias("f_connection_failure"),
        J.is_true(J.get(mf, "has_gc_event")).alias("f_has_gc_event"),
        J.is_true(J.get(mf, "has_stack_trace")).alias("f_has_stack_trace"),
        F.coalesce(J.text(J.get(mf, "http_status_class")), F.lit("")).alias("f_http_status_class"),
        F.coalesce(J.text(J.get(mf, "exception_type")), F.lit("")).alias("f_exception_type"),
        F.when(F.col("has_ml_features"),
               F.coalesce(J.text(J.get(mf, "log_body_category")), F.lit("")))
        .alias("f_log_body_category"),
        _feature_number(mf, "gc_pause_ms").alias("f_gc_pause_ms"),
        _feature_number(mf, "latency_ms").alias("f_latency_ms"),
        _feature_number(mf, "span_duration_ms").alias("f_span_duration_ms"),
        _feature_number(mf, "connection_wait_ms").alias("f_connection_wait_ms"),
        _feature_int(mf, "retry_attempt").alias("f_retry_attempt"),
        _feature_int(mf, "severity_num").alias("f_severity_num"),
        _feature_int(mf, "log_body_length_bytes").alias("f_log_body_length_bytes"),
    ).drop("_mf")
