"""Ingestion: landed JSON and OTLP exports -> validated, enriched, routed events.

Every function named like a report takes ``(spark, root)``, reads the
tables below ``root`` and returns a lazy DataFrame. Nothing is collected;
the whole ingestion is one narrow pass per input (scan, parse once, a few
projections) and only the per-service reports shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.config import DEFAULT_NODE, DEFAULT_NOW, AnomalyThresholds
from emberlog.functions import json as J
from emberlog.functions import time as TM
from emberlog.operators import features as FT
from emberlog.operators.flags import flag_anomalies, sample_metrics
from emberlog.operators.routing import as_given, enrich, with_routes
from emberlog.operators.validate import normalized_service, validate
from emberlog.sources.landed import decode_landed_json as decode_lines
from emberlog.sources.landed import explode_events
from emberlog.sources.otlp import flatten_otlp_logs as flatten_exports
from emberlog.sources.otlp import otlp_as_events
from emberlog.sources.tables import read_table

EVENT_KEY = ["file_name", "line_no", "element_index"]


def clock(now: datetime | None = None) -> Column:
    return F.lit(now or DEFAULT_NOW).cast("timestamp")


# ---------------------------------------------------------------- builders

def landed_events(lines: DataFrame) -> DataFrame:
    """Landed lines as event rows with ``source`` and ``source_ref``."""
    ev = explode_events(lines)
    return ev.withColumn("source", F.lit("json")).withColumn(
        "source_ref", F.concat_ws(":", "file_name", F.col("line_no").cast("string"),
                                  F.col("element_index").cast("string")))


def otlp_events(exports: DataFrame) -> DataFrame:
    """OTLP log records as event rows with ``source`` and ``source_ref``.

    A request that can't be read gives one unparsed row with its payload, so
    that it reaches the dead letters.
    """
    recs = otlp_as_events(flatten_exports(exports, unreadable=True))
    readable = F.col("unreadable").isNull()
    place = F.when(readable, F.array(*[F.col(c).cast("string") for c in ("resource_index", "scope_index", "record_index")]))
    return (recs.withColumn("source", F.lit("otlp"))
            .withColumn("source_ref", F.concat_ws(":", "export_id", place))
            .withColumn("parsed", readable)
            .withColumn("raw", F.coalesce("unreadable", F.to_json("ev")))
            .withColumn("ev", F.when(readable, F.col("ev")))
            .withColumn("_jpath", F.lit("$")))


EVENT_COLUMNS = ["source", "source_ref", "received_at", "raw", "parsed", "ev", "_jpath"]


def all_events(lines: DataFrame, exports: DataFrame | None) -> DataFrame:
    """Bag union of both receivers' events in one schema."""
    json_part = landed_events(lines).select(*EVENT_COLUMNS)
    if exports is None:
        return json_part
    return json_part.unionByName(otlp_events(exports).select(*EVENT_COLUMNS))


def enriched_events(lines: DataFrame, exports: DataFrame | None, now: datetime | None = None,
                    node: str = DEFAULT_NODE) -> DataFrame:
    return enrich(all_events(lines, exports), clock(now), node)


ROUTED_COLUMNS = ["route", "source", "source_ref", "trace_id", "span_id", "service_name",
                  "severity", "body", "invalid_reason", "anomaly_reason", "is_metric",
                  "is_anomalous", "is_security_flag"]


def routed_rows(enriched: DataFrame) -> DataFrame:
    """One row per (event, route) with the event's identity and flags."""
    out = with_routes(enriched)
    return out.select(
        "route", "source", "source_ref",
        as_given("trace_id").alias("trace_id"), as_given("span_id").alias("span_id"),
        "service_name", as_given("severity").alias("severity"), as_given("body").alias("body"),
        "invalid_reason", "anomaly_reason", "is_metric", "is_anomalous", "is_security_flag",
        "received_at")


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_json")


def _parsed_events(spark: SparkSession, root: str) -> DataFrame:
    return explode_events(_landed(spark, root)).where("parsed")


# ---------------------------------------------------------------- reports

def decode_landed_json(spark: SparkSession, root: str) -> DataFrame:
    return decode_lines(_landed(spark, root))


def flatten_otlp_logs(spark: SparkSession, root: str) -> DataFrame:
    return flatten_exports(read_table(spark, root, "otlp_exports")).drop(
        "resource_attributes", "received_at")


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Decoded JSON events plus OTLP records under one schema (no de-duplication)."""
    ev = _parsed_events(spark, root)
    v = F.col("ev")
    flat = J.string_or_null(J.get(v, "service_name"))
    nested = J.string_or_null(J.get(v, "service", "name"))
    json_part = ev.select(
        F.lit("json").alias("source"),
        as_given("trace_id").alias("trace_id"), as_given("span_id").alias("span_id"),
        F.coalesce(flat, nested).alias("service_name"),
        as_given("severity").alias("severity"), as_given("body").alias("body"),
        as_given("timestamp").alias("timestamp"))
    otlp = flatten_exports(read_table(spark, root, "otlp_exports")).select(
        F.lit("otlp").alias("source"), "trace_id", "span_id", "service_name", "severity", "body",
        F.col("timestamp_ns").cast("string").alias("timestamp"))
    return json_part.unionByName(otlp)


def validate_events(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    out = validate(_parsed_events(spark, root), clock(now))
    return out.select(*EVENT_KEY, "is_invalid", "invalid_reason", "validation_warning", "severity")


def normalize_service_names(spark: SparkSession, root: str) -> DataFrame:
    ev = _parsed_events(spark, root)
    return ev.select(*EVENT_KEY, normalized_service(F.col("ev"), F.col("raw"), F.col("_jpath")).alias("service_name"))


def _features(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    ev = _parsed_events(spark, root)
    return FT.add_features(ev, clock(now))


def event_features(spark: SparkSession, root: str) -> DataFrame:
    out = _features(spark, root)
    return out.select(*EVENT_KEY, *[F.col("ml_features")[n].alias(n) for n in FT.FEATURE_NAMES])


def body_categories(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select(
        *EVENT_KEY, F.col("ml_features")["log_body_category"].alias("log_body_category"))


def severity_levels(spark: SparkSession, root: str) -> DataFrame:
    ev = _parsed_events(spark, root)
    v = F.col("ev")
    sev_text = F.coalesce(J.text(J.get(v, "severity")), F.lit("INFO"))
    up = F.upper(sev_text)
    return ev.select(*EVENT_KEY, sev_text.alias("severity"),
                     FT.severity_num(up).alias("severity_num"),
                     FT.high_severity(up).alias("high_severity"))


def body_measurements(spark: SparkSession, root: str) -> DataFrame:
    mf = F.col("ml_features")
    return _features(spark, root).select(
        *EVENT_KEY, *[mf[n].alias(n) for n in
                      ["has_gc_event", "gc_pause_ms", "has_exception", "exception_type",
                       "latency_ms", "connection_failure", "connection_wait_ms",
                       "retry_attempt"]])


def http_status_classes(spark: SparkSession, root: str) -> DataFrame:
    mf = F.col("ml_features")
    return _features(spark, root).select(
        *EVENT_KEY, *[mf[n].alias(n) for n in
                      ["http_status", "http_status_class", "is_server_error", "is_client_error"]])


def span_durations(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select(
        *EVENT_KEY, F.col("ml_features")["span_duration_ms"].alias("span_duration_ms"))


def resource_flattening(spark: SparkSession, root: str) -> DataFrame:
    ev = _parsed_events(spark, root)
    rf = FT.resource_flat(F.col("ev"))
    return ev.select(*EVENT_KEY, rf.alias("rf")).select(
        *EVENT_KEY, *[F.col("rf")[n].alias(n) for n in FT.RESOURCE_KEYS])


def metric_events(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select(*EVENT_KEY, "is_metric")


def _flagged(spark: SparkSession, root: str, sample: bool) -> DataFrame:
    now = clock()
    out = validate(_parsed_events(spark, root), now)
    out = FT.add_features(out, now, F.col("timestamp_injected"))
    out = flag_anomalies(out, AnomalyThresholds())
    return sample_metrics(out) if sample else out


def flag_anomalies_report(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root, sample=False).select(
        *EVENT_KEY, "is_anomalous", "is_security_flag", "anomaly_reason")


def sampled_metric_events(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root, sample=True).select(
        *EVENT_KEY, "sampled", "is_anomalous", "anomaly_reason")


def ingest_and_route(spark: SparkSession, root: str, now: datetime | None = None,
                     node: str = DEFAULT_NODE) -> DataFrame:
    """Every landed event and OTLP record, once per route it belongs to."""
    enriched = enriched_events(_landed(spark, root), read_table(spark, root, "otlp_exports"),
                               now, node)
    return routed_rows(enriched).drop("received_at")


def dead_letter_events(spark: SparkSession, root: str) -> DataFrame:
    """Invalid and unparsable landed events as the dead-letter output holds them."""
    ev = landed_events(_landed(spark, root))
    out = enrich(ev, clock())
    return out.where("is_invalid").select(*EVENT_KEY, "invalid_reason", "service_name", "raw")


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Events per (service, route); an event counts once in each of its routes."""
    enriched = enriched_events(_landed(spark, root), None)
    return (with_routes(enriched).groupBy("service_name", "route")
            .agg(F.count(F.lit(1)).alias("events")))


def route_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per route and minute: events and events per second; per hour: dead letters."""
    enriched = enriched_events(_landed(spark, root), read_table(spark, root, "otlp_exports"))
    # Both kinds of rows come from one count, so that events are decoded and enriched once.
    counts = (with_routes(enriched)
              .groupBy("route", F.date_trunc("minute", "received_at").alias("minute"),
                       TM.utc_hour(F.col("received_at")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    minute, hour = (F.struct(F.lit(name).alias("granularity"), F.col(name).alias("period_start"),
                             F.lit(seconds).alias("seconds"))
                    for name, seconds in (("minute", 60.0), ("hour", 3600.0)))
    periods = F.when(F.col("route") == "dlq", F.array(minute, hour)).otherwise(F.array(minute))
    return (counts.select("route", "n", F.inline(periods))
            .groupBy("route", "granularity", "period_start", "seconds")
            .agg(F.sum("n").alias("events"))
            .select("route", "granularity", "period_start", "events",
                    (F.col("events") / F.col("seconds")).alias("events_per_second")))


def dlq_reasons_hourly(spark: SparkSession, root: str) -> DataFrame:
    ev = landed_events(_landed(spark, root))
    out = enrich(ev, clock()).where("is_invalid")
    return (out.groupBy(TM.utc_hour(F.col("received_at")).alias("hour"), "invalid_reason",
                        "service_name")
            .agg(F.count(F.lit(1)).alias("events")))


def red_metrics_all_events(spark: SparkSession, root: str) -> DataFrame:
    """One-minute RED rollup over every valid landed event."""
    from emberlog.operators.logs import red_metrics

    enriched = enriched_events(_landed(spark, root), None).where(~F.col("is_invalid"))
    ts_text = J.text(J.get(F.col("ev"), "timestamp"))
    rows = enriched.select(
        TM.event_time(ts_text, F.col("received_at")).alias("timestamp"),
        "service_name", J.text(J.get(F.col("ev"), "severity")).alias("severity"),
        F.col("ml_features")["latency_ms"].alias("latency_ms"))
    return red_metrics(rows)


def dlq_repairable_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter events whose trace or span id would pass validation after
    trimming surrounding white space, per reason and service: the share of
    the dead-letter volume a replay with id repair would recover."""
    from emberlog.operators.validate import SPAN_ID, TRACE_ID

    out = enrich(landed_events(_landed(spark, root)), clock()).where("is_invalid")
    trace = F.trim(as_given("trace_id"))
    span = F.trim(as_given("span_id"))
    fixed = (F.when(F.col("invalid_reason") == "malformed_trace_id",
                    F.coalesce(trace.rlike(TRACE_ID), F.lit(False))
                    & (span.isNull() | F.coalesce(span.rlike(SPAN_ID), F.lit(False))))
             .when(F.col("invalid_reason") == "malformed_span_id",
                   F.coalesce(span.rlike(SPAN_ID), F.lit(False)))
             .otherwise(F.lit(False)))
    return out.groupBy("invalid_reason", "service_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(fixed, 1).otherwise(0)).cast("bigint").alias("repairable"))
