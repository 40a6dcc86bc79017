"""Reports on the health of services: functions of ``(spark, root)`` over the tables below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions import json as J
from emberlog.functions import time as TM
from emberlog.operators import health as H
from emberlog.operators import rollups as R
from emberlog.operators import silence as SI
from emberlog.operators.validate import validate
from emberlog.plans.hot import feature_payloads_5m, hot_events
from emberlog.plans.ingest import all_events, clock
from emberlog.session import written_once
from emberlog.sources.tables import read_table


def service_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly and daily figures per service from stored five-minute summaries."""
    return R.rolled_up(written_once(R.window_summaries(hot_events(spark, root)), "service-windows"))


def window_baseline_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each window's volume, errors and latency are from the hour before it."""
    windows = feature_payloads_5m(spark, root).select("service_name", "window_start_epoch_ms", "volume_features.event_count", "rate_features.error_rate",
                                                      "latency_features.latency_avg_ms")
    shifts = {"event_count": "event_count_shift", "error_rate": "error_rate_shift", "latency_avg_ms": "latency_avg_shift"}
    return H.baseline_shifts(windows, shifts).drop(*shifts)


def service_health_scores(spark: SparkSession, root: str) -> DataFrame:
    """Services of each window from least to most healthy."""
    return H.health_scores(feature_payloads_5m(spark, root).select(
        "window_start_epoch_ms", "service_name", "rate_features.error_rate", "latency_features.latency_p99_ms", "gc_features.gc_event_count"))


def top_slow_endpoints(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each service's slowest request paths by hour, from the access logs among all landed events."""
    events = validate(all_events(read_table(spark, root, "landed_json"), read_table(spark, root, "otlp_exports")).where("parsed"), clock())
    ev = F.col("ev")
    time = TM.event_time(J.text(J.get(ev, "timestamp")), F.col("received_at"))
    return H.slow_endpoints(events.select(TM.utc_hour(time).alias("hour"), "service_name", J.string_or_null(J.get(ev, "body")).alias("body")), k)


def silent_services(spark: SparkSession, root: str) -> DataFrame:
    """Times of over five minutes in which a service sent no event at all."""
    events = validate(all_events(read_table(spark, root, "landed_json"), read_table(spark, root, "otlp_exports")).where("parsed"), clock())
    arrivals = events.select(F.coalesce("service_name", F.lit("unknown")).alias("service_name"), "received_at").distinct()
    return SI.silences(written_once(SI.arrival_gaps(written_once(arrivals, "arrivals")), "arrival-gaps"))
