"""Laws that hold over the real tables: reports agree with each other and
with the properties their definitions promise."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from emberlog.plans import cold, hot, ingest


def test_payload_fields_equal_feature_reports(spark, small):
    p = hot.feature_payloads_5m(spark, small).select(
        "service_name", F.col("window_start_epoch_ms").alias("window_start"),
        "latency_features.*", "distribution_features.*", "volume_features.*",
        F.col("rate_features.error_velocity").alias("error_velocity"),
        F.col("metadata.representative_trace_ids").alias("representative_trace_ids"))
    keys = ["service_name", "window_start"]
    parts = [hot.latency_features_5m(spark, small), hot.body_size_features_5m(spark, small),
             hot.distinct_features_5m(spark, small), hot.error_velocity_5m(spark, small),
             hot.representative_traces_5m(spark, small), hot.severity_entropy_5m(spark, small)]
    joined = p
    for i, part in enumerate(parts):
        joined = joined.join(part.select(*keys, *[F.col(c).alias(f"{c}_{i}") for c in part.columns
                                                  if c not in keys]), keys, "left")
    rows = joined.collect()
    assert rows
    for r in rows:
        for c in ["latency_p50_ms", "latency_p95_ms", "latency_p99_ms", "latency_avg_ms"]:
            assert r[c] == r[f"{c}_0"]
        assert r["log_body_size_p95_bytes"] == r["log_body_size_p95_bytes_1"]
        assert r["trace_count_distinct"] == r["trace_count_distinct_2"]
        assert math.isclose(r["error_velocity"], r["error_velocity_3"], abs_tol=1e-12)
        assert r["representative_trace_ids"] == r["representative_trace_ids_4"]
        assert r["severity_entropy"] == r["severity_entropy_5"]
        assert r.latency_p50_ms <= r.latency_p95_ms <= r.latency_p99_ms
        assert 0 <= r.severity_entropy <= math.log2(6)


def test_routes_cover_every_event_and_cold_is_exclusive(spark, small):
    rows = ingest.ingest_and_route(spark, small)
    per_event = rows.groupBy("source_ref").agg(F.collect_set("route").alias("r")).collect()
    assert per_event
    for r in per_event:
        assert r.r
        assert "cold" not in r.r or r.r == ["cold"]


def test_route_counts_law(spark, small):
    counts = ingest.route_events(spark, small).collect()
    by = {}
    for r in counts:
        by.setdefault(r.service_name, {})[r.route] = r.events
    assert by
    assert all(v >= 0 for d in by.values() for v in d.values())


def test_logs_lookup_and_context_limits(spark, small):
    ctx = cold.anomaly_context_join(spark, small).collect()
    assert ctx and all(len(r.historical_context) <= 100 for r in ctx)
    assert all(r.historical_context == [] for r in ctx if r.anomaly_count == 0)
    ranked = cold.recent_logs_per_window(spark, small)
    assert ranked.agg(F.max("rank")).first()[0] <= 100


def test_red_percentile_order(spark, small):
    for r in cold.red_metrics_1m(spark, small).collect():
        assert r.p95_latency_ms <= r.p99_latency_ms
        assert r.error_count <= r.total_requests


def test_approximate_reports_stay_close(spark, medium):
    exact = {(r.service_name, r.window_start): r.trace_count_distinct
             for r in hot.distinct_features_5m(spark, medium).collect()}
    approx = {(r.service_name, r.window_start): r.approx_trace_count
              for r in hot.approx_distinct_traces_5m(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    off = [abs(approx[k] - v) / v for k, v in exact.items() if v]
    assert max(off) <= 0.25 and sum(o <= 0.10 for o in off) >= 0.95 * len(off)
