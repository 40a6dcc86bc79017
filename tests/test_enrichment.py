"""Literal cases for validation, features, flags and routes."""

from __future__ import annotations

import pytest

from emberlog.operators.routing import with_routes
from emberlog.sources.landed import decode_landed_json
from tests.helpers import SPAN, TRACE, enriched, event, lines


def one(spark, doc):
    return enriched(spark, [doc]).collect()[0]


def routes(spark, docs):
    out = with_routes(enriched(spark, docs)).groupBy("route").count().collect()
    return {r["route"]: r["count"] for r in out}


def test_normal_log_goes_cold(spark):
    r = one(spark, event(body="Cart saved for later"))
    assert r.ml_features.log_body_category == "normal_operation"
    assert not r.is_metric and not r.is_anomalous and not r.is_invalid
    assert routes(spark, [event(body="Cart saved for later")]) == {"cold": 1}


def test_critical_oom_is_hot_with_exception_reason(spark):
    r = one(spark, event(severity="CRITICAL", body="OutOfMemoryError: Java heap space"))
    assert r.ml_features.log_body_category == "oom_error"
    assert r.ml_features.exception_type == "OutOfMemoryError"
    assert r.anomaly_reason == "exception_detected"
    assert r.is_anomalous


def test_security_phrase_overrides(spark):
    r = one(spark, event(severity="WARN",
                         body="authentication failed: unauthorized access to cart 17"))
    assert r.ml_features.log_body_category == "auth_failure"
    assert r.anomaly_reason == "security_event"
    assert r.is_security_flag and not r.is_metric


def test_missing_trace_goes_to_dlq(spark):
    r = one(spark, event(trace_id=...))
    assert r.invalid_reason == "missing_trace_id"
    assert routes(spark, [event(trace_id=...)]) == {"dlq": 1}


def test_invalid_error_event_is_hot_and_dlq(spark):
    doc = event(trace_id=..., service=..., severity="ERROR", body="failed")
    r = one(spark, doc)
    assert r.invalid_reason == "missing_service_name"
    assert r.service_name == "unknown"
    assert routes(spark, [doc]) == {"hot": 1, "dlq": 1}


def test_mixed_batch_route_counts(spark):
    docs = ([event(body=f"Cart saved for later {i}") for i in range(5)]
            + [event(severity="CRITICAL", body="OutOfMemoryError: Java heap space")] * 3
            + [event(trace_id=..., service=..., severity="ERROR", body="failed")])
    assert routes(spark, docs) == {"cold": 5, "hot": 4, "dlq": 1}


@pytest.mark.parametrize("body,pause,reason", [
    ("GC pause 200ms", 200.0, ""),
    ("GC pause 200.5ms", 200.5, "high_gc_pause"),
])
def test_gc_pause_threshold(spark, body, pause, reason):
    r = one(spark, event(body=body))
    assert r.ml_features.gc_pause_ms == pause and r.ml_features.has_gc_event
    assert r.is_metric
    assert r.anomaly_reason == reason or (reason == "" and r.anomaly_reason in ("", "sampled_metric"))


def test_latency_threshold(spark):
    a = one(spark, event(body="latency=5000"))
    b = one(spark, event(body="latency=5001"))
    assert a.ml_features.latency_ms == 5000.0 and not a.is_anomalous and not a.is_metric
    assert b.anomaly_reason == "high_latency"


def test_connection_timed_out_is_not_a_failure(spark):
    r = one(spark, event(body="connection timed out"))
    assert r.ml_features.log_body_category == "connection_timeout"
    assert not r.ml_features.connection_failure and not r.is_metric


def test_category_rule_order_and_no_word_boundaries(spark):
    cases = {"thread pool exhausted": "connection_pool_wait", "room booked": "oom_error",
             "shipping label": "health_check", "Deadlock found": "db_query_error",
             "503 Service Unavailable": "http_server_error", "404 Not Found": "http_client_error",
             "Worker started": "startup_shutdown", "Retries exhausted": "retry_exhausted",
             "Thread pool rejected task": "thread_pool_exhaustion",
             "Access denied": "permission_denied", "Connection refused": "connection_refused",
             "circuit breaker tripped": "circuit_breaker_open",
             "failed\n\tat app.Job.run(Job.java:42)": "stack_trace"}
    got = enriched(spark, [event(body=b) for b in cases]).collect()
    assert [r.ml_features.log_body_category for r in got] == list(cases.values())


def test_pool_wait_zero_is_metric(spark):
    r = one(spark, event(body="Waited 0ms for connection"))
    assert r.ml_features.connection_wait_ms == 0.0 and r.is_metric


def test_http_status_present_but_unparsable_gives_zero(spark):
    r = one(spark, event(http_status="abc", attributes={"http.status_code": 503}))
    assert r.ml_features.http_status == 0 and r.ml_features.http_status_class == ""
    s = one(spark, event(attributes={"http.status_code": 503}))
    assert s.ml_features.http_status == 503 and s.ml_features.is_server_error


def test_retry_attempt_sources(spark):
    assert one(spark, event(attributes={"retry": {"count": 2}})).ml_features.retry_attempt == 2
    assert one(spark, event(attributes={"retry.attempt": "3"})).ml_features.retry_attempt == 3
    assert one(spark, event(body="retry #7", attributes={"retry": {"count": 2}})) \
        .ml_features.retry_attempt == 7


def test_span_duration_sources(spark):
    assert one(spark, event(attributes={"span.duration_ms": 12.5})).ml_features.span_duration_ms == 12.5
    assert one(spark, event(attributes={"span.duration_ms": "x"}, duration_ms=9)) \
        .ml_features.span_duration_ms == 0.0
    r = one(spark, event(timestamp="1704067200000000000", end_timestamp=1704067200250000000))
    assert r.ml_features.span_duration_ms == 250.0


def test_validation_reasons_last_wins(spark):
    r = one(spark, event(trace_id="xyz", span_id="bad", service=...))
    assert r.invalid_reason == "missing_service_name"
    r = one(spark, event(trace_id="xyz", span_id="bad"))
    assert r.invalid_reason == "malformed_span_id"
    r = one(spark, event(trace_id=TRACE.upper(), span_id=SPAN.upper()))
    assert not r.is_invalid
    r = one(spark, event(trace_id=12345678901234567890123456789012))
    assert r.invalid_reason == "malformed_trace_id"


def test_service_name_rules(spark):
    assert one(spark, event(service_name="flat")).service_name == "flat"
    assert one(spark, event(service=..., service_name="flat")).service_name == "flat"
    assert one(spark, event(service=..., service_name=42)).service_name == "unknown"
    assert one(spark, event(service={"name": 7})).service_name == "unknown"
    assert one(spark, event(service_name="BASKET-API ")).service_name == "BASKET-API "


def test_timestamp_injection(spark):
    r = one(spark, event(timestamp=...))
    assert r.validation_warning == "timestamp_injected"


def test_decode_lines_arrays_and_failures(spark):
    docs = ['[{"a": 1}, {"b": 2}, 3]', '{"a": 1, "a": 2}', '{"trunc', "42", "[]",
            '{"body": {"k": 1}, "http_status": 4500.016}']
    out = decode_landed_json(lines(spark, docs)).orderBy("line_no", "element_index").collect()
    assert [(r.line_no, r.element_index, r.parsed) for r in out] == [
        (1, 0, True), (1, 1, True), (2, 0, False), (3, 0, False), (4, 0, False), (6, 0, True)]
    assert out[-1].body == '{"k":1}' and out[-1].http_status == "4500.016"


def test_sampling_is_deterministic(spark):
    docs = [event(trace_id=f"{i:032x}", body="retry #1") for i in range(200)]
    a = [r.anomaly_reason for r in enriched(spark, docs).collect()]
    b = [r.anomaly_reason for r in enriched(spark, docs).collect()]
    assert a == b
    share = a.count("sampled_metric") / len(a)
    assert 0.03 < share < 0.2


def test_dlq_repairable_ids(spark, tmp_path):
    import pandas as pd

    from emberlog.plans.ingest import dlq_repairable_ids

    docs = [event(trace_id=" " + TRACE), event(trace_id="xyz"), event(span_id=SPAN + " "),
            event(trace_id=...)]
    df = lines(spark, docs).toPandas()
    root = tmp_path / "tables"
    root.mkdir()
    spark.createDataFrame(pd.DataFrame(df)).write.parquet(str(root / "landed_json.parquet"))
    got = {(r.invalid_reason, r.events, r.repairable)
           for r in dlq_repairable_ids(spark, str(root)).collect()}
    assert got == {("malformed_trace_id", 2, 1), ("malformed_span_id", 1, 1),
                   ("missing_trace_id", 1, 0)}


@pytest.mark.parametrize("raw, parsed", [
    ('{"body":"a"}', True), (' {"body":"a"} ', True), ('{"body":"a"}{"body":"b"}', False), ('{"body":"a"} trailing', False),
    ('{"body":"a"}]', False), ('{"body":"a"}}', False), ('{"body":"a"},{"body":"b"}', False), ("", False)])
def test_only_whole_lines_are_parsed(spark, raw, parsed):
    """The lines are made up for the test."""
    rows = decode_landed_json(spark.createDataFrame([("f", 1, raw)], "file_name string, line_no int, raw string")).collect()
    assert [(r.parsed, r.body) for r in rows] == [(parsed, "a" if parsed else None)]


def test_numbers_keep_their_text(spark):
    raw = '{"x":{"body":7},"body":1.50,"http_status":1e3,"severity":12,"timestamp":1772438400000}'
    row = decode_landed_json(spark.createDataFrame([("f", 1, raw)], "file_name string, line_no int, raw string")).first()
    assert (row.body, row.http_status, row.severity, row.timestamp) == ("1.50", "1e3", "12", "1772438400000")
