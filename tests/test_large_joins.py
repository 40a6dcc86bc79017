"""Joins whose large side must not pass through Spark's driver."""

from datetime import datetime, timezone

from emberlog.operators import incidents as I
from emberlog.operators import logs as L

AT = datetime(2024, 1, 1, 0, 1, tzinfo=timezone.utc)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_meet_the_spans_of_incidents_without_a_broadcast(spark):
    spans = spark.createDataFrame([("checkout", 0, 600_000)], "service_name string, span_start bigint, span_end bigint")
    events = spark.createDataFrame([("checkout", 5), ("checkout", 600_000), ("search", 5)], "service_name string, event_time_ms bigint")
    met = I.within_spans(spans, events, ["service_name"])
    assert "Broadcast" not in plan(met)
    assert [(r.service_name, r.event_time_ms) for r in met.collect()] == [("checkout", 5)]


def test_logs_meet_anomalous_windows_without_a_broadcast(spark):
    start = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp() * 1000)
    logs = spark.createDataFrame([(AT, "checkout", "a"), (AT, "search", "b")], "timestamp timestamp, service_name string, trace_id string").selectExpr(
        "*", "'' AS span_id", "'' AS body")
    windows = spark.createDataFrame([("checkout", start)], "service_name string, window_start bigint")
    recent = L.recent_logs(logs, windows=windows)
    assert "Broadcast" not in plan(recent)
    assert [r.trace_id for r in recent.collect()] == ["a"]
