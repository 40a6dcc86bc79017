"""OTLP export requests: literal cases, made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from emberlog.operators.routing import enrich
from emberlog.plans import ingest
from emberlog.sources.otlp import flatten_otlp_logs
from tests.helpers import NOW, SPAN, TRACE


def request(*records, service="shop", **resource):
    attributes = [{"key": "service.name", "value": {"stringValue": service}}, {"key": "host.name", "value": {"intValue": "7"}}]
    return {"resourceLogs": [{"resource": {"attributes": attributes}, "scopeLogs": [{"scope": {"name": "lib"}, "logRecords": list(records)}]}], **resource}


RECORD = {"timeUnixNano": "0", "observedTimeUnixNano": "1704067205000000000", "severityText": "WARN", "severityNumber": 13, "body": {"stringValue": "slow"},
          "traceId": TRACE, "spanId": SPAN, "attributes": [{"key": "a", "value": {"boolValue": True}}, {"key": "a", "value": {"intValue": "2"}}]}


def exports(spark, payloads):
    rows = [(f"e{i}", NOW, p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "export_id string, received_at timestamp, payload string")


def test_records_are_flattened(spark):
    bare = {"traceId": "", "spanId": "", "body": {"kvlistValue": {}}}
    a, b = flatten_otlp_logs(exports(spark, [request(RECORD, bare), {"resourceLogs": []}, {}])).orderBy("record_index").collect()
    assert (a.export_id, a.resource_index, a.scope_index, a.record_index) == ("e0", 0, 0, 0)
    assert (a.service_name, a.host_name, a.scope_name, a.severity, a.severity_number, a.body) == ("shop", "7", "lib", "WARN", 13, "slow")
    assert (a.timestamp_ns, a.trace_id, a.span_id, a.attributes) == (1704067205000000000, TRACE, SPAN, {"a": "true"})
    assert (b.record_index, b.trace_id, b.span_id, b.body, b.severity, b.timestamp_ns) == (1, None, None, None, None, None)


def test_unreadable_requests_become_dead_letters(spark):
    whole = json.dumps(request(RECORD))
    broken = [whole[:-5], f"{whole} {whole}", "[]", "", "42"]
    table = exports(spark, [whole, *broken])
    assert flatten_otlp_logs(table).count() == 1
    rows = ingest.routed_rows(enrich(ingest.otlp_events(table).select(*ingest.EVENT_COLUMNS), F.lit(NOW).cast("timestamp"))).orderBy("source_ref").collect()
    assert [(r.source_ref, r.route, r.invalid_reason) for r in rows[1:]] == [(f"e{i}", "dlq", "malformed_json") for i in range(1, 6)]
    assert rows[0].source_ref == "e0:0:0:0" and rows[0].route != "dlq" and rows[0].service_name == "shop"
    raw = ingest.otlp_events(table).where("not parsed").orderBy("source_ref").select("raw").collect()
    assert [r.raw for r in raw] == broken


def test_stored_text_counts_only_as_a_whole(spark):
    from emberlog.operators.logs import latency_from_features, unwrap_service
    texts = ['{"name": "a", "latency_ms": 5}', '{"name": "a", "latency_ms": 5} junk', '{"name": "a", "latency_ms": 5}{}', '{"name": "a", "latency_ms": 5', "", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = table.select(unwrap_service(F.col("t")).alias("name"), latency_from_features(F.col("t")).alias("ms")).collect()
    assert [r.name for r in got] == ["a", *texts[1:]] and [r.ms for r in got] == [5, 0, 0, 0, 0, 0]
