"""Incident analysis against plain loops over the same events."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from emberlog.operators import incidents as I
from emberlog.operators.notify import group_incidents
from emberlog.plans import hot
from emberlog.sources.tables import read_table

ERRORS = {"ERROR", "CRITICAL", "FATAL"}
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("bin_ms", [300_000, 7])
def test_spans_hold_what_lies_between_their_bounds(spark, monkeypatch, bin_ms):
    monkeypatch.setattr(I, "BIN_MS", bin_ms)
    draw = random.Random(5)
    spans = [(i, draw.choice("ab"), a := draw.randrange(-300, 300), a + draw.choice([0, 1, 7, 90, 400])) for i in range(40)]
    events = [(draw.choice("ab"), draw.randrange(-300, 700)) for _ in range(300)] + [(None, 5)]
    got = I.within_spans(spark.createDataFrame(spans, "id int, k string, span_start long, span_end long"), spark.createDataFrame(events, "k string, event_time_ms long"), ["k"])
    assert Counter((r.id, r.event_time_ms) for r in got.collect()) == Counter((i, t) for i, k, a, b in spans for e, t in events if e == k and a <= t < b)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incident_evidence(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    found = group_incidents(read_table(spark, root, "fired_alerts"))
    events = defaultdict(list)
    for e in hot.hot_events(spark, root).select("service_name", "event_time_ms", "trace_id", "severity", "anomaly_reason").collect():
        events[e.service_name].append(e)
    rows = found.collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in I.incident_evidence(found, hot.hot_events(spark, root)).collect()}
    assert len(got) == len(rows) > 0
    for i in rows:
        inside = [e for e in events[i.service_name] if i.span_start <= e.event_time_ms < i.span_end]
        failed = [e for e in inside if (e.severity or "").upper() in ERRORS]
        reasons = Counter(e.anomaly_reason for e in inside if e.anomaly_reason)
        first = min(((e.event_time_ms, e.trace_id) for e in failed if e.trace_id is not None), default=(0, None))
        assert got[i.receiver, i.alert_type, i.service_name, i.first_at] == (
            i.span_start, i.span_end, len(inside), len(failed), len({e.trace_id for e in inside} - {None}),
            min(reasons, key=lambda r: (-reasons[r], r), default=""), first[1])


def test_error_propagation(spark):
    """The traces are made up for the test: ties, repeated rows, a missing service and ids in both cases."""
    draw = random.Random(2)
    rows = [(draw.choice([f"a{i % 40}", f"A{i % 40}"]), draw.choice(["s1", "s2", "s3", "unknown", None]), draw.choice(["error", "FATAL", "INFO", None]),
             START + timedelta(seconds=draw.randrange(4))) for i in range(200)]
    rows += rows[:50] + [(None, "s1", "ERROR", START)]
    first, services = {}, defaultdict(set)
    for trace, service, severity, at in rows:
        if trace and (severity or "").upper() in ERRORS:
            first[trace.lower()] = min(first.get(trace.lower(), (at, service or "unknown")), (at, service or "unknown"))
            services[trace.lower()].add(service or "unknown")
    totals = Counter(s for _, s in first.values())
    pairs = Counter((first[t][1], s) for t in first for s in services[t] if s != first[t][1])
    got = I.error_propagation(spark.createDataFrame(rows, "trace_id string, service_name string, severity string, event_time timestamp")).collect()
    assert {(r.origin_service, r.affected_service): (r.traces, r.share) for r in got} == {k: (n, n / totals[k[0]]) for k, n in pairs.items()}


#: Made up for the test.
BODIES = ["query timeout after 812 ms on replica r2", "query timeout after 9 ms on replica r17", "12", "", "no digits here", "a\tb2\t c  3d  \nsecond line 4", "é9 ٣ x", "x" * 200_000, "1" * 100_000]


def test_error_patterns(spark):
    rows = [(s, b, b is not None, severity, f"t{i % 3}" if i % 4 else None, START + timedelta(seconds=i))
            for i, (s, b, severity) in enumerate((s, b, v) for s in ("a", "b") for b in [*BODIES, None] for v in ("ERROR", "fatal", "INFO", None))]
    expected = {}
    for service, body, text, severity, trace, at in rows:
        if text and (severity or "").upper() in ERRORS:
            pattern = "".join("#" if re.search("[0-9]", w) else w for w in re.split("([ \t]+)", body.split("\n")[0]))
            expected.setdefault((service, pattern), []).append((trace, at))
    table = spark.createDataFrame(rows, "service_name string, body string, body_is_text boolean, severity string, trace_id string, event_time timestamp")
    got = {(r.service_name, r.pattern): (r.events, r.traces, r.first_seen, r.last_seen) for r in I.error_patterns(table).collect()}
    assert got == {k: (len(v), len({t for t, _ in v} - {None}), min(a for _, a in v).replace(tzinfo=None), max(a for _, a in v).replace(tzinfo=None)) for k, v in expected.items()}
