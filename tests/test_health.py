"""Service health against plain computations over the same events."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from emberlog.operators import health as H
from emberlog.operators import rollups as R
from emberlog.operators.windows import latency_sample
from emberlog.plans import hot

HOUR = datetime(2024, 1, 1, 5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hours_and_days_come_from_summaries(spark, data_dir, scale):
    table = hot.hot_events(spark, os.path.join(data_dir, scale))
    got = R.rolled_up(R.window_summaries(table)).withColumn("ms", F.unix_millis("period_start")).collect()
    groups = defaultdict(list)
    for e in table.select("service_name", "event_time_ms", "trace_id", "severity", latency_sample().alias("ms")).collect():
        for period, size in R.PERIODS.items():
            groups[period, e.event_time_ms // size * size, e.service_name].append(e)
    assert len(got) == len(groups)
    for r in got:
        rows = groups[r.period, r.ms, r.service_name]
        assert r.event_count == len(rows) and r.error_count == sum((e.severity or "").upper() in ("ERROR", "CRITICAL", "FATAL") for e in rows)
        traces = len({e.trace_id for e in rows} - {None})
        assert abs(r.approx_trace_count - traces) <= max(1, 0.05 * traces)
        values = sorted(e.ms for e in rows if e.ms is not None)
        for p, value in ((0.95, r.latency_p95_ms), (0.99, r.latency_p99_ms)):
            if not values:
                assert value == 0
                continue
            rank, slack = math.ceil(round(p * len(values), 9)), max(1, 0.01 * len(values))
            assert values[max(0, math.ceil(rank - slack) - 1)] <= value <= values[min(len(values), math.floor(rank + slack)) - 1]


def test_baseline_shifts(spark):
    """The windows are made up for the test; some are missing, and some hours all equal."""
    rows = [(s, t * 300_000, v) for s in "ab" for t, v in enumerate([10, 20, 30, 5, 5, 5, 7, 0, 1, 2, 3, 4, 9, 9, 30, 1]) if (t + ord(s)) % 5]
    rows += [("c", t * 300_000, 4) for t in range(4)]
    got = H.baseline_shifts(spark.createDataFrame(rows, "service_name string, window_start_epoch_ms long, n long"), {"n": "shift"}).collect()
    for r in got:
        before = [v for s, t, v in rows if s == r.service_name and 0 < r.window_start_epoch_ms - t <= 3_600_000]
        assert r.baseline_windows == len(before)
        expected = (r.n - statistics.fmean(before)) / statistics.pstdev(before) if len(set(before)) > 1 else None
        assert r.shift == (None if expected is None else pytest.approx(expected))


def test_health_scores(spark):
    rows = [(0, "a", 0.1, 0.0, 0), (0, "b", 0.0, 0.0, 0), (0, "c", 0.0, 5000.0, 50), (0, "d", 0.1, 0.0, 0), (1, "a", 1.0, 1e9, 10**6)]
    got = H.health_scores(spark.createDataFrame(rows, "window_start_epoch_ms long, service_name string, error_rate double, latency_p99_ms double, gc_event_count long"))
    assert [(r.service_name, round(r.score, 4), r.rank) for r in got.orderBy("window_start_epoch_ms", "rank").collect()] == [
        ("c", 0.3333, 1), ("a", 0.1667, 2), ("d", 0.1667, 3), ("b", 0.0, 4), ("a", 0.9697, 1)]


#: Made up for the test: a body, and its path and duration.
BODIES = [("served GET /a/b status=200 in 45 ms", "/a/b", 45), ("response time: 12.5 ms for /a/b", "/a/b", 12.5), ("GET /a?x=/b 3ms", "/a", 3), ("no/path 3 ms", None, 0),
          ("/x took 5 msec then 6 ms", "/x", 6), ("/x took 5 s", None, 0), (None, None, 0), ("/ 1.25ms.", "/", 1.25), ("\t/T\n9 ms", "/T", 9), ("x" * 100_000 + " /long 7 ms", "/long", 7)]


def test_slow_endpoints(spark):
    rows = [(HOUR, s, b) for n, s in enumerate(["a", None, "unknown"]) for i, (b, _, _) in enumerate(BODIES) for _ in range(1 + (i + n) % 3)]
    known, groups = {b: (path, ms) for b, path, ms in BODIES}, defaultdict(list)
    for _, service, body in rows:
        if known[body][0]:
            groups[service or "unknown", known[body][0]].append(known[body][1])
    expected = []
    for service in ("a", "unknown"):
        ranked = sorted((-sorted(v)[math.ceil(0.95 * len(v)) - 1], path, len(v)) for (s, path), v in groups.items() if s == service)
        expected += [(service, path, i + 1, n, -ms) for i, (ms, path, n) in enumerate(ranked[:5])]
    got = H.slow_endpoints(spark.createDataFrame(rows, "hour timestamp, service_name string, body string")).drop("hour").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
