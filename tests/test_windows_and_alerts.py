"""Window features, alerts and percentiles on small made-up hot records,
checked against literal values and brute-force versions."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from emberlog.operators import alerts as A
from emberlog.operators import percentiles as P
from emberlog.operators import windows as W
from emberlog.sources.hot import decode_hot_records
from tests.helpers import hot_record, hot_records

MF = {"latency_ms": 0.0, "span_duration_ms": 0.0, "log_body_length_bytes": 10,
      "severity_num": 2, "log_body_category": "normal_operation"}


def hot(spark, rows):
    return decode_hot_records(hot_records(spark, rows))


def test_alert_thresholds_and_severity(spark):
    rows = []
    i = 0
    # minute 0: 1 error of 10; minute 1: 5 of 10; minute 2: 6 of 10
    for minute, errors in [(0, 1), (1, 5), (2, 6)]:
        for k in range(10):
            rows.append(hot_record(i, f"2024-01-01T00:0{minute}:{k:02d}Z",
                                   severity="ERROR" if k < errors else "INFO", features=MF))
            i += 1
    alerts = A.threshold_alerts(A.alert_counters(hot(spark, rows)), F.lit(0)).collect()
    rate = sorted((a.window_start, a.severity) for a in alerts
                  if a.alert_type == "ERROR_RATE_THRESHOLD")
    assert [s for _, s in rate] == ["WARNING", "CRITICAL"]
    assert all(a.message.endswith("in window [%d, %d]" % (a.window_start, a.window_end))
               for a in alerts)


def test_storm_and_gc_thresholds(spark):
    rows = []
    for i in range(4):
        rows.append(hot_record(i, f"2024-01-01T00:00:{i:02d}Z",
                               features={**MF, "connection_failure": True}))
    for i in range(5):
        rows.append(hot_record(10 + i, f"2024-01-01T00:01:{i:02d}Z",
                               features={**MF, "connection_failure": True}))
    for i in range(9):
        rows.append(hot_record(20 + i, f"2024-01-01T00:02:{i:02d}Z",
                               features={**MF, "has_gc_event": True}))
    for i in range(10):
        rows.append(hot_record(40 + i, f"2024-01-01T00:03:{i:02d}Z",
                               features={**MF, "has_gc_event": True}))
    alerts = A.threshold_alerts(A.alert_counters(hot(spark, rows)), F.lit(0)).collect()
    types = sorted((a.alert_type, a.window_start % 3_600_000 // 60_000) for a in alerts)
    assert types == [("CONNECTION_FAILURE_STORM", 1), ("GC_PRESSURE", 3)]
    msg = [a.message for a in alerts if a.alert_type == "GC_PRESSURE"][0]
    assert msg.startswith("10 GC events for service 'checkout'")


def test_error_rate_message_two_decimals(spark):
    rows = [hot_record(i, f"2024-01-01T00:00:{i:02d}Z", severity="ERROR" if i < 1 else "INFO",
                       features=MF) for i in range(3)]
    a = A.threshold_alerts(A.alert_counters(hot(spark, rows)), F.lit(0)).collect()[0]
    assert a.message.startswith("Error rate 33.33% exceeds threshold 10.00% for service")


def test_latency_features_nearest_rank(spark):
    rows = [hot_record(i, f"2024-01-01T00:00:{i:02d}Z", features={**MF, "latency_ms": v})
            for i, v in enumerate([0.0, 10.0, 20.0, 30.0, 40.0])]
    r = W.latency_features(hot(spark, rows)).collect()[0]
    assert (r.latency_avg_ms, r.latency_p50_ms, r.latency_p95_ms, r.latency_p99_ms,
            r.latency_p99_p50_ratio) == (25.0, 20.0, 40.0, 40.0, 2.0)


def test_entropy_and_error_rate(spark):
    levels = [("INFO", 2), ("INFO", 2), ("WARN", 3), ("ERROR", 4)]
    rows = [hot_record(i, f"2024-01-01T00:00:{i:02d}Z", severity=s,
                       features={**MF, "severity_num": n}) for i, (s, n) in enumerate(levels)]
    h = hot(spark, rows)
    assert W.severity_entropy(h).collect()[0].severity_entropy == 1.5
    assert W.rate_features(h).collect()[0].error_rate == 0.25


def test_velocity_across_gap(spark):
    rows = [hot_record(i, "2024-01-01T00:00:00Z", severity="ERROR" if i == 0 else "INFO",
                       features=MF) for i in range(4)]
    rows += [hot_record(10 + i, "2024-01-01T00:15:00Z",
                        severity="ERROR" if i < 11 else "INFO", features=MF) for i in range(20)]
    out = W.error_velocity_features(hot(spark, rows)).orderBy("window_start").collect()
    assert out[0].error_velocity == 0.0
    assert math.isclose(out[1].error_velocity, (0.55 - 0.25) / 300)


def test_representative_traces_keep_duplicates_and_order(spark):
    rows = [hot_record(i, f"2024-01-01T00:00:{59 - i:02d}Z", features=MF) for i in range(60)]
    rows.append(hot_record(0, "2024-01-01T00:00:00Z", features=MF))
    ids = W.representative_traces(hot(spark, rows)).collect()[0].representative_trace_ids
    assert len(ids) == 50
    assert ids[:2] == [f"{0:032x}", f"{59:032x}"]


def test_category_shares_count_events_without_features(spark):
    rows = [hot_record(0, "2024-01-01T00:00:00Z", features={**MF, "log_body_category": ""}),
            hot_record(1, "2024-01-01T00:00:01Z", features={**MF, "log_body_category": "gc_event"}),
            hot_record(2, "2024-01-01T00:00:02Z", features=None)]
    m = W.category_distribution(hot(spark, rows)).collect()[0].category_distribution
    assert len(m) == 17
    assert math.isclose(m["normal_operation"], 1 / 3) and math.isclose(m["gc_event"], 1 / 3)
    assert sum(m.values()) < 1


def test_numeric_text_in_features_counts_zero(spark):
    rows = [hot_record(0, "2024-01-01T00:00:00Z",
                       features={**MF, "has_gc_event": True, "gc_pause_ms": "300"}),
            hot_record(1, "2024-01-01T00:00:01Z",
                       features={**MF, "has_gc_event": True, "gc_pause_ms": 100.0})]
    r = W.gc_features(hot(spark, rows)).collect()[0]
    assert (r.gc_event_count, r.gc_pause_max_ms, r.gc_pause_avg_ms) == (2, 100.0, 100.0)


def _brute_nearest(values, p):
    s = sorted(values)
    return float(s[max(1, math.ceil(p * len(s))) - 1])


def _brute_linear(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return s[lo] if lo == hi else (hi - pos) * s[lo] + (pos - lo) * s[hi]


def test_percentiles_match_brute_force(spark):
    rnd = random.Random(7)
    data = []
    for g in range(6):
        n = rnd.choice([1, 2, 5, 37, 200])
        data += [(g, float(rnd.choice([0, 1, 2, rnd.randint(0, 1000),
                                       round(rnd.uniform(-50, 50000), 3)]))) for _ in range(n)]
    df = spark.createDataFrame(data, "g int, v double")
    ps = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    near = {r.g: r for r in P.nearest_rank(df, ["g"], "v", ps).collect()}
    lin = {r.g: r for r in P.interpolated(df, ["g"], "v", ps).collect()}
    for g in {d[0] for d in data}:
        vals = [v for k, v in data if k == g]
        for name, p in ps.items():
            assert near[g][name] == _brute_nearest(vals, p)
            assert math.isclose(lin[g][name], _brute_linear(vals, p), rel_tol=1e-12, abs_tol=1e-9)
