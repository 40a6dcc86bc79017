"""Monitoring, notification and alert-counter reports against their DuckDB reference SQL,
plus literal cases for counters, gauges and notices."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from emberlog.operators import metrics as M
from emberlog.operators import notify as N
from emberlog.plans import cold as COLD
from emberlog.plans import hot as HOT
from emberlog.plans import monitoring as MON

TABLES = ["fired_alerts", "metric_samples", "hot_records", "cold_records"]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(sorted((e["key"], e["value"]) if isinstance(e, dict) else e for e in v))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    rows = con.execute(sql).fetchall()
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, dict) and set(x) == {"key", "value"}:
                x = dict(zip(x["key"], x["value"]))
            vals.append(_norm(x))
        out.append(tuple(vals))
    return sorted(out)


@pytest.mark.parametrize("name,sql", [
    ("route_alerts", MON.ROUTE_ALERTS_SQL),
    ("alert_counts_by_service", MON.ALERT_COUNTS_BY_SERVICE_SQL),
    ("group_alert_incidents", MON.GROUP_ALERT_INCIDENTS_SQL),
    ("notification_times", MON.NOTIFICATION_TIMES_SQL),
    ("select_series", MON.SELECT_SERIES_SQL),
    ("counter_increase_1h", MON.COUNTER_INCREASE_1H_SQL),
    ("counter_rate_1m", MON.COUNTER_RATE_1M_SQL),
    ("alert_counters_1m", HOT.ALERT_COUNTERS_1M_SQL),
    ("red_metrics_1m", COLD.RED_METRICS_1M_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, data_dir, name, sql, scale):
    root = os.path.join(data_dir, scale)
    report = getattr(MON, name, None) or getattr(HOT, name, None) or getattr(COLD, name)
    got = spark_rows(report(spark, root))
    want = duck_rows(duck(root), sql)
    assert len(got) == len(want)
    assert got == want


def samples(spark, rows):
    return spark.createDataFrame(
        [(datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=s), m, {"i": "a"}, v)
         for s, m, v in rows], "ts timestamp, metric string, labels map<string,string>, value double")


def test_counter_reset_and_duplicates(spark):
    df = samples(spark, [(0, "x_total", 100.0), (15, "x_total", 130.0), (15, "x_total", 130.0),
                         (30, "x_total", 5.0), (45, "x_total", float("nan")), (60, "x_total", 20.0)])
    got = [r.increase for r in M.counter_increase(df, 60).orderBy("ts").collect()]
    assert got == [0.0, 30.0, 35.0, 50.0]
    rate = [r.rate for r in M.counter_rate(df, 60).orderBy("ts").collect()]
    assert all(v >= 0 for v in rate)
    assert math.isclose(rate[-1], 50.0 / 60)


def test_latest_gauge_staleness(spark):
    df = samples(spark, [(0, "worker_slots_busy", 3.0), (100, "worker_slots_busy", 4.0),
                         (0, "store_tcp_connections", 7.0)]).union(
        spark.createDataFrame([(datetime(2024, 1, 1, 0, 1, tzinfo=timezone.utc),
                                "bus_committed_offset", {"t": "hot"}, float("nan"))],
                              "ts timestamp, metric string, labels map<string,string>, value double"))
    at = datetime(2024, 1, 1, 0, 5, 30, tzinfo=timezone.utc)
    got = {r.metric: r.value for r in M.latest_gauges(df, at).collect()}
    assert got == {"worker_slots_busy": 4.0}


def test_notices_at_least_one(spark):
    alerts = spark.createDataFrame(
        [("a1", "svc", "GC_PRESSURE", "WARNING", "", 0, 60000, 0.1, 10, 1000),
         ("a1", "svc", "GC_PRESSURE", "WARNING", "", 0, 60000, 0.1, 10, 1000),
         ("a2", "svc", "GC_PRESSURE", "WARNING", "", 0, 60000, 0.2, 10, 301000),
         ("a3", "svc", "GC_PRESSURE", "WARNING", "", 0, 60000, 0.2, 10, 601001)],
        "alert_id string, service_name string, alert_type string, severity string, "
        "message string, window_start bigint, window_end bigint, error_rate double, "
        "event_count bigint, triggered_at bigint")
    inc = N.group_incidents(alerts).orderBy("first_at").collect()
    assert [(r.first_at, r.last_at, r.alerts) for r in inc] == [(1000, 301000, 2), (601001, 601001, 1)]
    notes = N.notification_times(N.group_incidents(alerts)).orderBy("first_at", "notice_no").collect()
    assert [(r.notify_at, r.notice_no) for r in notes] == [(31000, 1), (631001, 1)]
