"""Cold path: staging decode, RED rollups, context join, storage jobs."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from emberlog.functions import time as TM
from emberlog.operators import logs as L
from emberlog.sources import cold as C
from emberlog.sources import sinks as S
from emberlog.streaming import cold as COLD
from tests.helpers import hot_records

def now():
    return F.lit(datetime(2024, 1, 2, tzinfo=timezone.utc)).cast("timestamp")


def cold_rows(spark, values):
    rows = [(i % 3, i, datetime(2024, 1, 1, tzinfo=timezone.utc), "k",
             v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    return hot_records(spark, rows)


def staging(ts, service="checkout", severity="INFO", latency=None, **extra):
    mf = "" if latency is None else json.dumps({"latency_ms": latency})
    return {"timestamp": ts, "trace_id": extra.pop("trace_id", "t1"), "span_id": "",
            "service_name": service, "severity": severity, "body": extra.pop("body", "b"),
            "ml_features": mf, "is_anomalous": 0, "anomaly_reason": "",
            "aggregator_received_at": ts, **extra}


def logs_of(spark, values):
    decoded = C.decode_cold_records(cold_rows(spark, values))
    return L.project_logs(C.staging_rows(decoded), now())


def test_staging_timestamp_forms(spark):
    values = [staging("2024-01-01 00:00:01.123456789"), staging("2024-01-01T00:00:02Z"),
              staging(1704067203000000999), staging("2024-01-01"), '{"timestamp": "2024-']
    decoded = C.decode_cold_records(cold_rows(spark, values)).orderBy("record_offset").collect()
    assert [r.broken for r in decoded] == [False, False, False, True, True]
    assert decoded[0].timestamp == datetime(2024, 1, 1, 0, 0, 1, 123456)
    assert decoded[2].timestamp == datetime(2024, 1, 1, 0, 0, 3)


def test_broken_budget_fails(spark):
    values = ['{"bad'] * 11 + [staging("2024-01-01T00:00:02Z")]
    rows = [(0, i, datetime(2024, 1, 1), "k", v if isinstance(v, str) else json.dumps(v))
            for i, v in enumerate(values)]
    decoded = C.decode_cold_records(hot_records(spark, rows))
    with pytest.raises(C.BrokenBudgetExceeded):
        C.enforce_budget(decoded, 10)
    C.enforce_budget(decoded, 11)


def test_service_name_unwrap(spark):
    values = [staging("2024-01-01T00:00:00Z", service='{"name": "inner"}'),
              staging("2024-01-01T00:00:00Z", service="plain"),
              staging("2024-01-01T00:00:00Z", service=""),
              staging("2024-01-01T00:00:00Z", service='{"name": ""}')]
    out = [r.service_name for r in logs_of(spark, values).orderBy("record_offset").collect()]
    assert out == ["inner", "plain", "", '{"name": ""}']


def test_red_literal_values(spark):
    values = [staging(f"2024-01-01T00:00:0{i}Z", latency=v,
                      severity="ERROR" if i == 0 else ("error" if i == 1 else "INFO"))
              for i, v in enumerate([0.0, 10.0, 20.0, 30.0, 40.0])]
    r = L.red_metrics(L.red_inputs(logs_of(spark, values))).collect()[0]
    assert (r.total_requests, r.error_count, r.avg_latency_ms) == (5, 1, 20.0)
    assert math.isclose(r.p95_latency_ms, 38.0) and math.isclose(r.p99_latency_ms, 39.6)


def test_merge_red_equals_single_pass_for_any_split(spark):
    rnd = random.Random(3)
    values = [staging(f"2024-01-01T00:0{rnd.randint(0, 3)}:{rnd.randint(0, 59):02d}Z",
                      service=rnd.choice("ab"), latency=float(rnd.randint(0, 50)),
                      severity=rnd.choice(["INFO", "ERROR"])) for _ in range(300)]
    logs = logs_of(spark, values)
    single = {(r.window_start, r.service_name): r for r in
              L.red_metrics(L.red_inputs(logs)).collect()}
    for blocks in (1, 7, 50):
        keyed = logs.withColumn("block", F.col("record_offset") % blocks).select(
            "block", F.date_trunc("minute", "timestamp").alias("window_start"), "service_name",
            "severity", L.latency_from_features(F.col("ml_features")).alias("latency_ms"))
        partials = keyed.groupBy("block", "window_start", "service_name").agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.sum(F.when(F.col("severity") == "ERROR", 1).otherwise(0)).alias("error_count"),
            F.avg("latency_ms").alias("avg_latency_ms"))
        merged = L.merge_red(partials, logs).collect()
        assert len(merged) == len(single)
        for r in merged:
            s = single[(r.window_start, r.service_name)]
            assert (r.total_requests, r.error_count) == (s.total_requests, s.error_count)
            for c in ("avg_latency_ms", "p95_latency_ms", "p99_latency_ms"):
                assert math.isclose(r[c], s[c], rel_tol=1e-9, abs_tol=1e-9)


def test_context_boundary_and_limit(spark):
    base = datetime(2024, 1, 1, 0, 5, tzinfo=timezone.utc)
    values = [staging(base.strftime("%Y-%m-%dT%H:%M:%SZ"), trace_id="edge")]
    values += [staging((base + timedelta(seconds=1 + i)).strftime("%Y-%m-%dT%H:%M:%SZ"),
                       trace_id=f"t{i:03d}") for i in range(150)]
    ranked = L.recent_logs(logs_of(spark, values), 300, 100)
    per_window = {r.window_start: r["count"] for r in ranked.groupBy("window_start").count().collect()}
    start = int(base.timestamp() * 1000)
    assert per_window == {start - 300_000: 1, start: 100}
    top = ranked.where(F.col("window_start") == start).orderBy("rank").first()
    assert top.trace_id == "t149"


def test_context_join_keeps_every_payload(spark):
    payloads = spark.createDataFrame(
        [("checkout", 1704067200000, 1), ("checkout", 1704067500000, 0), ("other", 1704067200000, 2)],
        "service_name string, window_start_epoch_ms bigint, n bigint").select(
        "service_name", "window_start_epoch_ms", F.struct(F.col("n").alias("anomaly_count"))
        .alias("metadata"))
    values = [staging("2024-01-01T00:01:00Z"), staging("2024-01-01T00:06:00Z")]
    out = {(r.service_name, r.window_start_epoch_ms): len(r.historical_context) for r in
           L.context_join(payloads, logs_of(spark, values)).collect()}
    assert out == {("checkout", 1704067200000): 1, ("checkout", 1704067500000): 0,
                   ("other", 1704067200000): 0}
    none = L.context_join(payloads, None).collect()
    assert len(none) == 3 and all(r.historical_context == [] for r in none)


def test_logs_table_round_trip_lookup_and_compaction(spark, tmp_path):
    values = [staging(f"2024-01-0{1 + i % 2}T00:00:{i:02d}Z", trace_id=f"{i:032x}",
                      service="ab"[i % 2]) for i in range(40)]
    logs = logs_of(spark, values).drop("topic_partition", "record_offset")
    path = str(tmp_path / "logs")
    S.write_logs(logs, path)
    stored = S.read_logs(spark, path)
    assert stored.count() == 40
    hit = L.lookup_trace(stored, f"{3:032x}")
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trace_id), EqualTo(trace_id," in plan
    assert hit.count() == 1
    S.compact_day(spark, path, "2024-01-01", str(tmp_path / "staging"))
    again = S.read_logs(spark, path)
    assert again.count() == 40
    assert again.where("day = '2024-01-01'").count() == 20


def test_expire_table_removes_only_expired_rows(spark, tmp_path):
    values = [staging("2024-01-01T00:00:00Z"), staging("2024-01-01T23:00:00Z"),
              staging("2024-01-03T00:00:00Z")]
    logs = logs_of(spark, values).drop("topic_partition", "record_offset")
    path = str(tmp_path / "logs")
    S.write_logs(logs, path)
    S.expire_table(spark, path, "timestamp", datetime(2024, 1, 8, 12, tzinfo=timezone.utc),
                   7 * 86400, str(tmp_path / "staging"))
    left = sorted(r.timestamp for r in S.read_logs(spark, path).collect())
    assert left == [datetime(2024, 1, 1, 23), datetime(2024, 1, 3)]


def test_streamed_table_survives_compaction_and_a_repeated_batch(spark, tmp_path):
    path = str(tmp_path / "logs")
    batches = [logs_of(spark, [staging(f"2024-01-0{1 + i % 2}T00:{batch:02d}:{i:02d}Z", service=["a", "b", ""][i % 3],
                                       trace_id=f"{batch:016x}{i:016x}") for i in range(12)])
               .drop("topic_partition", "record_offset") for batch in range(3)]
    for i, batch in enumerate(batches):
        S.write_logs(batch, path, i)
    before = sorted(S.read_logs(spark, path).drop("batch").collect())
    S.compact_day(spark, path, "2024-01-01", str(tmp_path / "staging"))
    S.write_logs(batches[2], path, 2)
    stored = S.read_logs(spark, path)
    assert sorted(stored.drop("batch").collect()) == before and len(before) == 36
    assert {r.batch for r in stored.where("day = '2024-01-01'").collect()} == {S.SETTLED, 2}
    assert {r.batch for r in stored.where("day = '2024-01-02'").collect()} == {0, 1, 2}


def test_log_files_stay_small(spark, tmp_path):
    values = [staging("2024-01-01T00:00:00Z", trace_id=f"{i:032x}") for i in range(200)]
    S.write_logs(logs_of(spark, values).drop("topic_partition", "record_offset"), str(tmp_path / "logs"))
    files = list((tmp_path / "logs").rglob("*.parquet"))
    assert sum(f.stat().st_size for f in files) < 200 * 1000


def test_red_refresh_reads_only_touched_days(spark, tmp_path):
    path, red = str(tmp_path / "logs"), str(tmp_path / "red")
    batches = [logs_of(spark, [staging(f"2024-01-0{day}T00:00:{i:02d}Z", latency=float(i)) for day in days for i in range(5)])
               .drop("topic_partition", "record_offset") for days in ((1, 2), (2, 3))]
    for i, batch in enumerate(batches):
        S.write_logs(batch, path, i)
        touched = batch.select(F.date_trunc("minute", "timestamp").alias("window_start"), "service_name").distinct()
        COLD.refresh_red(spark, touched, path, red, str(tmp_path / f"staging{i}"))
    single = L.red_metrics(L.red_inputs(S.read_logs(spark, path)))
    assert sorted(spark.read.schema(COLD.RED_SCHEMA).parquet(red).drop("day").collect()) == sorted(single.collect())
    plan = COLD.touched_rows(S.read_logs(spark, path), touched, ["2024-01-03"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "= 2024-01-03)" in plan
    S.expire_table(spark, red, "window_start", datetime(2024, 2, 1, tzinfo=timezone.utc), 30 * 86400,
                   str(tmp_path / "staging"), ["day"])
    left = spark.read.schema(COLD.RED_SCHEMA).parquet(red).collect()
    assert sorted((r.day, r.total_requests) for r in left) == [("2024-01-03", 5)]


def test_days_and_hours_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = spark.range(1).select(F.timestamp_micros(F.lit(1704065400000001)).alias("t"))  # 2023-12-31T23:30:00.000001Z
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = row.select(TM.utc_day(F.col("t")), F.unix_seconds(TM.utc_hour(F.col("t"))), TM.utc_text(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == ("2023-12-31", 1704063600, "2023-12-31 23:30:00.000001")
