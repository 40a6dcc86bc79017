"""Event time resolution, late-event detection against a brute-force replay,
and a streaming alert job equal to the batch computation."""

from __future__ import annotations

import json
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from emberlog.functions import time as TM
from emberlog.plans.hot import FIRST_HOUR, largest_before, late_events
from emberlog.sources.hot import decode_hot_records
from tests.helpers import hot_records

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_event_time_shapes(spark):
    rec = datetime(2024, 5, 5, 1, 2, 3, 456789)
    cases = [("1704067200000", datetime(2024, 1, 1)), ("1704067200000000000", datetime(2024, 1, 1)),
             ("2024-01-01", rec.replace(microsecond=456000)),
             ("2024-01-01T00:00:00", rec.replace(microsecond=456000)),
             ("2024-01-01T01:00:00.123456+01:00", datetime(2024, 1, 1, 0, 0, 0, 123000)),
             ("junk", rec.replace(microsecond=456000)), (None, rec.replace(microsecond=456000)),
             ("1700000000", datetime(1970, 1, 20, 16, 13, 20))]
    df = spark.createDataFrame([(c, rec) for c, _ in cases], "t string, r timestamp")
    got = [r.et for r in df.select(TM.event_time(F.col("t"), F.col("r")).alias("et")).collect()]
    assert got == [w for _, w in cases]


def _records(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rts = T0 + timedelta(seconds=i * 3 + rnd.random())
        lag = rnd.choice([0, 0, 0, 5, 40, 90, 200, 900])
        et = rts - timedelta(seconds=lag)
        value = {"timestamp": et.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z",
                 "service_name": rnd.choice(["a", "b", "c"]), "trace_id": f"{i:032x}",
                 "severity": rnd.choice(["INFO", "ERROR"]),
                 "ml_features": {"connection_failure": rnd.random() < 0.3}}
        rows.append((i % 3, i, rts, "k", json.dumps(value)))
    return rows


def test_late_events_match_replay(spark):
    rows = _records(400, 11)
    got = {(r.service_name, r.event_time_ms) for r in
           late_events(decode_hot_records(hot_records(spark, rows))).collect()}
    want = set()
    best = None
    for _, _, rts, _, value in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        v = json.loads(value)
        et = int(datetime.strptime(v["timestamp"], "%Y-%m-%dT%H:%M:%S.%fZ")
                 .replace(tzinfo=timezone.utc).timestamp() * 1000)
        if best is not None:
            end = et // 60000 * 60000 + 60000
            if end <= best - 60000:
                want.add((v["service_name"], et))
        best = et if best is None else max(best, et)
    assert got == want and want


def _write_chunks(spark, src, chunks, start=0):
    for i, chunk in enumerate(chunks, start=start):
        hot_records(spark, chunk).coalesce(1).write.parquet(os.path.join(src, f"c{i:04d}"))


def test_largest_value_of_earlier_hours(spark):
    """The hours are made up for the test; some are missing, and some lie before 1970."""
    values = {h: (h * 7919) % 101 for h in [-5, -4, 0, 1, 2, 3, 7, 8, 100, 101, 492_000, 492_001, 492_007]}
    hours = spark.createDataFrame([(h + FIRST_HOUR, v) for h, v in values.items()], "hour long, largest long")
    got = {r.hour - FIRST_HOUR: r.before for r in largest_before(hours).collect()}
    assert got == {h: max(v for k, v in values.items() if k < h) for h in values if h != -5}
