"""Builders of small inputs for the tests. All events here are made up for
the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from emberlog.operators.routing import enrich
from emberlog.sources.landed import explode_events

NOW = datetime(2024, 1, 1, 12, 0, 0, tzinfo=timezone.utc)
TRACE = "0123456789abcdef0123456789abcdef"
SPAN = "0123456789abcdef"


def event(**fields) -> dict:
    base = {"timestamp": "2024-01-01T00:00:05Z", "trace_id": TRACE, "span_id": SPAN,
            "service": {"name": "checkout"}, "severity": "INFO", "body": "Order accepted"}
    for key, value in fields.items():
        if value is ...:
            base.pop(key, None)
        else:
            base[key] = value
    return base


def lines(spark, docs: list) -> "DataFrame":
    rows = [(f"landing/test-{i}.jsonl", i + 1, NOW,
             d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, raw string")


def enriched(spark, docs: list):
    ev = explode_events(lines(spark, docs))
    return enrich(ev, F.lit(NOW).cast("timestamp")).orderBy("line_no", "element_index")


def hot_record(i: int, ts: str, service: str = "checkout", severity: str = "INFO",
               features: dict | None = None, **extra) -> tuple:
    value = {"timestamp": ts, "trace_id": f"{i:032x}", "span_id": f"{i:016x}",
             "service_name": service, "severity": severity, "body": "x",
             "is_anomalous": extra.pop("is_anomalous", False),
             "is_security_flag": extra.pop("is_security_flag", False),
             "is_metric": True}
    if features is not None:
        value["ml_features"] = features
    value.update(extra)
    return (i % 6, i, datetime(2024, 1, 1, tzinfo=timezone.utc), f"{i:032x}", json.dumps(value))


def hot_records(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "topic_partition int, record_offset bigint, record_ts timestamp, "
              "record_key string, record_value string")
