"""Reports for whoever looks into an incident: functions of ``(spark, root)`` over the tables below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions import json as J
from emberlog.functions import time as TM
from emberlog.operators import dependencies as D
from emberlog.operators import incidents as I
from emberlog.operators.notify import group_incidents
from emberlog.operators.validate import validate
from emberlog.plans.hot import hot_events
from emberlog.plans.ingest import all_events, clock, enriched_events
from emberlog.session import written_once
from emberlog.sources.tables import read_table


def incident_evidence(spark: SparkSession, root: str) -> DataFrame:
    """What the hot events of each incident's service show for the time of its alerts."""
    found = group_incidents(read_table(spark, root, "fired_alerts")).select("receiver", "alert_type", "service_name", "first_at", "span_start", "span_end")
    return I.incident_evidence(found, hot_events(spark, root))


def error_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Which services fail along with one that failed first, over all valid landed events."""
    events = all_events(read_table(spark, root, "landed_json"), read_table(spark, root, "otlp_exports")).where("parsed")
    valid = validate(events, clock()).where("not is_invalid")
    sent = J.get(F.col("ev"), "timestamp")
    return I.error_propagation(valid.select(J.text(J.get(F.col("ev"), "trace_id")).alias("trace_id"), "service_name", "severity",
                                            TM.event_time(J.text(sent), F.col("received_at")).alias("event_time")))


def error_message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of error messages of each service on the hot path, with first and last appearance."""
    return I.error_patterns(hot_events(spark, root))


def failing_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which other services each service's messages name by hour, with errors and connection failures, over all landed events."""
    events, ev = enriched_events(read_table(spark, root, "landed_json"), read_table(spark, root, "otlp_exports")).where("parsed"), F.col("ev")
    time = TM.event_time(J.text(J.get(ev, "timestamp")), F.col("received_at"))
    messages = written_once(events.select(
        TM.utc_hour(time).alias("hour"), "service_name", J.text(J.get(ev, "severity")).alias("severity"), J.string_or_null(J.get(ev, "body")).alias("body"),
        F.col("ml_features.connection_failure").alias("connection_failure")), "messages")
    return D.named_services(messages.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("message")))
