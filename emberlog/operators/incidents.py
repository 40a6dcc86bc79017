"""What events tell about incidents: evidence for alerts, and which service fails first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.operators.alerts import is_error

#: Spans and times meet in bins of this length.
BIN_MS = 300_000


def bin_of(ms: Column) -> Column:
    return F.floor(ms / F.lit(BIN_MS)).cast("bigint")


def within_spans(spans: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Every event with every span that holds it: equal ``keys`` and ``span_start <= event_time_ms < span_end``.

    A span takes part once for each time bin that it touches, and an event in its own bin, so
    the join has equal keys and a long span is spread over many of them. The exact bounds are
    checked afterwards. Empty spans hold nothing. Both sides are sorted: the size of events read
    from compressed files looks small enough for Spark to send them all through its driver.
    """
    last = F.greatest(F.col("span_start"), F.col("span_end") - 1)
    binned = spans.withColumn("bin", F.explode(F.sequence(bin_of(F.col("span_start")), bin_of(last))))
    met = events.withColumn("bin", bin_of(F.col("event_time_ms"))).join(binned.hint("merge"), [*keys, "bin"])
    return met.where("event_time_ms >= span_start and event_time_ms < span_end").drop("bin")


def incident_evidence(incidents: DataFrame, hot: DataFrame) -> DataFrame:
    """``incidents`` with the volume, errors, traces, main reason and first failing trace of their service's hot events.

    ``incidents`` has receiver, alert_type, service_name, first_at, span_start
    and span_end. An event counts for every incident whose span holds it;
    incidents without events stay, with zeros. Events are counted per trace and
    reason first, so no task gathers those of a busy incident.
    """
    key = ["receiver", "alert_type", "service_name", "first_at"]
    needed = hot.select("service_name", "event_time_ms", "trace_id", F.coalesce("anomaly_reason", F.lit("")).alias("reason"), is_error(F.col("severity")).alias("failed"))
    failing = F.when(F.col("failed") & F.col("trace_id").isNotNull(), F.struct("event_time_ms", "trace_id"))
    counted = within_spans(incidents, needed, ["service_name"]).groupBy(*key, "trace_id", "reason").agg(
        F.count("*").alias("events"), F.count_if("failed").alias("errors"), F.min(failing).alias("first"))
    by_trace = counted.groupBy(*key, "trace_id").agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"), F.min("first").alias("first"))
    totals = by_trace.groupBy(*key).agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"), F.count("trace_id").alias("traces"), F.min("first").alias("first"))
    reasons = counted.where("reason <> ''").groupBy(*key, "reason").agg(F.sum("events").alias("n"))
    main = reasons.groupBy(*key).agg(F.min(F.struct(-F.col("n"), "reason"))["reason"].alias("top_reason"))
    return (incidents.join(totals, key, "left").join(main, key, "left").select(
        *key, "span_start", "span_end", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("events", "errors", "traces")],
        F.coalesce("top_reason", F.lit("")).alias("top_reason"), F.col("first.trace_id").alias("first_error_trace_id")))


def error_propagation(events: DataFrame) -> DataFrame:
    """``(origin_service, affected_service, traces, share)``: which services fail in traces where another one failed first.

    ``events`` has trace_id, service_name, severity and event_time. Trace ids count without
    regard to case, and a missing service as 'unknown'. ``share`` is the part of
    all traces with that origin. Once a trace's events are counted
    per service, a trace has at most a row for each service.
    """
    failures = events.where(is_error(F.col("severity")) & F.col("trace_id").isNotNull()).groupBy(
        F.lower("trace_id").alias("trace"), F.coalesce("service_name", F.lit("unknown")).alias("service")).agg(F.min("event_time").alias("at"))
    origin = F.min(F.struct("at", "service")).over(Window.partitionBy("trace"))["service"]
    pairs = failures.withColumn("origin_service", origin).groupBy("origin_service", F.col("service").alias("affected_service")).agg(F.count("*").alias("traces"))
    # The origin itself fails in each of its traces, so its own row holds their number.
    own = F.max(F.when(F.col("affected_service") == F.col("origin_service"), F.col("traces"))).over(Window.partitionBy("origin_service"))
    return pairs.withColumn("share", F.col("traces") / own).where("affected_service <> origin_service").select("origin_service", "affected_service", "traces", "share")


def message_pattern(body: Column) -> Column:
    """The first line of a message with ``#`` in place of every word that holds a digit, so that only its kind is left."""
    return F.regexp_replace(F.substring_index(body, "\n", 1), r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+", "#")


def error_patterns(hot: DataFrame) -> DataFrame:
    """Kinds of error messages per service: how often they occur, in how many traces, and since when."""
    errors = hot.where(is_error(F.col("severity")) & F.col("body_is_text"))
    by_trace = errors.groupBy("service_name", message_pattern(F.col("body")).alias("pattern"), "trace_id").agg(
        F.count("*").alias("events"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    return by_trace.groupBy("service_name", "pattern").agg(
        F.sum("events").alias("events"), F.count("trace_id").alias("traces"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
