"""The 18 per-event features (``ml_features``) and resource flattening.

Features are computed from the event's own fields only: body text,
severity, HTTP status and attributes. Absent numbers are 0, absent strings
'' and absent flags false, never NULL; caller-supplied feature values are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.functions import json as J
from emberlog.functions.json import try_cast
from emberlog.functions import text as T
from emberlog.functions import time as TM

# Severity text (upper-cased) to numeric level; anything else is 2 (INFO).
SEVERITY_LEVELS = [("TRACE", 0), ("DEBUG", 1), ("INFO", 2), ("WARN", 3), ("WARNING", 3),
                   ("ERROR", 4), ("CRITICAL", 5), ("FATAL", 5)]
HIGH_SEVERITIES = ["ERROR", "CRITICAL", "FATAL"]

FEATURE_FIELDS = [
    ("gc_pause_ms", "double"), ("has_gc_event", "boolean"), ("has_exception", "boolean"),
    ("exception_type", "string"), ("latency_ms", "double"), ("connection_failure", "boolean"),
    ("connection_wait_ms", "double"), ("http_status", "bigint"), ("http_status_class", "string"),
    ("is_server_error", "boolean"), ("is_client_error", "boolean"), ("high_severity", "boolean"),
    ("has_stack_trace", "boolean"), ("log_body_length_bytes", "bigint"),
    ("log_body_category", "string"), ("severity_num", "int"), ("retry_attempt", "bigint"),
    ("span_duration_ms", "double"),
]
FEATURE_NAMES = [name for name, _ in FEATURE_FIELDS]

RESOURCE_KEYS = {
    "host_name": "host.name",
    "cpu_utilization": "host.cpu.utilization",
    "memory_heap_used_bytes": "process.runtime.jvm.memory.heap.used",
    "memory_heap_max_bytes": "process.runtime.jvm.memory.heap.max",
}


def severity_upper(ev: Column) -> Column:
    """Upper-cased severity; a missing, null or non-string severity reads as INFO."""
    sev = J.get(ev, "severity")
    return F.upper(F.coalesce(J.string_or_null(sev), F.lit("INFO")))


def severity_num(sev_upper: Column) -> Column:
    chain = None
    for name, level in SEVERITY_LEVELS:
        cond = sev_upper == F.lit(name)
        chain = F.when(cond, F.lit(level)) if chain is None else chain.when(cond, F.lit(level))
    return chain.otherwise(F.lit(2))


def high_severity(sev_upper: Column) -> Column:
    return F.coalesce(sev_upper.isin(*HIGH_SEVERITIES), F.lit(False))


def body_text(ev: Column) -> Column:
    """The body when it is a string, else ''."""
    return F.coalesce(J.string_or_null(J.get(ev, "body")), F.lit(""))


def _num_capture(body: Column, pattern: str) -> Column:
    got = T.extract(body, pattern)
    return F.when(got.isNotNull(), F.coalesce(try_cast(got, "double"), F.lit(0.0)))


def status_class(status: Column) -> Column:
    return (F.when(status >= 500, F.lit("5xx")).when(status >= 400, F.lit("4xx"))
            .when(status >= 300, F.lit("3xx")).when(status >= 200, F.lit("2xx"))
            .otherwise(F.lit("")))


def http_status(ev: Column) -> Column:
    """Top-level ``http_status`` when present (even null), else the
    ``http.status_code`` attribute; an unconvertible value gives 0."""
    top = J.get(ev, "http_status")
    attr = J.get(ev, "attributes", "http.status_code")
    return (F.when(top.isNotNull(), F.coalesce(J.to_int(top), F.lit(0)))
            .when(attr.isNotNull(), F.coalesce(J.to_int(attr), F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint"))


def span_start_ns(ev: Column, injected: Column, now: Column) -> Column:
    """Start of an event that has an end, in nanoseconds; NULL for all others."""
    ts = J.get(ev, "timestamp")
    ts_text = J.string_or_null(ts)
    start_ns = (F.when(injected, F.unix_seconds(now))
                .when(J.is_number(ts), J.to_int(ts))
                .when(ts_text.rlike(J.INTEGER_TEXT), try_cast(ts_text, "bigint"))
                .when(ts_text.isNotNull(), TM.iso_epoch_nanos(ts_text)))
    return F.when(J.present(ev, "end_timestamp") & (ts.isNotNull() | injected), F.coalesce(start_ns, F.lit(0)))


def span_duration_ms(ev: Column, start_ns: Column, end_ns: Column) -> Column:
    """Attribute ``span.duration_ms``, else ``duration_ms``, else end minus
    start in nanoseconds; the first present source decides."""
    attr = J.get(ev, "attributes", "span.duration_ms")
    dur = J.get(ev, "duration_ms")
    from_range = F.when((end_ns > start_ns) & (end_ns > F.lit(TM.NANOS_ABOVE)),
                        (end_ns - start_ns).cast("double") / F.lit(1e6)).otherwise(F.lit(0.0))
    return (F.when(attr.isNotNull(), F.coalesce(J.to_float(attr), F.lit(0.0)))
            .when(dur.isNotNull(), F.coalesce(J.to_float(dur), F.lit(0.0)))
            .when(start_ns.isNotNull(), from_range)
            .otherwise(F.lit(0.0)))


def retry_from_attributes(ev: Column) -> Column:
    nested = J.get(ev, "attributes", "retry", "count")
    dotted = J.get(ev, "attributes", "retry.attempt")
    return (F.when(nested.isNotNull(), F.coalesce(J.to_int(nested), F.lit(0)))
            .when(dotted.isNotNull(), F.coalesce(J.to_int(dotted), F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint"))


def _resource_value(ev: Column, key: str) -> Column:
    """Per field, ``resources`` wins over ``resource`` when the key exists there."""
    first = J.get(ev, "resources", key)
    return F.when(first.isNotNull(), first).otherwise(J.get(ev, "resource", key))


def resource_flat(ev: Column) -> Column:
    host = _resource_value(ev, RESOURCE_KEYS["host_name"])
    cpu = _resource_value(ev, RESOURCE_KEYS["cpu_utilization"])
    used = _resource_value(ev, RESOURCE_KEYS["memory_heap_used_bytes"])
    heap_max = _resource_value(ev, RESOURCE_KEYS["memory_heap_max_bytes"])

    def heap(x: Column) -> Column:
        return F.coalesce(F.when(J.vtype(x) != F.lit("BOOLEAN"), J.to_int(x)), F.lit(0)).cast("bigint")

    return F.struct(
        F.when(host.isNotNull(), F.coalesce(J.string_or_null(host), F.lit(""))).alias("host_name"),
        F.coalesce(J.to_float(cpu), F.lit(0.0)).alias("cpu_utilization"),
        heap(used).alias("memory_heap_used_bytes"),
        heap(heap_max).alias("memory_heap_max_bytes"))


def add_features(events: DataFrame, now: Column, injected: Column | None = None, ev: J.Fields | None = None) -> DataFrame:
    """Add ``ml_features`` (struct of 18), ``is_metric`` and ``resource_flat``.

    Needs the VARIANT column ``ev``, or its fields. ``injected`` marks events whose
    timestamp was defaulted to ``now`` (default: timestamp absent). What ``flag_anomalies``
    reads again stays in ``_sev``, ``_body`` and ``_text``.
    """
    ev = ev or F.col("ev")
    if injected is None:
        injected = ~J.present(ev, "timestamp")
    # Stage 1: read the fields once. The JVM never compiles very long methods, so the columns that every
    # use needs are computed by steps of their own, which part the code for all others.
    staged = J.compute_once(events, _body=body_text(ev), _sev=severity_upper(ev))
    staged = staged.select("*", http_status(ev).alias("_status"), retry_from_attributes(ev).alias("_retry_attr"))
    body, text = F.col("_body"), F.col("_text")
    staged = J.compute_once(staged, _text=T.folded(body))
    staged = staged.select("*", span_start_ns(ev, injected, now).alias("_start"), F.coalesce(J.to_int(J.get(ev, "end_timestamp")), F.lit(0)).alias("_end"))
    staged = J.compute_once(staged, _conn_fail=T.matches(body, T.CONNECTION_FAILURE, text), _exc=T.matches(body, T.EXCEPTION_GATE, text))
    staged = staged.select("*", span_duration_ms(ev, F.col("_start"), F.col("_end")).alias("_span"))
    # Stage 2: the text rules.
    staged = J.compute_once(staged, _gc=T.matches(body, T.GC_GATE, text))
    staged = staged.select("*", T.has_stack_trace(body, text).alias("_stack"), resource_flat(ev).alias("resource_flat"))
    staged = J.compute_once(
        staged,
        _wait=_num_capture(F.when(T.may_match(text, T.POOL_WAIT), body), T.POOL_WAIT),
        _retry_body=T.extract(F.when(T.may_match(text, T.RETRY_BODY), body), T.RETRY_BODY))
    staged = staged.select("*", T.body_category(body, text, F.col("_stack")).alias("_category"),
                           T.matches(body, T.LATENCY_GATE, text).alias("_lat_gate"))
    retry_body = F.when(F.col("_retry_body").isNotNull(),
                        F.coalesce(try_cast("_retry_body", "bigint"), F.lit(0)))
    retry = (F.when(retry_body > F.col("_retry_attr"), retry_body)
             .otherwise(F.col("_retry_attr"))).cast("bigint")
    status = F.col("_status")
    cls = status_class(status)
    sev = F.col("_sev")
    features = F.struct(
        F.col("_gc_pause").alias("gc_pause_ms"),
        F.col("_gc").alias("has_gc_event"),
        F.col("_exc").alias("has_exception"),
        F.col("_exc_type").alias("exception_type"),
        F.col("_latency").alias("latency_ms"),
        F.col("_conn_fail").alias("connection_failure"),
        F.coalesce(F.col("_wait"), F.lit(0.0)).alias("connection_wait_ms"),
        status.alias("http_status"),
        cls.alias("http_status_class"),
        (status >= 500).alias("is_server_error"),
        ((status >= 400) & (status < 500)).alias("is_client_error"),
        high_severity(sev).alias("high_severity"),
        F.col("_stack").alias("has_stack_trace"),
        F.octet_length(body).cast("bigint").alias("log_body_length_bytes"),
        F.col("_category").alias("log_body_category"),
        severity_num(sev).alias("severity_num"),
        retry.alias("retry_attempt"),
        F.col("_span").alias("span_duration_ms"))
    is_metric = (high_severity(sev) | F.col("_gc") | F.col("_exc") | F.col("_conn_fail")
                 | F.col("_wait").isNotNull() | (retry > 0) | (status >= 500))
    out = J.compute_once(staged, is_metric=is_metric).select(
        "*",
        F.when(F.col("_gc"), F.coalesce(_num_capture(body, T.GC_PAUSE), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("_gc_pause"),
        F.when(F.col("_exc"), F.coalesce(T.extract(body, T.EXCEPTION_TYPE, case_sensitive=True),
                                         F.lit(""))).otherwise(F.lit("")).alias("_exc_type"),
        F.when(F.col("_lat_gate"), F.coalesce(_num_capture(body, T.LATENCY_VALUE), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("_latency"))
    out = out.select("*", features.alias("ml_features"), F.col("_wait").isNotNull().alias("pool_wait_matched"))
    return out.drop("_status", "_retry_attr", "_start", "_end", "_span", "_stack", "_gc", "_exc",
                    "_lat_gate", "_conn_fail", "_wait", "_retry_body", "_category", "_gc_pause",
                    "_exc_type", "_latency")
