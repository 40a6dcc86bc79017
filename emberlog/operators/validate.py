"""Validation and normalisation of raw events (held as VARIANT ``ev``).

"Present" means the key exists, even when it holds JSON null. Checks run in
the order trace id, span id, service; a later failure overwrites the reason
of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.functions import json as J

TRACE_ID = r"^[a-fA-F0-9]{32}\z"
SPAN_ID = r"^[a-fA-F0-9]{16}\z"


def _hex_id(x: Column, pattern: str) -> Column:
    return J.is_string(x) & F.coalesce(J.text(x).rlike(pattern), F.lit(False))


def trace_id_reason(ev: Column) -> Column:
    x = J.get(ev, "trace_id")
    return (F.when(x.isNull(), F.lit("missing_trace_id"))
            .when(~_hex_id(x, TRACE_ID), F.lit("malformed_trace_id")))


def span_id_reason(ev: Column) -> Column:
    x = J.get(ev, "span_id")
    return F.when(x.isNotNull() & ~_hex_id(x, SPAN_ID), F.lit("malformed_span_id"))


def service_reason(ev: Column) -> Column:
    return F.when(~J.present(ev, "service", "name") & ~J.present(ev, "service_name"),
                  F.lit("missing_service_name"))


def invalid_reason(ev: Column) -> Column:
    """The last failing check's reason, or NULL for a valid event."""
    return F.coalesce(service_reason(ev), span_id_reason(ev), trace_id_reason(ev))


def normalized_service(ev: Column, raw: Column, jpath: Column) -> Column:
    """Service name used for keying, of the event at ``jpath`` in ``raw``.

    With ``service.name`` present, a present flat ``service_name`` wins as
    sent (text, number text, or NULL for JSON null), else ``service.name``
    when it is a string. Without ``service.name``, the flat name when it is a
    string. Everything else is 'unknown'. Text is not trimmed or re-cased.
    """
    nested = J.get(ev, "service", "name")
    flat = J.get(ev, "service_name")
    return (F.when(nested.isNotNull(),
                   F.when(flat.isNotNull(), J.as_sent(ev, raw, jpath, "service_name"))
                   .otherwise(F.coalesce(J.string_or_null(nested), F.lit("unknown"))))
            .otherwise(F.coalesce(J.string_or_null(flat), F.lit("unknown"))))


def validate(events: DataFrame, now: Column, ev: J.Fields | None = None) -> DataFrame:
    """Add ``is_invalid``, ``invalid_reason``, ``validation_warning``,
    ``severity`` (validated), ``timestamp_injected`` and ``service_name``."""
    ev = ev or F.col("ev")
    reason = invalid_reason(ev)
    injected = ~J.present(ev, "timestamp")
    sev = J.get(ev, "severity")
    return events.select(
        "*",
        reason.isNotNull().alias("is_invalid"),
        F.coalesce(reason, F.lit("")).alias("invalid_reason"),
        F.when(injected, F.lit("timestamp_injected")).otherwise(F.lit("")).alias("validation_warning"),
        injected.alias("timestamp_injected"),
        F.when(sev.isNull(), F.lit("INFO")).otherwise(J.text(sev)).alias("severity"),
        normalized_service(ev, F.col("raw"), F.col("_jpath")).alias("service_name"),
        now.alias("aggregator_received_at"))
