"""Flattening OTLP/JSON log export requests to one row per log record.

An export request nests ``resourceLogs -> scopeLogs -> logRecords``. Each
level is exploded with its position, so every record keeps a stable
reference ``export_id:resource_index:scope_index:record_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.functions import json as J


#: A key/value list, read in one pass. A string value must have been sent as a string; the other kinds are taken as text.
ATTRIBUTES = "array<struct<key: string, value: struct<stringValue: variant, intValue: string, doubleValue: string, boolValue: string>>>"


def _attributes(v: str, path: str) -> Column:
    """The key/value list at ``path``; empty if there is none."""
    return F.coalesce(F.try_variant_get(v, path, ATTRIBUTES), F.array().cast(ATTRIBUTES))


def _value_text(value: Column) -> Column:
    """Text of an OTLP AnyValue: the string, or the number or boolean as text."""
    return F.coalesce(J.string_or_null(value["stringValue"]), value["intValue"], value["doubleValue"], value["boolValue"])


def _attribute(attrs: Column, key: str) -> Column:
    """The AnyValue of the first attribute named ``key`` in a key/value list."""
    return F.get(F.filter(attrs, lambda a: a["key"] == F.lit(key)), 0)["value"]


def _attribute_map(attrs: Column) -> Column:
    """A key/value list as map<string,string>; the first of repeated keys wins."""
    first = F.filter(attrs, lambda a, i: a["key"].isNotNull() & (F.array_position(attrs["key"], a["key"]) == i + 1))
    return F.map_from_entries(F.transform(first, lambda a: F.struct(a["key"].alias("key"), _value_text(a["value"]).alias("value"))))


def flatten_otlp_logs(exports: DataFrame, unreadable: bool = False) -> DataFrame:
    """One row per log record of every export request (repeats kept).

    A payload that is not one whole JSON object has no records. With ``unreadable`` it
    gives one row without any, and a column of that name holds the payload.
    """
    staged = J.parse_once(exports.select("export_id", "received_at", "payload"), "payload", "doc")
    staged = staged.withColumn("unreadable", F.when(F.col("doc").isNull() | (F.col("doc_lead") != "{"), F.col("payload")))
    if not unreadable:
        staged = staged.where("unreadable is null")

    def inside(parent: str, name: str) -> Column:
        """The elements of a list, or one that is missing for an unreadable payload."""
        found = F.try_variant_get(parent, f"$.{name}", "array<variant>")
        return F.when(F.col("unreadable").isNull(), found).otherwise(F.array(F.lit(None).cast("variant")))

    resources = staged.select(
        "export_id", "received_at", "unreadable",
        F.posexplode(inside("doc", "resourceLogs")).alias("resource_index", "rl"))
    resources = resources.withColumn("res_attrs", _attributes("rl", "$.resource.attributes"))
    resources = resources.withColumns({"service": _attribute(F.col("res_attrs"), "service.name"), "host": _attribute(F.col("res_attrs"), "host.name")})
    scopes = resources.select(
        "export_id", "received_at", "unreadable", "resource_index",
        J.string_or_null(F.col("service.stringValue")).alias("service_name"),
        _value_text(F.col("host")).alias("host_name"),
        _attribute_map(F.col("res_attrs")).alias("resource_attributes"),
        F.posexplode(inside("rl", "scopeLogs"))
        .alias("scope_index", "sl"))
    records = scopes.select(
        "*", F.posexplode(inside("sl", "logRecords"))
        .alias("record_index", "lr")).withColumn("attrs", _attributes("lr", "$.attributes"))
    lr = F.col("lr")
    time_ns = F.try_variant_get(lr, "$.timeUnixNano", "bigint")
    observed_ns = F.try_variant_get(lr, "$.observedTimeUnixNano", "bigint")
    trace_id = J.text(J.get(lr, "traceId"))
    span_id = J.text(J.get(lr, "spanId"))
    return records.select(
        "export_id",
        F.col("resource_index").cast("int").alias("resource_index"),
        F.col("scope_index").cast("int").alias("scope_index"),
        F.col("record_index").cast("int").alias("record_index"),
        "service_name", "host_name",
        J.text(J.get(F.col("sl"), "scope", "name")).alias("scope_name"),
        F.when(time_ns.isNull() | (time_ns == 0), observed_ns).otherwise(time_ns)
        .alias("timestamp_ns"),
        J.text(J.get(lr, "severityText")).alias("severity"),
        F.try_variant_get(lr, "$.severityNumber", "int").alias("severity_number"),
        J.string_or_null(J.get(lr, "body", "stringValue")).alias("body"),
        F.when(trace_id != "", trace_id).alias("trace_id"),
        F.when(span_id != "", span_id).alias("span_id"),
        _attribute_map(F.col("attrs")).alias("attributes"),
        "resource_attributes", "received_at", *(["unreadable"] if unreadable else []))


def otlp_as_events(records: DataFrame) -> DataFrame:
    """Re-express flattened OTLP records as event documents (VARIANT ``ev``).

    The document uses the field names of the JSON receiver: ``timestamp``
    (epoch nanoseconds), ``trace_id``, ``span_id``, ``service.name``,
    ``severity``, ``body``, ``attributes`` and ``resource``. Absent values
    are left out, so the validation and feature rules see them as missing.
    """
    doc = F.struct(
        F.col("timestamp_ns").alias("timestamp"),
        F.col("trace_id").alias("trace_id"),
        F.col("span_id").alias("span_id"),
        F.when(F.col("service_name").isNotNull(),
               F.struct(F.col("service_name").alias("name"))).alias("service"),
        F.col("severity").alias("severity"),
        F.col("body").alias("body"),
        F.col("attributes").alias("attributes"),
        F.col("resource_attributes").alias("resource"))
    return records.withColumn("ev", F.parse_json(F.to_json(doc)))
