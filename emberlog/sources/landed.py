"""Decoding landed JSON lines into event rows (one per event object)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.functions import json as J

# Top-level fields surfaced as text by ``decode_landed_json``.
TEXT_FIELDS = ["timestamp", "trace_id", "span_id", "service_name", "severity", "body",
               "http_status"]


def explode_events(lines: DataFrame) -> DataFrame:
    """One row per event object of each landed line.

    A line holding an object gives one row; a top-level array gives one row
    per object element (``element_index`` is its position, ``_jpath`` its
    JSON path in the line); any other line
    (invalid JSON, a repeated key, a bare scalar) gives one row with
    ``parsed`` false and a NULL event. The parsed event is the VARIANT column
    ``ev``; all other input columns are kept.
    """
    staged = J.parse_once(lines, "raw", "_doc")
    doc, lead = F.col("_doc"), F.col("_doc_lead")
    kind = (F.when(doc.isNull(), F.lit("bad"))
            .when(lead == "{", F.lit("object"))
            .when(lead == "[", F.lit("array"))
            .otherwise(F.lit("bad")))
    staged = staged.withColumn("_kind", kind).drop("_doc_lead")
    elements = (F.when(F.col("_kind") == "object", F.array(F.col("_doc")))
                .when(F.col("_kind") == "array", F.try_variant_get("_doc", "$", "array<variant>"))
                .otherwise(F.array(F.lit(None).cast("variant"))))
    exploded = staged.select("*", F.posexplode(elements).alias("_pos", "_el"))
    keep = (F.col("_kind") != "array") | J.is_object(F.col("_el"))
    return (exploded.where(keep)
            .withColumn("element_index", F.when(F.col("_kind") == "array", F.col("_pos"))
                        .otherwise(F.lit(0)).cast("int"))
            .withColumn("parsed", F.col("_kind") != "bad")
            .withColumn("_jpath", F.when(F.col("_kind") == "array",
                                         F.concat(F.lit("$["), F.col("_pos").cast("string"),
                                                  F.lit("]"))).otherwise(F.lit("$")))
            .withColumn("ev", F.when(F.col("parsed"), F.col("_el")))
            .drop("_doc", "_kind", "_pos", "_el"))


def decode_landed_json(lines: DataFrame) -> DataFrame:
    """Typed event rows with the top-level fields as text, plus the raw line."""
    ev = explode_events(lines)
    v = F.col("ev")

    def _as_sent(v: Column, *keys: str) -> Column:
        return J.as_sent(v, F.col("raw"), F.col("_jpath"), *keys)

    return ev.select(
        "file_name", "line_no", "element_index", "parsed",
        *[_as_sent(v, name).alias(name) for name in
          ["timestamp", "trace_id", "span_id", "service_name"]],
        _as_sent(v, "service", "name").alias("service_dot_name"),
        *[_as_sent(v, name).alias(name) for name in ["severity", "body", "http_status"]],
        "raw")
