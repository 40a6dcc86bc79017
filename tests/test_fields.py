"""Fields of an event read in one pass, and reports that decode events once."""

from __future__ import annotations

from pyspark.sql import functions as F

from emberlog.functions import json as J
from emberlog.operators.routing import enrich
from emberlog.plans import ingest
from emberlog.sources.hot import decode_hot_records
from emberlog.sources.landed import explode_events
from tests.helpers import NOW, event, hot_record, hot_records, lines


def searches(df, column: str) -> int:
    """How often the plan searches the JSON value ``column`` for a field."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(f"try_variant_get({column}#")


def test_fields_read_together_are_those_read_alone(spark):
    docs = ['{"a":null,"b":{"x.y":[1,1.5]},"c":"t"}', '{"a":12}', '{}', '[1]', '3', 'null', 'made up for the test: no JSON']
    rows = J.read_fields(spark.createDataFrame([(d,) for d in docs], "t string").select(F.try_parse_json("t").alias("v")), "v", ["a", "b", "c"])
    keys = [("a",), ("b",), ("c",), ("b", "x.y")]
    both = [(F.to_json(J.get(v, *k)), J.present(v, *k)) for k in keys for v in (F.col("v"), J.Fields("_fields"))]
    for row in rows.select(*[c.alias(f"c{i}") for i, c in enumerate(sum(both, ()))]).collect():
        for i in range(0, len(row), 4):
            assert row[i:i + 2] == row[i + 2:i + 4]


def test_enrichment_and_hot_records_do_not_search_the_event_for_each_field(spark):
    enriched = enrich(explode_events(lines(spark, [event()])), F.lit(NOW).cast("timestamp"))
    assert searches(enriched.select("ml_features", "is_anomalous", "service_name"), "ev") == 0
    assert searches(decode_hot_records(hot_records(spark, [hot_record(1, "2024-01-01T00:00:05Z", features={})])), "v") == 0


def test_enrichment_reads_each_inner_object_once(spark):
    enriched = enrich(explode_events(lines(spark, [event()])), F.lit(NOW).cast("timestamp"))
    plan = enriched.select("ml_features", "resource_flat", "service_name")._jdf.queryExecution().optimizedPlan().toString()
    assert "$['http.status_code']" not in plan and "$['host.name']" not in plan and "$.name" not in plan


def test_route_throughput_decodes_events_once(spark, tmp_path):
    lines(spark, [event(), event(trace_id="x"), "made up for the test: no JSON"]).write.parquet(str(tmp_path / "landed_json.parquet"))
    spark.createDataFrame([], "export_id string, received_at timestamp, payload string").write.parquet(str(tmp_path / "otlp_exports.parquet"))
    report = ingest.route_throughput(spark, str(tmp_path))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [file_name") == 1
    assert sorted((r.route, r.granularity, r.events, r.events_per_second) for r in report.collect()) == [
        ("cold", "minute", 1, 1 / 60), ("dlq", "hour", 2, 2 / 3600), ("dlq", "minute", 2, 2 / 60)]
