"""Physical plans: no Python on executors, per-group limits applied before
the shuffle, filters pushed into the Parquet scan, one parse per record."""

from __future__ import annotations

import re

from emberlog.plans import cold, hot, ingest
from emberlog.sources.cold import decode_cold_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_batch_reports(spark, small):
    for df in [ingest.ingest_and_route(spark, small), hot.feature_payloads_5m(spark, small),
               cold.anomaly_context_join(spark, small), cold.red_metrics_1m(spark, small)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_per_group_is_limited_before_the_shuffle(spark, small):
    df = hot.representative_traces_5m(spark, small)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()
    ranked = cold.recent_logs_per_window(spark, small)
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().optimizedPlan().toString()


def test_each_record_is_parsed_once(spark, small):
    text = cold.stored_logs(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parseJson(concat([, record_value") == 1
    text = hot.hot_events(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parseJson(concat([, record_value") == 1


def test_scans_read_only_needed_columns(spark, small):
    text = plan(hot.alert_counters_1m(spark, small))
    assert "ReadSchema: struct<record_ts:timestamp,record_value:string>" in text


def test_texts_of_cold_records_are_read_in_one_pass(spark):
    records = spark.createDataFrame([], "topic_partition int, record_offset bigint, record_ts timestamp, record_value string")
    text = decode_cold_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "$.trace_id" not in text and "$.body" not in text
