"""Reading the landed tables.

Each table is a Parquet dataset; ``read_table`` only names its columns so
that Catalyst prunes the scan to what the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_JSON = ["file_name", "line_no", "received_at", "raw"]
OTLP_EXPORTS = ["export_id", "received_at", "payload"]
TOPIC_RECORDS = ["topic_partition", "record_offset", "record_ts", "record_key", "record_value"]
METRIC_SAMPLES = ["ts", "metric", "labels", "value"]
FIRED_ALERTS = ["alert_id", "service_name", "alert_type", "severity", "message",
                "window_start", "window_end", "error_rate", "event_count", "triggered_at"]

COLUMNS = {
    "landed_json": LANDED_JSON,
    "otlp_exports": OTLP_EXPORTS,
    "hot_records": TOPIC_RECORDS,
    "cold_records": TOPIC_RECORDS,
    "metric_samples": METRIC_SAMPLES,
    "fired_alerts": FIRED_ALERTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its known columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df
