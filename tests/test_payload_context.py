"""Feature payloads of a micro-batch with stored logs, and with logs that can't be read."""

from __future__ import annotations

from datetime import datetime
from emberlog.streaming.state import ServiceRates

START = datetime(2024, 1, 1, 0, 0)


def test_stored_rates_are_loaded_without_a_job_and_hold_the_newest_window(spark, tmp_path):
    rates = ServiceRates(str(tmp_path / "rates"))
    batches = [[("a", 0, 0.5), ("a", 300_000, 0.25), ("b", 0, 1.0)], [("a", 600_000, 0.75), ("c", 600_000, 0.0)]]
    for i, rows in enumerate(batches):
        rates.apply(spark.createDataFrame(rows, "service_name string, window_start bigint, error_rate double"), i, 300)
    spark.sparkContext.setJobGroup("load-rates", "stored rates")
    try:
        stored = rates.load(spark, 2)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("load-rates")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(tuple(r) for r in stored.collect()) == [("a", 600_000, 0.75), ("b", 0, 1.0), ("c", 600_000, 0.0)]
