"""How streams and routed records share out their work."""

from pyspark.sql import functions as F
from emberlog.streaming import sources as SRC

from tests.helpers import hot_record, hot_records


def test_the_rows_of_one_file_are_decoded_by_several_tasks(spark, tmp_path):
    hot_records(spark, [hot_record(i, "2024-01-01T00:00:05Z") for i in range(200)]).coalesce(1).write.parquet(str(tmp_path / "in"))
    tasks = SRC.parquet_stream(spark, str(tmp_path / "in"), SRC.RECORD_SCHEMA).select(F.spark_partition_id().alias("task"))
    query = tasks.writeStream.format("memory").queryName("tasks_of_one_file").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("tasks_of_one_file").distinct().count() == spark.sparkContext.defaultParallelism
