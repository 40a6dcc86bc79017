"""Session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings applied by ``configure``. UTC everywhere: every timestamp in the
# data model is an instant, and minute/hour/day buckets are UTC buckets.
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the operators assume."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and intermediate tables live below it, so they
    survive the loss of any executor. The setting must point at storage
    every node can reach; only a session on a single machine can do without
    and gets a temporary folder.
    """
    context = spark.sparkContext
    directory = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        directory = f"file://{tempfile.mkdtemp(prefix='emberlog-')}"
    if not context.getCheckpointDir():
        context.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared work folder and read back.

    For reports that need the same decoded rows in several aggregates: the
    source is read and parsed once, not once for each of them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def partitions_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside shuffle into at most one partition a core.

    Every partition costs a task and a state file in each micro-batch, however few its rows, and
    adaptive execution doesn't merge them there. A query keeps its number when it
    starts again. A lower setting of the session stays.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
