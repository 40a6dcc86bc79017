"""Tables that a job writes for itself, in the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without one gets a temporary folder; a cluster
    without one is an error, because executors could not see each other's files.
    """
    context = spark.sparkContext
    directory = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        directory = f"file://{tempfile.mkdtemp(prefix='emberlog-')}"
    if not context.getCheckpointDir():
        context.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run, below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps read the files, so a lost executor costs them only their own
    tasks, and nothing before this point is computed twice.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` bytes for as long as this lasts.

    Spark's own limit suits short rows. With whole texts, a batch of it takes much
    memory in every Python worker and the same again in the JVM, and both keep it for later tasks.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)
