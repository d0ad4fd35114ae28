"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need whatever the session was built with.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC, microsecond Parquet timestamps and dynamic partition overwrite."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster it must be configured (``spark.checkpoint.dir``); only a local
    session without one gets a private folder, so tests can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticklake-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ticklake-runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def configured(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for a while and then are as they were."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def settled(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write a result once below the shared folder and read it back.

    Later steps then neither compute it again nor see it change when the tables it
    came from are written, and Spark knows its size when it plans joins.

    With ``free_shuffles`` the shuffle files behind the result are deleted once it is
    written. They would otherwise take disk space until Spark's driver happens to collect
    garbage, which matters where they are much larger than the result.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    with configured(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"} if free_shuffles else {}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and ISO text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
