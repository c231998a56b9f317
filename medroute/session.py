"""Where jobs keep state and intermediate tables.

Checkpoints, stream state and tables written to cut lineage live in the
shared folder the cluster names in ``spark.checkpoint.dir``, so they
survive the loss of any executor.  Only a local session may do without that
setting; it uses a folder under the SQL warehouse instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "medroute"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this library's state: ``spark.checkpoint.dir``
    as configured, else the folder given to ``setCheckpointDir``, else, in a
    local session, a folder under the SQL warehouse."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        base = sc.getCheckpointDir().rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return f"{base.rstrip('/')}/{_SUBFOLDER}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame checkpoints go to the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back, for results that several steps read."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_BUILT: dict = {}


def built_once(spark: SparkSession, name, build):
    """Column expressions that depend only on column names, built once per
    application and reused by every plan that needs them.

    Building a wide expression costs one round trip to the JVM per node;
    reusing the finished, still unresolved expressions keeps plan
    construction cheap when many jobs run in one application.
    """
    key = (spark.sparkContext.applicationId, name)
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


@contextmanager
def stream_state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB, which timers need and which holds more than memory does."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)
