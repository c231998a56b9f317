"""Intermediate tables on the cluster's shared storage.

A table that several later steps read, or that ends one round of an
iteration, is written once and read back.  That cuts its lineage, computes it
once, and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from medroute.session import run_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
