"""Intermediate tables in the folder all machines share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder of this run's own in `spark.checkpoint.dir`."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    return f"{folder.rstrip('/')}/corpus-{uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """`rows`, computed once and kept as a compressed table that survives lost executors."""
    path = shared_folder(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
