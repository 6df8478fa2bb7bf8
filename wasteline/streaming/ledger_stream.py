"""Continuous ledger build with Structured Streaming.

Pickup rows and workbook versions are read as two file streams from a
landing folder (``<landing>/workbook_files`` and ``<landing>/pickup_rows``),
tagged and unioned into one stream. Each micro-batch, in ``foreachBatch``:

1. lands its rows in an append-only store under ``<state>/landed``, one
   folder per batch id and attempt; an attempt counts once its manifest is
   written, and only the first committed attempt of a batch id is read, so a
   batch re-run after a failure never lands twice;
2. merges them into the stored ledger (``plans.incremental.LedgerStore``):
   rows wait until their file's version and header row have landed, late
   rows of ready files are added, replayed rows are ignored and superseded
   versions are retracted. The merge is idempotent, so a re-run batch
   changes nothing.

Progress (source offsets and committed batch ids) lives in the query's
checkpoint folder; restarting with the same checkpoint resumes after the
last committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wasteline.plans.incremental import LedgerStore
from wasteline.sources import publish

FILES_SCHEMA = "file_id bigint, source string, sheets array<string>, size_bytes bigint, modified_at timestamp, error string"
ROWS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>, loaded_at timestamp"


def _exists(spark: SparkSession, path: str) -> bool:
    return publish._exists(spark, path)


class LandedStore:
    """Append-only store of landed micro-batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed_attempt(self, batch_id: int) -> str | None:
        base = f"{self.root}/batch={batch_id:012d}"
        if not _exists(self.spark, base):
            return None
        fs, p = publish._fs(self.spark, base)
        attempts = sorted(
            s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
        )
        for a in attempts:
            if _exists(self.spark, f"{base}/{a}/{publish.MANIFEST}/_SUCCESS"):
                return f"{base}/{a}"
        return None

    def land(self, batch_id: int, files: DataFrame, rows: DataFrame) -> str:
        """Land one batch unless an attempt of it already committed; return its folder."""
        done = self._committed_attempt(batch_id)
        if done is not None:
            return done
        path = f"{self.root}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
        files.write.mode("errorifexists").parquet(f"{path}/workbook_files")
        rows.write.mode("errorifexists").parquet(f"{path}/pickup_rows")
        self.spark.createDataFrame([(str(batch_id),)], "value string").write.text(f"{path}/{publish.MANIFEST}")
        return path

    def all_rows(self) -> DataFrame:
        """Pickup rows of every committed batch (first committed attempt of each)."""
        if not _exists(self.spark, self.root):
            return self.spark.createDataFrame([], ROWS_SCHEMA)
        fs, p = publish._fs(self.spark, self.root)
        paths = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch="):
                done = self._committed_attempt(int(name[len("batch="):]))
                if done is not None:
                    paths.append(f"{done}/pickup_rows")
        if not paths:
            return self.spark.createDataFrame([], ROWS_SCHEMA)
        return self.spark.read.schema(ROWS_SCHEMA).parquet(*paths)


def tagged_landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """One stream of both landing tables: ``kind`` plus a ``file`` or ``row`` struct."""
    files = (
        spark.readStream.schema(FILES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{landing}/workbook_files")
    )
    rows = (
        spark.readStream.schema(ROWS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{landing}/pickup_rows")
    )
    null_row = F.lit(None).cast("struct<file_id:bigint,row_no:bigint,cells:array<string>,loaded_at:timestamp>")
    null_file = F.lit(None).cast(
        "struct<file_id:bigint,source:string,sheets:array<string>,size_bytes:bigint,modified_at:timestamp,error:string>"
    )
    return files.select(F.lit("file").alias("kind"), F.struct("*").alias("file"), null_row.alias("row")).unionByName(
        rows.select(F.lit("row").alias("kind"), null_file.alias("file"), F.struct("*").alias("row"))
    )


def merge_batch(spark: SparkSession, state: str):
    """The ``foreachBatch`` function: land the batch, then merge it into the stored ledger."""
    landed = LandedStore(spark, f"{state}/landed")
    store = LedgerStore(spark, f"{state}/store")

    def run(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        files = batch.where(F.col("kind") == "file").select("file.*")
        rows = batch.where(F.col("kind") == "row").select("row.*")
        path = landed.land(batch_id, files, rows)
        new_files = s.read.schema(FILES_SCHEMA).parquet(f"{path}/workbook_files")
        new_rows = s.read.schema(ROWS_SCHEMA).parquet(f"{path}/pickup_rows")
        store.merge(new_files, new_rows, landed.all_rows(), wait_for_headers=True)

    return run


def start_ledger_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous ledger build; the maintained ledger is ``LedgerStore(state + '/store')``."""
    writer = (
        tagged_landing_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch(spark, state))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def maintained_ledger(spark: SparkSession, state: str) -> DataFrame:
    return LedgerStore(spark, f"{state}/store").ledger()


def maintained_monthly(spark: SparkSession, state: str) -> DataFrame:
    return LedgerStore(spark, f"{state}/store").monthly()
