"""Continuous efficiency index with Structured Streaming.

Biowaste and case log rows are read as two file streams from a landing
folder (``<landing>/biowaste_log``, ``<landing>/or_case_log``) and unioned
into one stream of ``(log, file_id, row_no, year, month, measure)``. The
stateful part runs in Spark's state store:

* ``dropDuplicates(log, file_id, row_no)`` drops replayed rows; it keeps one
  key per sheet row without a watermark, because genuine rows may be
  logged months late and must still count;
* ``groupBy(log, year, month)`` keeps the running sums per period.

In update mode each micro-batch emits the periods whose sums changed, and
``foreachBatch`` upserts them into a period table (a new committed run per
batch, so a re-run batch writes the same values again). The index is then a
join of the two logs' period sums, exactly as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wasteline.functions.numbers import parse_number
from wasteline.functions.text import clean_label
from wasteline.operators import efficiency as eff
from wasteline.sources import publish

BIOWASTE_SCHEMA = (
    "file_id bigint, row_no bigint, year string, month string, weight_lbs string, department string, "
    "container_tag string, logged_at timestamp"
)
CASES_SCHEMA = (
    "file_id bigint, row_no bigint, case_ref string, year string, month string, surgery_hours string, "
    "room string, service_line string, case_note string, logged_at timestamp"
)
PERIODS = "periods"
PERIODS_SCHEMA = "log string, year string, month string, total double, n bigint"


def log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Both logs as one stream of cleaned period rows, tagged by log."""

    def read(name: str, schema: str, measure: str, log: str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{landing}/{name}")
            .select(
                F.lit(log).alias("log"),
                "file_id",
                "row_no",
                clean_label("year").alias("year"),
                clean_label("month").alias("month"),
                parse_number(measure).alias("measure"),
            )
        )

    return read("biowaste_log", BIOWASTE_SCHEMA, "weight_lbs", "biowaste").unionByName(
        read("or_case_log", CASES_SCHEMA, "surgery_hours", "cases")
    )


def running_periods(rows: DataFrame) -> DataFrame:
    """Replays dropped, then running sum and count per log and period (state store)."""
    return (
        rows.dropDuplicates(["log", "file_id", "row_no"])
        .groupBy("log", "year", "month")
        .agg(F.sum("measure").alias("total"), F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def upsert_periods(spark: SparkSession, root: str):
    """``foreachBatch`` function replacing changed periods in the stored period table."""

    def run(changed: DataFrame, batch_id: int) -> None:
        s = changed.sparkSession
        current = publish.read_latest(s, root, PERIODS, "table", schema=PERIODS_SCHEMA, optional=True)
        keys = ["log", "year", "month"]
        table = current.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*current.columns))
        w = publish.RunWriter.start(s, root, PERIODS)
        n = w.write(table, "table")
        w.commit({"periods": n, "batch": batch_id})

    return run


def start_index_stream(
    spark: SparkSession, landing: str, state: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the continuous index; read it with ``maintained_index(spark, state)``."""
    return (
        running_periods(log_stream(spark, landing, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_periods(spark, state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def maintained_index(spark: SparkSession, state: str, factor: float = eff.FACTOR) -> DataFrame:
    """The efficiency index from the maintained period sums."""
    periods = publish.read_latest(spark, state, PERIODS, "table", schema=PERIODS_SCHEMA, optional=True)
    bio = periods.where(F.col("log") == "biowaste").select("year", "month", F.col("total").alias("bio_weight"))
    hrs = periods.where(F.col("log") == "cases").select("year", "month", F.col("total").alias("surg_hours"))
    return eff.index_rows(eff.join_periods(bio, hrs), factor).drop("year", "month")
