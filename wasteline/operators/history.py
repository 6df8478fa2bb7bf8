"""Every past state of the ledger as dated rows.

The ledger at a moment is built from the versions that were current then. So
each version counts from its own arrival to that of the next version of its
path, each of its rows gives a ledger row for that span, and spans of equal
rows that touch or overlap become one. Which columns the ledger takes can
change when files come and go; spans are cut where it does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteline.operators import headers as header_ops
from wasteline.operators import ledger as ledger_ops
from wasteline.operators.files import PICKUP_PREFIX, PICKUP_SHEET

#: End of spans that still last.
OPEN = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
CLOSE_DAY = 11


def version_spans(files: DataFrame) -> DataFrame:
    """``file_id, source, since, until`` of each readable pickup version that was current for some time."""
    following = Window.partitionBy("source").orderBy("modified_at", "file_id")
    readable = F.col("error").isNull() & F.coalesce(F.array_contains("sheets", PICKUP_SHEET), F.lit(False))
    spans = files.where(F.col("source").startswith(PICKUP_PREFIX)).select(
        "file_id", "source", readable.alias("readable"), F.col("modified_at").alias("since"),
        F.coalesce(F.lead("modified_at").over(following), F.lit(OPEN)).alias("until"),
    )
    return spans.where(F.col("readable") & (F.col("since") < F.col("until"))).drop("readable")


def merged_spans(rows: DataFrame, *keys: str) -> DataFrame:
    """The longest unbroken spans of rows with equal keys: spans that touch or overlap become one."""
    distinct = rows.select(*keys, "since", "until").distinct()
    in_order = Window.partitionBy(*keys).orderBy("since", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = distinct.withColumn("begins", F.coalesce(F.col("since") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("island", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "island").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("island")


def column_spans(headers: DataFrame, targets=header_ops.TARGETS) -> DataFrame:
    """``from, to`` and the header taken for each target, for every span in which all targets have one.

    ``headers`` are file headers with their spans. A target's own name wins
    while any current file has it, so only the times without one are searched
    for the first similar name. The result has a row per change of columns.
    """
    spark = headers.sparkSession
    names = headers.select("source", "since", "until", F.posexplode("headers").alias("pos", "name")).where("name != ''")
    chosen, cuts = {}, set()
    for column, target in targets:
        exact = merged_spans(names.where(F.col("name") == target).withColumn("target", F.lit(column)), "target")
        spans = sorted((row["since"], row["until"], target) for row in exact.select("since", "until").collect())
        edges = [dt.datetime(1, 1, 2), *(edge for since, until, _ in spans for edge in (since, until)), OPEN.replace(tzinfo=None)]
        gaps = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
        similar = names.where((F.instr(F.lit(target), F.col("name")) > 0) | (F.instr("name", F.lit(target)) > 0))
        within = similar.join(F.broadcast(spark.createDataFrame(gaps, "a timestamp, b timestamp")), (F.col("since") < F.col("b")) & (F.col("until") > F.col("a"))) if gaps else None
        if within is not None:
            within = within.select("source", "pos", "name", F.greatest("since", "a").alias("since"), F.least("until", "b").alias("until"))
            times = within.select(F.explode(F.array("since", "until")).alias("time")).distinct()
            steps = times.select("time", F.lead("time").over(Window.orderBy("time")).alias("next"))
            first = within.join(steps, (F.col("since") <= F.col("time")) & (F.col("time") < F.col("until")))
            first = first.groupBy("time", "next").agg(F.min_by("name", F.struct("source", "pos")).alias("name"))
            spans += [(row["time"], row["next"], row["name"]) for row in first.collect()]
        chosen[column] = spans
        cuts.update(edge for since, until, _ in spans for edge in (since, until))
    cuts, rows = sorted(cuts), []
    for start, end in zip(cuts, cuts[1:]):
        taken = [next((name for since, until, name in chosen[column] if since <= start < until), None) for column, _ in targets]
        if None not in taken:
            rows.append((start, end, *taken))
    return spark.createDataFrame(rows, "from timestamp, to timestamp, " + ", ".join(f"{column} string" for column, _ in targets))


def ledger_history(files: DataFrame, pickup_rows: DataFrame) -> DataFrame:
    """The ledger columns with ``valid_from`` and ``valid_to`` (null while it lasts).

    One row per distinct raw row and longest span in which it gave a ledger
    row with the same values. The rows valid at a moment are the ledger as
    built from the versions landed by then.
    """
    spans = version_spans(files)
    headers = header_ops.file_headers(pickup_rows, spans).join(spans.drop("source"), "file_id").checkpoint()
    taken = column_spans(headers)
    pieces = headers.join(F.broadcast(taken), (F.col("since") < F.col("to")) & (F.col("until") > F.col("from")))
    positions = [F.array_position("headers", F.col(c)).cast("int").alias(f"{t}_pos") for c, t in ledger_ops.TEXT_FIELDS]
    pieces = pieces.select(
        "file_id", "source", F.lit(0).alias("source_rank"), "headers", *positions,
        F.greatest("since", "from").alias("since"), F.least("until", "to").alias("until"),
    )
    aligned = ledger_ops.aligned_rows(pickup_rows, pieces, carried=("since", "until"))
    rows = ledger_ops.ledger_records(ledger_ops.with_clean_fields(aligned.where(~F.col("blank"))), extra=("key", "since", "until"))
    return merged_spans(rows, "key", *ledger_ops.LEDGER_COLUMNS).select(
        *ledger_ops.LEDGER_COLUMNS, F.col("since").alias("valid_from"), F.when(F.col("until") < F.lit(OPEN), F.col("until")).alias("valid_to")
    )


def monthly_closes(history: DataFrame, files: DataFrame) -> DataFrame:
    """Each month's pounds and rows as known at every monthly close, with the change since the close before.

    A month closes on the 11th of the next one, 00:00 UTC. The closes run
    from the first at or after the first delivery to the first at or after
    the last; a month is listed from the first close at which it has rows.
    """
    # months since year 0 of the close that a moment falls into, where a close itself still belongs to its month
    utc = lambda time: F.convert_timezone(F.current_timezone(), F.lit("UTC"), time.cast("timestamp_ntz"))
    shifted = lambda time: utc(time) - F.expr(f"interval {CLOSE_DAY - 1} days") - F.expr("interval 1 microsecond")
    close = lambda time: (F.year(shifted(time)) * 12 + F.month(shifted(time)) - 1).cast("int")
    ends = files.agg(close(F.min("modified_at")).alias("first"), close(F.max("modified_at")).alias("last")).first()
    if ends["first"] is None:
        ends = {"first": 0, "last": -1}
    spans = history.select("month_year", "weight", close(F.col("valid_from")).alias("a"), F.coalesce(close(F.col("valid_to")), F.lit(ends["last"] + 1)).alias("b"))
    # a row counts at the closes from a up to, but without, b
    changes = spans.where("a < b").select("month_year", F.inline(F.array(
        F.struct(F.col("a").alias("close"), F.col("weight").alias("weight"), F.lit(1).alias("n")),
        F.struct(F.col("b").alias("close"), (-F.col("weight")).alias("weight"), F.lit(-1).alias("n")),
    ))).groupBy("month_year", "close").agg(F.sum("weight").alias("adjustment"), F.sum("n").alias("row_change"))
    listed = changes.groupBy("month_year").agg(F.min("close").alias("a")).where(F.col("a") <= ends["last"])
    listed = listed.select("month_year", F.explode(F.sequence("a", F.lit(ends["last"]))).alias("close"))
    so_far = Window.partitionBy("month_year").orderBy("close").rowsBetween(Window.unboundedPreceding, 0)
    closes = listed.join(changes, ["month_year", "close"], "left").na.fill(0, ["adjustment", "row_change"])
    year, month = F.floor(F.col("close") / 12).cast("string"), F.lpad((F.col("close") % 12 + 1).cast("string"), 2, "0")
    return closes.select(
        "month_year", F.concat_ws("-", year, month).alias("close_month"), F.sum("adjustment").over(so_far).alias("weight"),
        F.sum("row_change").over(so_far).alias("rows"), "adjustment", "row_change",
    )
