"""Publishing outputs so that a failed run never replaces a good one.

Each publish writes a new run folder ``<root>/<output>/run=<run_id>/`` with
Spark's committed writers, then a small manifest (``_manifest``) listing
what was written. A run counts only once its manifest exists; readers take
the newest such run. Nothing is deleted or overwritten in place, so earlier
output stays readable until the caller's retention policy removes it, and a
run that fails midway leaves only an unreferenced folder.

Row counts are taken with ``DataFrame.observe`` while the data is written,
so publishing does not scan the data a second time.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def new_run_id() -> str:
    """A sortable, unique run id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


@dataclass
class RunWriter:
    """Writes the parts of one output run and commits it with a manifest."""

    spark: SparkSession
    root: str
    output: str
    run_id: str
    observed: dict = field(default_factory=dict, repr=False)

    @classmethod
    def start(cls, spark: SparkSession, root: str, output: str) -> "RunWriter":
        return cls(spark, root.rstrip("/"), output, new_run_id())

    @property
    def path(self) -> str:
        return f"{self.root}/{self.output}/run={self.run_id}"

    def write(
        self, df: DataFrame, part: str, fmt: str = "parquet", partition_by=(), single_file: bool = False, metrics=()
    ) -> int:
        """Write one part of the run and return its row count.

        ``metrics`` are extra named aggregate columns observed during the
        same write; their values are kept in ``self.observed[part]``.
        """
        obs = Observation(f"{self.output}_{part}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics)
        if single_file:
            observed = observed.coalesce(1)
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.format(fmt).save(f"{self.path}/{part}")
        self.observed[part] = dict(obs.get)
        return int(obs.get["rows"])

    def commit(self, counts: dict[str, int]) -> None:
        """Write the manifest that makes the run visible to readers."""
        doc = json.dumps({"run_id": self.run_id, "output": self.output, "rows": counts})
        self.spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.path}/{MANIFEST}"
        )


def committed_runs(spark: SparkSession, root: str, output: str) -> list[str]:
    """Run ids of ``output`` that have a manifest, oldest first."""
    base = f"{root.rstrip('/')}/{output}"
    if not _exists(spark, base):
        return []
    fs, p = _fs(spark, base)
    runs = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run=") and _exists(spark, f"{base}/{name}/{MANIFEST}/_SUCCESS"):
            runs.append(name[len("run="):])
    return sorted(runs)


def latest_run_path(spark: SparkSession, root: str, output: str) -> str | None:
    runs = committed_runs(spark, root, output)
    return f"{root.rstrip('/')}/{output}/run={runs[-1]}" if runs else None


def read_latest(
    spark: SparkSession, root: str, output: str, part: str, fmt: str = "parquet", schema=None, optional: bool = False
) -> DataFrame:
    """Read one part of the newest committed run of ``output``.

    With ``optional`` and no committed run, returns an empty frame of
    ``schema``; otherwise a missing output raises ``FileNotFoundError``.
    """
    path = latest_run_path(spark, root, output)
    if path is None:
        if optional and schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no committed run of {output!r} under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/{part}")
