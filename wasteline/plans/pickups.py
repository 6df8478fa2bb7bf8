"""The pickup ledger build, staged so every report can reuse its steps.

Stages, each a lazy DataFrame:

1. ``current``   - the newest readable version of every pickup path;
2. ``headers``   - each current file's normalised header row;
3. ``names``     - the four resolved column names (a one-row action);
4. ``aligned``   - data rows with their row key (see ``operators.ledger``);
5. ``groups``    - rows grouped by row key, with lineage to sources;
6. ``clean``     - one row per distinct key with its typed fields;
7. ``records``   - the published ledger: year, month_year, site_name,
                   material_class, weight.

The clean ledger itself needs a single shuffle over the data rows (the
de-duplication); the join to per-file headers is planned by Spark, which
broadcasts the header table only while its measured size is under the
session's broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteline.operators import files as files_ops
from wasteline.operators import headers as header_ops
from wasteline.operators import ledger as ledger_ops
from wasteline.session import ensure_checkpoint_dir
from wasteline.sources import tables


@dataclass
class PickupLedger:
    """Lazily built stages of the clean ledger over one set of landing tables."""

    files: DataFrame
    rows: DataFrame
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "PickupLedger":
        return cls(tables.workbook_files(spark, base), tables.pickup_rows(spark, base))

    def as_of(self, cutoff: F.Column) -> "PickupLedger":
        """The ledger as it stood at ``cutoff``: only files and rows landed by then."""
        return PickupLedger(
            files_ops.files_as_of(self.files, cutoff), self.rows.where(F.col("loaded_at") <= cutoff)
        )

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def current(self) -> DataFrame:
        return self._memo("current", lambda: files_ops.current_pickup_files(self.files))

    @property
    def ranked(self) -> DataFrame:
        """Current files with ``source_rank``, their position in source (code-point) order.

        One row per current file, so the global ranking window sorts a
        file-sized table, not the data rows.
        """
        return self._memo(
            "ranked",
            lambda: self.current.withColumn(
                "source_rank", F.row_number().over(Window.orderBy("source")).cast("int")
            ),
        )

    @property
    def headers(self) -> DataFrame:
        """Normalised header row of every current file, checkpointed once.

        Finding the header rows means scanning the cells of the whole table
        (Parquet cannot skip row groups for ``row_no = 0``). The result has
        one row per file, so it is written once to the shared checkpoint
        folder and both the name resolution and the data join read that copy.
        """

        def build():
            headers = header_ops.file_headers(self.rows, self.ranked)
            ensure_checkpoint_dir(headers.sparkSession)
            return headers.checkpoint(eager=True)

        return self._memo("headers", build)

    @property
    def header_list(self) -> DataFrame:
        return self._memo("header_list", lambda: header_ops.combined_header_list(self.headers))

    @property
    def names(self) -> dict[str, str]:
        """Resolved header names; raises ``HeaderResolutionError`` when one is missing."""
        return self._memo("names", lambda: header_ops.resolved_names(self.header_list))

    def aligned_with(self, *extra: str) -> DataFrame:
        """Aligned data rows, also carrying the raw cells under ``extra`` normalised headers."""
        positioned = ledger_ops.with_positions(self.headers, self.names, extra)
        return ledger_ops.aligned_rows(self.rows, positioned, extra)

    @property
    def aligned(self) -> DataFrame:
        return self._memo("aligned", lambda: self.aligned_with())

    def groups_with(self, *headers: str) -> DataFrame:
        """Key groups with lineage and clean fields, also carrying the raw cells under ``headers``."""
        return ledger_ops.with_rep_source(ledger_ops.key_groups(self.aligned_with(*headers), headers), self.ranked)

    @property
    def groups(self) -> DataFrame:
        """Key groups with lineage and clean fields (for per-source reports)."""
        return self._memo("groups", self.groups_with)

    @property
    def clean(self) -> DataFrame:
        """Distinct non-blank rows with their typed fields, dated or not."""
        return self._memo("clean", lambda: ledger_ops.distinct_rows(self.aligned))

    @property
    def records(self) -> DataFrame:
        return self._memo("records", lambda: ledger_ops.ledger_records(self.clean))

    def records_with(self, *headers: str) -> DataFrame:
        """Ledger records plus the raw cells under extra normalised headers (e.g. 'ticket')."""
        clean = ledger_ops.distinct_rows(self.aligned_with(*headers), headers)
        return ledger_ops.ledger_records(clean, extra=headers)

    @property
    def data_rows(self) -> DataFrame:
        """Distinct ``(file_id, row_no)`` data rows of current files, with source."""
        return self._memo("data_rows", lambda: ledger_ops.distinct_data_rows(self.rows, self.current))

    @property
    def domains(self) -> DataFrame:
        return self._memo("domains", lambda: ledger_ops.dimension_values(self.records))

    def checkpointed_records(self) -> DataFrame:
        """The ledger records written once to the shared checkpoint folder and read back.

        Queries that first collect the domains and then aggregate the ledger
        would otherwise build the ledger twice; a reliable checkpoint (in
        ``spark.checkpoint.dir``) builds it once and survives lost executors.
        """

        def build():
            ensure_checkpoint_dir(self.records.sparkSession)
            return self.records.checkpoint(eager=True)

        return self._memo("checkpointed_records", build)

    def checkpointed_domains(self) -> DataFrame:
        """Domains of the checkpointed records."""
        return self._memo(
            "checkpointed_domains", lambda: ledger_ops.dimension_values(self.checkpointed_records())
        )
