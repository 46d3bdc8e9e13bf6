"""The one-record-per-email table, kept current from further files of the legacy export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.legacy import (
    build_merge_candidates,
    merge_candidates_by_email,
    resolve_merged_fields,
)
from tillwise.incremental.backlog import DEFAULT_BATCHES, split_id_ranges
from tillwise.session import concurrently
from tillwise.sources.inbox import LEGACY_FEED, loaded_rows, parse_deliveries
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

TABLE = "legacy_records"
MERGED_LINES_TABLE = "legacy_merged_lines"
LINE_KEYS = ["file_name", "line_no"]


class LegacyTable:
    """The best merge candidates per email, stored with their precedence to avoid rereading rows.

    Row counts are additive, so each line must be merged only once. A ledger tracks individual
    merged lines, since a run may see a partially ingested file. Each table commit records its
    ledger version, so a version orphaned by an interrupted run is ignored.
    """

    def __init__(self, store: Store):
        self.store = store

    def exists(self) -> bool:
        return self.store.exists(TABLE)

    def start(self, legacy: DataFrame) -> None:
        """Initialise the table from the original export."""
        self.store.upsert(
            TABLE, merge_candidates_by_email(build_merge_candidates(legacy)), ["email"]
        )

    def unmerged(self, lines: DataFrame) -> DataFrame:
        """Return the raw or parsed inbox lines not yet merged. Header lines are never merged."""
        version = self._ledger_version()
        return (
            lines.join(
                self.store.read(MERGED_LINES_TABLE, version), LINE_KEYS, "left_anti"
            )
            if version
            else lines
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert loaded rows in one commit. The batch may span multiple or partial files."""
        batch = self.unmerged(batch)
        version = self._ledger_version()
        ledger_commit = (
            self.store.commit(MERGED_LINES_TABLE, version) if version else None
        )
        self.store.upsert_onto(
            ledger_commit, MERGED_LINES_TABLE, batch.select(*LINE_KEYS), LINE_KEYS
        )

        updates = merge_candidates_by_email(
            build_merge_candidates(batch, "line_id", delivered=True)
        )
        existing = self.store.read(TABLE).join(updates, "email", "left_semi")
        metadata = {"ledger": self.store.commit(MERGED_LINES_TABLE).versions[-1]}
        self.store.upsert(
            TABLE,
            merge_candidates_by_email(existing.unionByName(updates)),
            ["email"],
            metadata,
        )

    def read(self) -> DataFrame:
        return resolve_merged_fields(self.store.read(TABLE))

    def _ledger_version(self) -> str | None:
        return self.store.note(TABLE).get("ledger")


def merge_legacy_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge new legacy files from the inbox into the stored table, one record per email.

    The result is equivalent to a full refresh. The original export is read only when the table
    doesn't exist yet. ``new_rows`` counts an email's rows from delivered files.
    """
    sources = Sources(spark, data_dir)
    table = LegacyTable(Store(spark, output_dir))
    pending_lines = table.unmerged(sources["inbox_lines"])
    new_rows, _ = concurrently(
        spark,
        lambda: loaded_rows(parse_deliveries(pending_lines, LEGACY_FEED)),
        lambda: table.exists() or table.start(sources["legacy_customers"]),
    )
    for start_id, end_id in split_id_ranges(new_rows, "line_id", batches):
        table.merge(new_rows.where(F.col("line_id").between(start_id, end_id)))
    return table.read()
