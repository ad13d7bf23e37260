"""A versioned per-customer summary table that merges batches exactly once.

Each merged batch writes a new version of the summary (Parquet, in a shared folder) and
then records ``(batch_id, version)`` in a ledger table. A batch whose id is already in the
ledger is skipped, so replaying a batch after a failure or a restart changes nothing. A
crash between writing a version and recording it leaves an orphan version that the
ledger never points to, and the batch is merged again on replay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carteira.operators import rfv

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
])


class SummaryTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger"
        self.versions_path = f"{self.root}/versions"

    def _ledger(self) -> list:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).collect()
        except Exception as exc:  # no ledger yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def applied(self) -> set[str]:
        return {r["batch_id"] for r in self._ledger()}

    def current_version(self) -> str | None:
        rows = self._ledger()
        return max(rows, key=lambda r: r["seq"])["version"] if rows else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.versions_path}/{v}")

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge a batch of raw purchase rows; returns False when the batch was already applied."""
        rows = self._ledger()
        if batch_id in {r["batch_id"] for r in rows}:
            return False
        part = rfv.partial_summary(batch)
        current = self.read()
        merged = part if current is None else rfv.combine_summaries(current, part)
        version = f"v{len(rows):06d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("overwrite").parquet(f"{self.versions_path}/{version}")
        entry = self.spark.createDataFrame([(batch_id, len(rows), version)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)
        return True

    def customers(self) -> DataFrame:
        current = self.read()
        if current is None:
            raise ValueError("the summary table is empty")
        return rfv.summary_measures(current)
