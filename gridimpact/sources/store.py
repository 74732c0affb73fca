"""A keyed summary table kept as immutable snapshots and an append-only commit log.

Each merge writes a complete new snapshot and then appends one commit record naming it and
the batch it applied. Readers use the newest commit, so a merge that fails before its commit
leaves the previous snapshot current, and a batch id already in the log is skipped, so
re-applying a batch leaves the table unchanged. Everything lives below one shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from gridimpact.functions.exact import merged_sum

_COMMIT_SCHEMA = "seq long, batch_id string, snapshot string"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def add_rows(keys: Sequence[str], columns: Sequence[str]) -> Combine:
    """Merge by key, adding the numeric columns: new keys are inserted, existing ones updated."""

    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.select(*keys, *columns).unionByName(batch.select(*keys, *columns))
        return both.groupBy(*keys).agg(*(merged_sum(c) for c in columns))

    return combine


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> list:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        except AnalysisException:
            return []
        return log.select("seq", "batch_id", "snapshot").collect()

    def applied_batches(self) -> set[str]:
        return {r.batch_id for r in self._log()}

    def head(self):
        log = self._log()
        return max(log, key=lambda r: r.seq) if log else None

    def read(self) -> DataFrame | None:
        head = self.head()
        return None if head is None else self.spark.read.parquet(head.snapshot)

    def merge(self, batch_id: str, batch: DataFrame, combine: Combine) -> bool:
        """Apply one batch; returns False when the batch was applied before."""
        log = self._log()
        if any(r.batch_id == batch_id for r in log):
            return False
        head = max(log, key=lambda r: r.seq) if log else None
        merged = batch if head is None else combine(self.spark.read.parquet(head.snapshot), batch)
        seq = 0 if head is None else head.seq + 1
        snapshot = f"{self.path}/snapshots/{seq:08d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(snapshot)
        record = self.spark.createDataFrame([(seq, batch_id, snapshot)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True
