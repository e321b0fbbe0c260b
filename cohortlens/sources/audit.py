"""Audited batch loads: an append-only log of run transitions.

Each run appends ``RUNNING`` before loading and then ``SUCCEEDED`` or ``FAILED``.
A run succeeds only when the raw rows it appended for the batch equal the
manifest's row count; any error during the load closes the run as ``FAILED``
with exit code 1 and re-raises it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortlens.sources.deliveries import batch_folder
from cohortlens.sources.raw_history import RawHistory
from cohortlens.sources.tables import SCHEMAS

AUDIT_SCHEMA = SCHEMAS["load_runs"]


class AuditLog:
    """Append-only run audit with the same columns as ``load_runs``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, row: tuple) -> None:
        part = f"{self.root}/part-{uuid.uuid4().hex}"
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.parquet(part)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.root)
        except AnalysisException:
            # No run has been recorded yet, so the folder does not exist.
            return self.spark.createDataFrame([], AUDIT_SCHEMA)


def audited_load(history: RawHistory, audit: AuditLog, lines: DataFrame, batch_id: str, source_file: str,
                 expected_row_count: int, run_id: str | None = None) -> str:
    """Load one batch file into raw history under an audited run; return the final status."""
    run_id = run_id or f"run_{uuid.uuid4().hex[:16]}"
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit.append((run_id, batch_id, source_file, "RUNNING", expected_row_count, None, started, None, None))
    try:
        history.load(lines.where(F.col("source_file") == source_file), load_id=run_id)
        observed = history.loaded_rows(run_id).where(batch_folder() == batch_id).count()
    except Exception:
        done = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        audit.append((run_id, batch_id, source_file, "FAILED", expected_row_count, None, started, done, 1))
        raise
    status = "SUCCEEDED" if observed == expected_row_count else "FAILED"
    done = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit.append((run_id, batch_id, source_file, status, expected_row_count, observed, started, done,
                  0 if status == "SUCCEEDED" else 1))
    return status
