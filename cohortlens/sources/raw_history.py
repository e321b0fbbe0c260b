"""The raw-history load: accepted delivery lines appended once, with a file ledger.

One load writes three parts into one new folder -- accepted lines, ledger rows
(every file it decided on) and quarantined files -- and then publishes that
folder with a single commit-log entry. The raw rows and the ledger therefore
become visible together or not at all, so a crash can never load a file twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sizing import bounded_broadcast
from cohortlens.sources import deliveries as D
from cohortlens.sources.store import CommitLog

RAW_SCHEMA = "source_file string, source_file_row_number bigint, envelope string, loaded_at timestamp"
LEDGER_SCHEMA = ("source_file string, decision string, line_count bigint, malformed_line_count bigint, "
                 "first_bad_row_number bigint, load_id string")
QUARANTINE_SCHEMA = ("source_file string, source_file_row_number bigint, envelope string, "
                     "loaded_at timestamp, load_id string")


class LoadRejected(RuntimeError):
    """A load in ``abort`` mode met a malformed line."""


class RawHistory:
    """Raw history, its load ledger and its quarantine under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)

    def _loads(self) -> list:
        return [r for r in self.log.entries() if r["kind"] in ("load", "forced_load")]

    def _read(self, part: str, schema: str, kinds: tuple[str, ...] = ("load", "forced_load")) -> DataFrame:
        paths = [f"{r['path']}/{part}" for r in self._loads() if r["kind"] in kinds]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def raw(self) -> DataFrame:
        """Every line of the accepted files once, with its earliest load time, and once more for each forced load.

        A file may arrive in several loads. It is judged over all of them, so a malformed line that comes
        late also withdraws the lines before it.
        """
        if len(self._loads()) < 2:
            return self._read("raw", RAW_SCHEMA)
        rejected = self.ledger().where(F.col("decision") == "rejected").select("source_file").distinct()
        once = D.distinct_lines(self._read("raw", RAW_SCHEMA, ("load",)))
        return once.unionByName(self._read("raw", RAW_SCHEMA, ("forced_load",))).join(rejected, "source_file", "left_anti")

    def _not_yet_loaded(self, lines: DataFrame) -> DataFrame:
        """Lines that no load holds, or only with a later load time."""
        if not self._loads():
            return lines
        held = self._read("raw", RAW_SCHEMA).unionByName(self.quarantine().drop("load_id")).groupBy(*D.LINE_KEY).agg(
            F.min("loaded_at").alias("held_since"))
        return lines.join(held, D.LINE_KEY, "left").where("held_since is null or loaded_at < held_since").drop("held_since")

    def ledger(self) -> DataFrame:
        return self._read("ledger", LEDGER_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def load_ids(self) -> set[str]:
        return {r["tag"] for r in self._loads()}

    def load(self, lines: DataFrame, load_id: str | None = None, force: bool = False,
             on_error: str = "skip_file", judged: DataFrame | None = None) -> str:
        """Append the accepted lines that are not yet loaded (all lines if forced).

        ``on_error="skip_file"`` drops every file with a malformed line and records
        it in the quarantine; ``on_error="abort"`` loads nothing if any file has one.
        Idempotent per ``load_id``: a load already committed is not repeated.
        ``judged`` holds the key, load time and ``malformed`` of the same lines, if they were parsed before.
        Returns the load id.
        """
        if on_error not in ("skip_file", "abort"):
            raise ValueError(f"on_error must be skip_file or abort, not {on_error!r}")
        load_id = load_id or f"load_{uuid.uuid4().hex[:12]}"
        if load_id in self.load_ids():
            return load_id
        pending = lines if force else self._not_yet_loaded(lines)
        parsed = lines if judged is None else judged
        verdicts = D.file_verdicts(parsed if force else self._not_yet_loaded(parsed))
        if on_error == "abort":
            bad = verdicts.where(F.col("malformed_line_count") > 0).select("source_file").limit(1).collect()
            if bad:
                raise LoadRejected(f"load {load_id} aborted: {bad[0]['source_file']} has a malformed line")
        folder = self.log.new_path("loads")
        verdicts.select(
            "source_file",
            F.when(F.col("malformed_line_count") > 0, F.lit("rejected")).otherwise(F.lit("accepted")).alias("decision"),
            "line_count", "malformed_line_count", "first_bad_row_number",
            F.lit(load_id).alias("load_id"),
        ).write.parquet(f"{folder}/ledger")
        ledger_part = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")
        # Only the (few) rejected file names are shipped to the scan of the lines.
        rejected_files = bounded_broadcast(
            ledger_part.where(F.col("decision") == "rejected").select("source_file"), D.MAX_BROADCAST_FILES)
        D.distinct_lines(pending.join(rejected_files, "source_file", "left_anti")) \
            .write.parquet(f"{folder}/raw")
        (D.distinct_lines(pending.join(rejected_files, "source_file", "left_semi"))
         .withColumn("load_id", F.lit(load_id))
         .write.parquet(f"{folder}/quarantine"))
        self.log.append(load_id, "forced_load" if force else "load", folder)
        return load_id

    def loaded_rows(self, load_id: str) -> DataFrame:
        """Raw rows appended by one committed load."""
        paths = [f"{r['path']}/raw" for r in self._loads() if r["tag"] == load_id]
        if not paths:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return self.spark.read.schema(RAW_SCHEMA).parquet(*paths)
