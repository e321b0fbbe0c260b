"""File-level checks on delivered NDJSON lines: the skip-file rule and the load ledger.

A delivery row is one physical line of a landed file, keyed by
``(source_file, source_file_row_number)``. The same line can appear several
times (forced reloads, rows appended twice); those copies are one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.jsonlines import is_malformed, parse_line
from cohortlens.functions.sizing import bounded_broadcast
from cohortlens.session import shared_root

LINE_KEY = ["source_file", "source_file_row_number"]


def line_verdicts(lines: DataFrame) -> DataFrame:
    """One row per distinct physical line: earliest load time and whether it is malformed.

    Only the key, the load time and a boolean leave the map side, so the shuffle
    is a small fraction of the envelope text. Lines that were parsed before may come with ``malformed`` instead of their text.
    """
    malformed = F.col("malformed") if "malformed" in lines.columns else is_malformed(F.col("envelope"), parse_line(F.col("envelope")))
    flagged = lines.select(*LINE_KEY, "loaded_at", malformed.alias("malformed"))
    return (flagged.groupBy(*LINE_KEY)
            .agg(F.min("loaded_at").alias("loaded_at"),
                 F.bool_or("malformed").alias("malformed"),
                 F.count(F.lit(1)).alias("copies")))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per delivered file: distinct lines, malformed lines, the first bad line."""
    per_line = line_verdicts(lines)
    return (per_line.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if("malformed").alias("malformed_line_count"),
                 F.min(F.when(F.col("malformed"), F.col("source_file_row_number"))).alias("first_bad_row_number"),
                 F.min("loaded_at").alias("first_loaded_at")))


def reject_bad_files(lines: DataFrame) -> DataFrame:
    """Files the skip-file rule rejects: any line that is not exactly one JSON object
    (truncated, or a key repeated at any level) rejects the whole file."""
    return (file_verdicts(lines).where(F.col("malformed_line_count") > 0)
            .select("source_file", "line_count", "malformed_line_count", "first_bad_row_number"))


# Rejected-file lists up to this many files are broadcast to the scan of the deliveries.
MAX_BROADCAST_FILES = 1_000_000


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Delivery rows of files the skip-file rule accepts, as stored (copies kept).

    The rejected-file list (one row per bad file) is checkpointed to the shared
    folder, counted, and broadcast to a left-anti join when its size allows, so
    the delivered text is never shuffled to drop a few files.
    """
    shared_root(lines.sparkSession)
    rejected = reject_bad_files(lines).select("source_file").checkpoint(eager=True)
    return lines.join(bounded_broadcast(rejected, MAX_BROADCAST_FILES), "source_file", "left_anti")


def loaded_file_ledger(load_runs: DataFrame) -> DataFrame:
    """Files recorded as loaded: source files of audited runs that SUCCEEDED."""
    return load_runs.where(F.col("status") == "SUCCEEDED").select("source_file").distinct()


def skip_loaded_files(lines: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """Deliveries of files not yet in the ledger (all deliveries when forced).

    File names compare exactly; row multiplicity is kept.
    """
    if force:
        return lines
    return lines.join(ledger.select("source_file").distinct(), "source_file", "left_anti")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line with its earliest load time; the envelope text is unchanged.

    Repeated lines are found by their keys alone. Only their text is shuffled; copies of a line carry
    identical text, so it is taken from the earliest load. All other lines stay where they are.
    """
    shared_root(lines.sparkSession)
    repeated = lines.groupBy(*LINE_KEY).count().where("count > 1").select(*LINE_KEY).checkpoint()
    keys = bounded_broadcast(repeated)
    columns = [*LINE_KEY, "envelope", "loaded_at"]
    first = (lines.join(keys, LINE_KEY, "left_semi").groupBy(*LINE_KEY)
             .agg(F.min_by("envelope", "loaded_at").alias("envelope"), F.min("loaded_at").alias("loaded_at")))
    return lines.join(keys, LINE_KEY, "left_anti").select(*columns).unionByName(first.select(*columns))


def batch_folder(source_file_col: str = "source_file"):
    """The value of the ``batch_id=`` folder in a landing key, NULL when absent."""
    return F.nullif(F.regexp_extract(F.col(source_file_col), r"(?:^|/)batch_id=([^/]*)/", 1), F.lit(""))
