"""Structured Streaming: continuous raw-history load and continuous state resolution.

Both read delivery files as a file stream and do their work in ``foreachBatch``
with the same batch operators as the batch jobs. Exactly-once output comes from
the commit logs: each micro-batch commits under the tag ``batch-<id>``, and a
micro-batch replayed after a restart finds its tag committed and does nothing.
There is no watermark: corrections of any age count and tombstones never expire,
so the resolved state grows with the number of documents, not with time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.build import Build
from cohortlens.plans.incremental_jobs import IncrementalState
from cohortlens.session import new_work_dir
from cohortlens.sources import tables
from cohortlens.sources.raw_history import RawHistory


FILES_PER_BATCH = 1000  # so that a backlog is not taken in one piece


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Delivery rows (as stored in ``submission_events``) read as a stream of Parquet files.

    ``source`` is a folder of delivery files, or a single stored table file, which is
    then watched in its folder under a file-name filter.
    """
    reader = spark.readStream.schema(tables.SCHEMAS["submission_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = source.rstrip("/").rsplit("/", 1)
    files = spark.read.schema(tables.SCHEMAS["submission_events"]).parquet(source).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    writer.start().awaitTermination()


def auto_ingest(spark: SparkSession, source: str, history_root: str, checkpoint: str,
                files_per_batch: int | None = FILES_PER_BATCH) -> RawHistory:
    """Load each arriving file once into raw history with the skip-file rule."""
    history = RawHistory(spark, history_root)

    def load(batch: DataFrame, batch_id: int) -> None:
        RawHistory(spark, history_root).load(batch, load_id=f"batch-{batch_id}")

    _run(delivery_stream(spark, source, files_per_batch), load, checkpoint)
    return history


def stream_current_state(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                         rules: DataFrame, files_per_batch: int | None = FILES_PER_BATCH) -> IncrementalState:
    """Resolve latest state and the fact from a stream of deliveries, micro-batch by micro-batch."""

    def resolve(batch: DataFrame, batch_id: int) -> None:
        state = IncrementalState(spark, state_root, rules)
        state.apply(batch, f"batch-{batch_id}")

    _run(delivery_stream(spark, source, files_per_batch), resolve, checkpoint)
    return IncrementalState(spark, state_root, rules)


def auto_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivery table into raw history; the result equals the batch load."""
    root = new_work_dir(spark, "auto_ingest")
    source = tables.table_path(tables_dir, "submission_events")
    history = auto_ingest(spark, source, f"{root}/raw", f"{root}/checkpoint")
    return history.raw().select("source_file", "source_file_row_number", "envelope", "loaded_at")


def stream_current_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivery table through state resolution; the final fact equals the batch build."""
    root = new_work_dir(spark, "stream_state")
    source = tables.table_path(tables_dir, "submission_events")
    state = stream_current_state(spark, source, f"{root}/state", f"{root}/checkpoint", Build(spark, tables_dir).rules)
    return state.fact().select("document_id", "question_code", "trust_id", "school_id", "school_classification",
                               "year_group", "survey_period", "submitted_at", "answer_value", "is_answered",
                               "is_adverse_response")
