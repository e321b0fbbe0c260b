"""Jobs of the change-data-capture chain, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import cdc
from cohortlens.plans.build import Build
from cohortlens.session import new_work_dir

TYPED_COLUMNS = [
    "event_id", "collection_name", "document_id", "operation", "source_version",
    "source_updated_at", "extracted_at", "batch_id", "region", "schema_version", "trust_id",
    "school_id", "school_classification", "year_group", "survey_period", "submitted_at",
    "answers", "source_file", "source_file_row_number", "loaded_at", "load_run_id",
]
EVENT_COLUMNS = [
    "event_id", "document_id", "operation", "source_version", "source_updated_at", "batch_id",
    "trust_id", "school_id", "survey_period", "source_file", "source_file_row_number", "loaded_at",
]
LATEST_COLUMNS = [
    "document_id", "event_id", "operation", "source_version", "source_updated_at",
    "trust_id", "school_id", "survey_period",
]
CURRENT_COLUMNS = [
    "document_id", "event_id", "source_version", "trust_id", "school_id",
    "school_classification", "year_group", "survey_period", "submitted_at",
]
ANSWER_COLUMNS = [
    "document_id", "trust_id", "school_id", "school_classification", "year_group",
    "survey_period", "submitted_at", "question_code", "answer_value",
]


def type_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change rows of accepted files; rows failing a cast are left out (quarantined)."""
    return Build(spark, tables_dir).changes.select(*TYPED_COLUMNS)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted-file lines that fail a cast, with the reason."""
    return cdc.quarantined_envelopes(Build(spark, tables_dir).accepted).select(
        "source_file", "source_file_row_number", "loaded_at", "load_run_id", "envelope", "reason")


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logical change per event id: its earliest delivery."""
    return Build(spark, tables_dir).events.select(*EVENT_COLUMNS)


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning change per document, tombstones kept."""
    return Build(spark, tables_dir).latest.select(*LATEST_COLUMNS)


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents."""
    return Build(spark, tables_dir).current.select(*CURRENT_COLUMNS)


def flatten_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current document and answer key."""
    return cdc.flatten_answers(Build(spark, tables_dir).current).select(*ANSWER_COLUMNS)


def build_response_fact_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified response fact of a full build (not written)."""
    return Build(spark, tables_dir).fact.select(*cdc.FACT_COLUMNS)


def delivery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, how many lines were rejected, quarantined, repeated, superseded, withdrawn or current."""
    stored = f"{new_work_dir(spark, 'outcomes')}/checked"
    cdc.checked_lines(Build(spark, tables_dir).lines).write.parquet(stored)
    return cdc.delivery_outcomes(spark.read.parquet(stored))
