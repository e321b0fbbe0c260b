"""Readers for the workload's stored tables, with explicit schemas.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder given
by the caller. Schemas are explicit so a reader never infers types from data and
column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "submission_events": (
        "envelope string, source_file string, source_file_row_number bigint, "
        "loaded_at timestamp, load_run_id string"),
    "batch_manifests": (
        "batch_id string, schema_version string, data_file string, data_file_sha256 string, "
        "row_count bigint, distinct_event_count bigint, min_source_updated_at string, "
        "max_source_updated_at string, landing_key string, published_at timestamp"),
    "load_runs": (
        "run_id string, batch_id string, source_file string, status string, "
        "expected_row_count bigint, observed_batch_row_count bigint, started_at timestamp, "
        "completed_at timestamp, exit_code int"),
    "load_history": (
        "file_name string, status string, row_count bigint, error_count bigint, "
        "first_error_message string, last_load_time timestamp"),
    "query_log": (
        "query_id string, start_time timestamp, execution_status string, "
        "warehouse_name string, query_tag string"),
    "metering": "start_time timestamp, warehouse_name string, credits_used decimal(38,9)",
    "survey_extracts": "extract_file string, line_number bigint, line string",
    "school_extracts": "extract_file string, line_number bigint, line string",
    "indicator_catalog": (
        "question_code string, indicator_label string, category_code string, "
        "category_label string, scale_code string, direction string, interpretation_note string"),
    "answer_scale": (
        "scale_code string, answer_value string, answer_display_order int, "
        "is_adverse_answer boolean"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A delivery table stored as one large row group scans as a single task, and
    everything before the first shuffle (the JSON parse above all) would run on
    one core. A table of many files already scans in parallel and is left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical NDJSON lines as delivered, one row per appended line."""
    return spread(read_table(spark, tables_dir, "submission_events"))


def indicator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "indicator_catalog")


def answer_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "answer_scale")
