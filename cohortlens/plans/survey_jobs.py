"""Survey-extract jobs, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import stable_bucket
from cohortlens.plans.build import Build
from cohortlens.session import new_work_dir
from cohortlens.sources import landing as L
from cohortlens.sources import survey as S
from cohortlens.sources.tables import table_path

SCHEMA_VERSION = "1.0.0"
REGION = "uk"
COLLECTION = "wellbeing_submissions"
ISO = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Build(spark, tables_dir).table("survey_extracts")


def read_wide_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of every extract with their identifying cells."""
    return S.read_wide_survey(_extracts(spark, tables_dir)).drop("cells")


def reconstruct_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised field names from the two header rows of every extract."""
    return S.reconstruct_headers(_extracts(spark, tables_dir))


def validate_survey_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width, identifier and authority checks per extract file."""
    return S.validate_survey_extract(_extracts(spark, tables_dir))


def pseudonymize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted document ids and version-1 event ids per record."""
    return S.pseudonymize_ids(S.read_wide_survey(_extracts(spark, tables_dir)))


def stable_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School bucket (seed 42, 4 buckets) per distinct respondent."""
    return S.stable_assign(S.read_wide_survey(_extracts(spark, tables_dir)))


def survey_to_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version-1 upserts from valid extracts."""
    extracts = _extracts(spark, tables_dir)
    valid = S.validate_survey_extract(extracts).where(F.col("valid"))
    return S.survey_to_envelopes(extracts, valid).select(
        "event_id", "document_id", "operation", "source_version", "school_classification", "year_group", "answers")


def assigned(rows: DataFrame, choices: DataFrame, key: str, purpose: str, seed: int) -> DataFrame:
    """Give each respondent one row of a reference table, the same one on every run."""
    # Reference tables have one row per school or period, so one task numbers them.
    numbered = choices.withColumn("_place", F.row_number().over(Window.orderBy(key)) - 1)
    bucket = stable_bucket(F.col("respondent_id"), seed, purpose, max(choices.count(), 1))
    return rows.withColumn("_place", bucket).join(numbered, "_place").drop("_place")


def envelope_lines(envelopes: DataFrame, schools: DataFrame, periods: DataFrame, seed: int = 42, period_days: int = 70,
                   batch: Column | None = None) -> DataFrame:
    """Full NDJSON change envelopes (nulls kept) with their landing partition values.

    ``schools`` has school_id and trust_id, ``periods`` survey_period and starts_at; a period lasts ``period_days``. Exports name neither, so
    each respondent is assigned a school, a period and a second within it by a stable hash. One export makes one
    batch, landed under the date of its earliest change; ``batch`` names it, by default after the file.
    """
    placed = assigned(assigned(envelopes, schools.select("school_id", "trust_id"), "school_id", "school", seed),
                       periods.select("survey_period", "starts_at"), "starts_at", "period", seed)
    second = stable_bucket(F.col("respondent_id"), seed, "submission", period_days * 86_400)
    submitted = F.timestamp_add("SECOND", second, F.col("starts_at"))
    payload = F.struct("trust_id", "school_id", "school_classification", "year_group", "survey_period",
                       F.date_format(submitted, ISO).alias("submitted_at"), "answers",
                       F.struct("extract_file", "record_number").alias("provenance"))
    batch = F.concat(F.lit("survey_"), F.substring(F.sha2("extract_file", 256), 1, 16)) if batch is None else batch
    envelope = F.struct(
        "event_id", F.lit(COLLECTION).alias("collection"), "document_id", "operation", "source_version",
        F.date_format(submitted, ISO).alias("source_updated_at"),
        F.date_format(F.timestamp_add("DAY", F.lit(period_days), F.col("starts_at")), ISO).alias("extracted_at"),
        batch.alias("batch_id"), F.lit(REGION).alias("region"), F.lit(SCHEMA_VERSION).alias("schema_version"),
        payload.alias("payload"))
    lines = placed.select(batch.alias("batch_id"), F.to_date(submitted).alias("_day"),
                          F.to_json(envelope, {"ignoreNullFields": "false"}).alias("envelope"))
    days = lines.groupBy("batch_id").agg(F.min("_day").cast("string").alias("date"))
    return lines.join(days, "batch_id").select(F.lit(REGION).alias("region"), F.lit(COLLECTION).alias("collection"),
                                               "date", "batch_id", "envelope")


def survey_to_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read, validate and convert the exports that schools return, land them as gzip NDJSON and return the manifests."""
    extracts, schools, periods = (spark.read.parquet(table_path(tables_dir, name))
                                  for name in ("school_extracts", "survey_schools", "survey_periods"))
    valid = S.validate_survey_extract(extracts).where(F.col("valid"))
    root = new_work_dir(spark, "survey_landing")
    L.write_landing(envelope_lines(S.survey_to_envelopes(extracts, valid), schools, periods), root)
    return L.landed_manifests(spark, root)
