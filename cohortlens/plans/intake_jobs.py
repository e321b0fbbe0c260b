"""Jobs on the exports that schools return, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cdc, cohorts
from cohortlens.plans.build import Build, build_from_fact, build_from_raw_history
from cohortlens.plans.survey_jobs import envelope_lines
from cohortlens.session import new_work_dir
from cohortlens.sources import intake, landing, survey
from cohortlens.sources.raw_history import RawHistory

OUTCOME_COLUMNS = ["extract_file", "source_file_sha256", "response_count", "outcome", "batch_id", "field_names", "question_fields"]
TREND_COLUMNS = ["trust_id", "school_id", "school_classification", "survey_period", "question_code", "eligible_submission_count",
                 "answered_response_count", "missing_response_count", "adverse_response_count", "adverse_response_rate"]


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _stored_records(b: Build, root: str) -> DataFrame:
    return _stored(b.spark, survey.records(b.table("school_extracts")).drop("text"), f"{root}/records")


def land_exports(b: Build, root: str, expected: DataFrame | None = None) -> DataFrame:
    """Judge every export and land the accepted ones; returns the outcome of each file.

    Below ``root``, ``landing`` holds an event batch for each landed file and ``manifests`` its manifest: source and its
    checksum, counts, time range, field names and question fields. Both are written after all files are judged.
    """
    spark = b.spark
    recs = _stored_records(b, root)
    judged = intake.judge_files(survey.extract_checks(recs), intake.file_checksums(b.table("school_extracts")), expected)
    fields = intake.file_fields(survey.header_fields(recs), b.indicators)
    files = _stored(spark, judged.join(fields, "extract_file", "left"), f"{root}/files")

    landed = files.where(F.col("outcome") == intake.LANDED)
    # The catalogue is small and fixed; its codes become the keys of every submission's answers.
    questions = sorted(r[0] for r in b.indicators.select("question_code").distinct().collect())
    events = envelope_lines(intake.submissions(recs, landed, questions), b.table("survey_schools"), b.table("survey_periods"),
                            batch=F.col("batch_id"))
    landing.write_landing(events, f"{root}/landing")
    described = landed.select("batch_id", F.col("extract_file").alias("source_file"), "source_file_sha256", "response_count",
                              "field_names", "question_fields")
    (landing.landed_manifests(spark, f"{root}/landing").join(described, "batch_id")
     .withColumn("batch", F.col("batch_id")).repartition("batch").write.partitionBy("batch").json(f"{root}/manifests"))
    return files.select(*OUTCOME_COLUMNS[:5], *[F.when(F.col("outcome") == intake.LANDED, F.col(c)).alias(c) for c in OUTCOME_COLUMNS[5:]])


def export_intake(spark: SparkSession, tables_dir: str, expected: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Check every returned export, refuse unexpected, invalid and resent ones, and land the rest with manifests."""
    return land_exports(Build(spark, tables_dir), root or new_work_dir(spark, "intake"), expected)


def exports_to_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From returned exports to the response trend: land events, load them, write the fact and the trend."""
    root = new_work_dir(spark, "exports")
    land_exports(Build(spark, tables_dir), root)
    history = RawHistory(spark, f"{root}/raw")
    history.load(landing.landed_lines(spark, f"{root}/landing"))
    rebuilt = build_from_raw_history(spark, tables_dir, history.raw())
    fact = _stored(spark, rebuilt.fact.select(*cdc.FACT_COLUMNS), f"{root}/fact")
    trend = build_from_fact(spark, tables_dir, fact).trend
    return _stored(spark, cohorts.publish_doubles(trend.select(*TREND_COLUMNS)), f"{root}/trend")


def profile_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each field of the returned exports is filled, with how many values and in how many files."""
    return intake.field_profile(_stored_records(Build(spark, tables_dir), new_work_dir(spark, "profile")))
