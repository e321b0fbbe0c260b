"""Jobs whose results people read and act on, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import jsonlines as J
from cohortlens.operators import cdc, findings
from cohortlens.plans.build import Build
from cohortlens.session import new_work_dir

PUBLICATION_CUTOFF = "2024-06-03T00:00:00Z"


def cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers by year group and by school type within each trust, small groups hidden."""
    b = Build(spark, tables_dir)
    return findings.cohort_comparison(b.fact, b.indicators, b.min_cohort)


def insight_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main findings of each trust and period in one sentence each, with their figures."""
    return findings.insight_cards(Build(spark, tables_dir).indicator)


def _builds_at(spark: SparkSession, tables_dir: str, cutoff: str) -> tuple[Build, Build]:
    """The build as it stood at ``cutoff`` and as it stands now, from one reading of the lines.

    A file is rejected from the moment that its first malformed line arrived.
    """
    lines = Build(spark, tables_dir).lines
    root = new_work_dir(spark, "restated")
    cdc.type_envelopes(lines).write.parquet(f"{root}/changes")
    flagged = lines.select("source_file", "loaded_at", J.is_malformed(F.col("envelope")).alias("malformed"))
    (flagged.groupBy("source_file").agg(F.bool_or("malformed").alias("rejected"),
                                        F.min(F.when(F.col("malformed"), F.col("loaded_at"))).alias("rejected_since"))
     .where("rejected").write.parquet(f"{root}/rejected"))
    changes, rejected = (spark.read.parquet(f"{root}/{name}") for name in ("changes", "rejected"))
    by_then = F.lit(cutoff).cast("timestamp")
    then, now = Build(spark, tables_dir), Build(spark, tables_dir)
    then.__dict__["changes"] = changes.where(F.col("loaded_at") <= by_then).join(
        rejected.where(F.col("rejected_since") <= by_then), "source_file", "left_anti")
    now.__dict__["changes"] = changes.join(rejected, "source_file", "left_anti")
    return then.materialize("fact"), now.materialize("fact")


def restated_figures(spark: SparkSession, tables_dir: str, cutoff: str = PUBLICATION_CUTOFF) -> DataFrame:
    """School figures published at ``cutoff`` that late, corrected or withdrawn submissions have changed since."""
    then, now = _builds_at(spark, tables_dir, cutoff)
    path = f"{new_work_dir(spark, 'restated')}/cohorts"
    findings.restated_cohorts(then.indicator, now.indicator).write.parquet(path)
    return findings.explain_restatements(spark.read.parquet(path), then.fact, now.fact)
