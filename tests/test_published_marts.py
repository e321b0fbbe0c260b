"""What is written and read back, and slices of it, on small made-up marts."""

import datetime as dt
import re

from pyspark.sql import functions as F

from cohortlens.functions import rates as R
from cohortlens.operators import cohorts, operations, quality, serving

TRUSTS = ["007", "012", "", "trust_a"]


def mart(spark, periods=("2024_spring", "2024_autumn", "unknown")):
    rows = [(trust, "s1", period, "happy") for trust in TRUSTS for period in periods]
    return spark.createDataFrame(rows, "trust_id string, school_id string, survey_period string, question_code string") \
        .withColumn("category_code", F.lit("c"))


def test_category_counts_documents_apart_from_answers(spark):
    rows = [("t", "s", "A", "2024_spring", "d1", "q1", True, True), ("t", "s", "A", "2024_spring", "d1", "q2", False, None),
            ("t", "s", "B", "2024_spring", "d2", "q1", True, False), ("t", None, "B", "2024_spring", "d3", "q2", True, True),
            ("t", None, "B", "2024_spring", None, "q2", True, True), (None, "s", "A", "2024_spring", "d4", "q1", True, True)]
    fact = spark.createDataFrame(rows, "trust_id string, school_id string, school_classification string, survey_period string, "
                                 "document_id string, question_code string, is_answered boolean, is_adverse_response boolean")
    catalog = spark.createDataFrame([("q1", "c", "C"), ("q2", "c", "C")], "question_code string, category_code string, category_label string")
    found = cohorts.category_analysis(fact, catalog, k=1)
    assert sorted(map(str, found.select("school_id", "school_classification", "eligible_submission_count", "indicator_count",
                                        "answered_question_response_count", "missing_question_response_count",
                                        "adverse_question_response_count").toPandas().values.tolist())) == [
        "['s', 'Mixed source classifications', 2, 2, 2, 1, 1]", "[None, 'B', 1, 1, 2, 0, 2]"]
    # Sets and texts are not aggregated for each document.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"(ObjectHash|Sort)Aggregate\(keys=\[[^\]]*document_id", plan)


def test_slices_keep_periods_without_a_year(spark):
    one = mart(spark).where("trust_id = 'trust_a'")
    domain = serving.filter_domain(one)
    periods = lambda **bounds: [r.survey_period for r in serving.series_slice(
        one, domain, "question", "question_code", "happy", **bounds).collect()]
    assert periods() == ["2024_spring", "2024_autumn", "unknown"]
    assert periods(start="2024_autumn") == ["2024_autumn", "unknown"]
    assert periods(end="2024_autumn") == ["2024_spring", "2024_autumn"]


def test_a_row_in_another_tenants_folder_is_found(spark, tmp_path):
    rows, path = mart(spark), str(tmp_path / "tenants")
    serving.publish_by_tenant(rows, path)
    tenants = rows.select("trust_id").distinct()
    assert all(r.ok for r in quality.tenant_isolation(serving.published_by_tenant(rows, path), tenants).collect())
    rows.where("trust_id = '012'").limit(1).write.mode("append").parquet(f"{path}/_tenant=t007")
    found = {r.trust_id: r.foreign_row_count for r in quality.tenant_isolation(serving.published_by_tenant(rows, path), tenants).collect()}
    assert found == {"007": 1, "012": 0, "": 0, "trust_a": 0}


def test_share_changes_of_very_large_cohorts(spark):
    counts = [(30_000_000, 100_000_000, 10_000_000, 100_000_000), (1, 3, 1, 2), (1, 800, 0, 1), (0, 1, 1, 800), (1, 2, 1, 0)]
    frame = spark.createDataFrame(counts, "a long, b long, c long, d long")
    found = [r[0] for r in frame.select(R.share_change_points(*map(F.col, "abcd"))).collect()]
    assert [None if x is None else float(x) for x in found] == [20.0, -16.67, 0.13, -0.13, None]


def test_age_in_hours_is_rounded_down(spark):
    loaded = operations.DEFAULT_AS_OF - dt.timedelta(minutes=59, seconds=59, milliseconds=500)
    assert operations.source_freshness(spark.createDataFrame([(loaded,)], "loaded_at timestamp")).first().age_hours == 0
