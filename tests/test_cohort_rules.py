"""Suppression, benchmark, period change and status rules on hand-built facts (made-up schools)."""

import os

from pyspark.sql import functions as F

from cohortlens.operators import cohorts
from cohortlens.sources.tables import indicator_catalog

FACT_SCHEMA = ("document_id string, trust_id string, school_id string, school_classification string, "
               "year_group string, survey_period string, submitted_at timestamp, question_code string, "
               "answer_value string, is_answered boolean, is_adverse_response boolean")


def fact_rows(school, period, adverse, not_adverse, blank, question="sad_or_upset", trust="t1", cls="Academy"):
    rows, i = [], 0
    for kind, count in (("a", adverse), ("n", not_adverse), ("b", blank)):
        for _ in range(count):
            i += 1
            answered = kind != "b"
            rows.append((f"{school}-{period}-{i}", trust, school, cls, "year_7", period, None, question,
                         "Every day" if kind == "a" else ("Never" if kind == "n" else None),
                         answered, True if kind == "a" else (False if kind == "n" else None)))
    return rows


def analysis(spark, data_root, rows):
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    return cohorts.indicator_analysis(fact, indicator_catalog(spark, os.path.join(data_root, "sf0.001")))


def test_nine_person_cohort_is_suppressed(spark, data_root):
    rows = fact_rows("s1", "2024_spring", 2, 6, 1)
    r = analysis(spark, data_root, rows).first()
    assert r.eligible_submission_count == 9 and r.answered_response_count == 8
    assert r.is_suppressed and r.coverage_status == "suppressed" and r.movement_status == "no_comparison"
    assert r.adverse_response_count is None and r.adverse_response_rate is None and r.missing_response_rate is None
    assert r.trust_adverse_response_count is None and r.trust_adverse_response_rate is None


def test_exactly_ten_is_visible_and_missing_rate_at_limit(spark, data_root):
    rows = fact_rows("s1", "2024_spring", 2, 6, 2)
    r = analysis(spark, data_root, rows).first()
    assert not r.is_suppressed
    assert r.missing_response_rate == 0.2 and r.coverage_status == "limited"


def test_change_gap_and_movement(spark, data_root):
    # Previous period 12 of 100 adverse (0.12); now 14 of 95 (0.1474); a second school makes the trust 0.13.
    rows = (fact_rows("s1", "2024_winter", 12, 88, 0) + fact_rows("s1", "2024_spring", 14, 81, 0)
            + fact_rows("s2", "2024_spring", 12, 93, 0))
    out = {(r.school_id, r.survey_period): r for r in analysis(spark, data_root, rows).collect()}
    r = out[("s1", "2024_spring")]
    assert r.adverse_response_rate == 0.1474 and r.previous_adverse_response_rate == 0.12
    assert r.period_change_pp == 2.74 and r.movement_status == "worsening"
    assert r.trust_adverse_response_rate == 0.13 and r.trust_gap_pp == 1.74


def test_one_point_change_is_worsening(spark, data_root):
    rows = fact_rows("s1", "2023_autumn", 10, 90, 0) + fact_rows("s1", "2024_winter", 11, 89, 0)
    r = [x for x in analysis(spark, data_root, rows).collect() if x.survey_period == "2024_winter"][0]
    assert r.period_change_pp == 1.0 and r.movement_status == "worsening"


def test_spring_before_autumn_and_skipped_period(spark, data_root):
    rows = (fact_rows("s1", "2023_autumn", 5, 15, 0) + fact_rows("s1", "2023_spring", 1, 19, 0)
            + fact_rows("s1", "2024_Summer", 3, 17, 0))
    out = {r.survey_period: r for r in analysis(spark, data_root, rows).collect()}
    assert out["2023_spring"].previous_adverse_response_rate is None
    assert out["2023_autumn"].previous_adverse_response_rate == 0.05
    assert out["2024_Summer"].previous_adverse_response_rate == 0.25


def test_suppressed_now_but_visible_before_is_stable(spark, data_root):
    rows = fact_rows("s1", "2023_autumn", 5, 15, 0) + fact_rows("s1", "2024_spring", 1, 3, 0)
    r = [x for x in analysis(spark, data_root, rows).collect() if x.survey_period == "2024_spring"][0]
    assert r.is_suppressed and r.previous_adverse_response_rate == 0.25
    assert r.period_change_pp is None and r.movement_status == "stable"


def test_mixed_and_null_classifications(spark, data_root):
    rows = (fact_rows("s1", "2024_spring", 1, 5, 0, cls="Academy") + fact_rows("s1", "2024_spring", 1, 5, 0, cls="academy")
            + fact_rows("s2", "2024_spring", 1, 10, 0, cls=None))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {r.school_id: r.school_classification for r in cohorts.cohort_counts(fact).collect()}
    assert got == {"s1": cohorts.MIXED_CLASSIFICATIONS, "s2": cohorts.MIXED_CLASSIFICATIONS}


def test_signal_thresholds_are_exact(spark, data_root):
    rows = fact_rows("s1", "2024_spring", 2, 18, 0) + fact_rows("s2", "2024_spring", 4, 16, 0, question="lonely")
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    cat = indicator_catalog(spark, os.path.join(data_root, "sf0.001"))
    signals = cohorts.support_signals(fact, cat, cohorts.indicator_analysis(fact, cat))
    got = {r.question_code: r.product_signal_level for r in signals.collect()}
    assert got == {"sad_or_upset": "watch", "lonely": "elevated"}
