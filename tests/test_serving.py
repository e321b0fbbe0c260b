"""Tenant reads over a small hand-built indicator mart (made-up trusts and schools)."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import serving

MART = ("trust_id string, school_id string, survey_period string, question_code string, category_code string, "
        "is_suppressed boolean, adverse_response_rate double, period_change_pp double, trust_gap_pp double, "
        "movement_status string, coverage_status string, answered_response_count bigint")


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        ("t1", "s1", "2023_autumn", "q", "c", False, 0.2, None, 1.0, "no_comparison", "adequate", 20),
        ("t1", "s1", "2024_spring", "q", "c", False, 0.3, 10.0, 2.0, "worsening", "adequate", 20),
        ("t1", "s2", "2024_spring", "q", "c", False, 0.25, 12.0, 5.5, "worsening", "limited", 15),
        ("t1", "s3", "2024_Spring", "q", "c", True, None, None, None, "stable", "suppressed", 5),
        ("t1", "s2", "2023_spring", "q", "c", False, 0.1, None, 0.0, "no_comparison", "adequate", 30),
        ("t2", "s9", "2024_spring", "q", "c", False, 0.5, 1.0, 0.0, "worsening", "adequate", 40),
    ]
    return spark.createDataFrame(rows, MART)


def test_unknown_tenant_is_refused(spark, mart):
    allowed = spark.createDataFrame([("t1",), ("t2",)], "trust_id string")
    with pytest.raises(serving.SelectionError):
        serving.tenant_scope(mart, "t3", allowed)
    assert serving.tenant_scope(mart, "t2", allowed).count() == 1


def test_domain_order_and_slice_range(spark, mart):
    scoped = mart.where("trust_id = 't1'")
    domain = serving.filter_domain(scoped)
    periods = [r.value for r in domain.where("domain = 'period'").orderBy("sort_key").collect()]
    assert periods == ["2023_spring", "2023_autumn", "2024_Spring", "2024_spring"]
    with pytest.raises(serving.SelectionError):
        serving.series_slice(scoped, domain, "question", "question_code", "unknown")
    rows = serving.series_slice(scoped, domain, "question", "question_code", "q", start="2023_autumn").collect()
    assert [(r.survey_period, r.school_id) for r in rows] == [
        ("2023_autumn", "s1"), ("2024_Spring", "s3"), ("2024_spring", "s1"), ("2024_spring", "s2")]


def test_rankings_number_rows_across_partitions(spark):
    changes = [None if k % 7 == 0 else float(k % 5) for k in range(200)]  # many ties
    rows = [(f"t{k % 3}", f"s{k:03d}", "p" if k % 10 else "other", "q", k % 11 == 0, 0.5, 0.4, change, float(k % 4), "stable", 0.3)
            for k, change in enumerate(changes)]
    table = spark.createDataFrame(rows, "trust_id string, school_id string, survey_period string, question_code string, is_suppressed boolean, "
                                  "adverse_response_rate double, trust_adverse_response_rate double, period_change_pp double, "
                                  "trust_gap_pp double, movement_status string, previous_adverse_response_rate double")
    falling = lambda value: (value is None, -(value or 0))
    shown = [r for r in rows if r[2] == "p"]
    worsening = serving.worsening_schools(table, "q", "p")
    gaps = serving.benchmark_gaps(table, "p")
    assert [(r.position, r.school_id) for r in worsening.collect()] == [
        (k + 1, r[1]) for k, r in enumerate(sorted(shown, key=lambda r: (falling(r[7]), r[0], r[1])))]
    assert [(r.position, r.school_id) for r in gaps.collect()] == [
        (k + 1, r[1]) for k, r in enumerate(sorted((r for r in shown if not r[4]), key=lambda r: (-r[8], falling(r[7]), r[0], r[1])))]
    assert "SinglePartition" not in gaps._jdf.queryExecution().executedPlan().toString()
    assert serving.benchmark_gaps(table, "none").count() == 0


def test_latest_ranking_and_headline(spark, mart):
    ranking = serving.latest_ranking(mart.where("trust_id = 't1'"))
    got = [(r.position, r.school_id, r.survey_period) for r in ranking.orderBy("position").collect()]
    assert got == [(1, "s2", "2024_spring"), (2, "s1", "2024_spring"), (3, "s3", "2024_Spring")]
    head = serving.headline_metrics(ranking).first()
    assert head.worsening_count == 2 and head.leading_school_id == "s2"
    assert head.largest_gap_pp == 5.5 and head.largest_gap_school_id == "s2"
    assert head.answered_total == 40 and head.coverage_warning_count == 2
    empty = serving.headline_metrics(ranking.where("false")).first()
    assert empty.worsening_count == 0 and empty.leading_school_id is None and empty.answered_total == 0


def test_ranking_can_be_a_panel(spark, mart):
    ranking = serving.latest_ranking(mart.where("trust_id = 't1'"))
    panel = serving.panel(ranking, "ranking", [F.col("position")], "question_code", "period_change_pp")
    assert [(r.position, r.school_id, r.value) for r in panel.orderBy("position").collect()] == [
        (1, "s2", 12.0), (2, "s1", 10.0), (3, "s3", None)]


def test_pooled_distribution_hides_shares_of_suppressed(spark):
    dist = spark.createDataFrame(
        [("Never", 1, False, 6), ("Never", 1, True, None), ("Often", 2, False, 4)],
        "answer_value string, answer_display_order int, is_suppressed boolean, response_count bigint")
    out = {r.answer_value: r for r in serving.pooled_distribution(dist).collect()}
    assert out["Never"].is_suppressed and out["Never"].response_rate is None
    assert out["Often"].response_rate == 0.4 and out["Often"].answered_response_count == 10


def test_top_drivers_order(spark):
    drivers = spark.createDataFrame(
        [("s1", "a", None, 1.0, 3), ("s1", "b", -4.0, 2.0, 1), ("s2", "c", 4.0, 2.0, 1), ("s1", "d", 1.0, 0.5, 2)],
        "school_id string, question_code string, category_change_contribution_pp double, indicator_change_pp double, "
        "driver_rank int")
    got = [(r.rank_in_result, r.school_id, r.question_code) for r in serving.top_drivers(drivers, 3).collect()]
    assert got == [(1, "s1", "b"), (2, "s2", "c"), (3, "s1", "d")]
