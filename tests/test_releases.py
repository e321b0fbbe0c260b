"""Publication to tenants, acceptance rules, line fates and dashboard documents, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from builders import envelope, file_key, lines_frame
from cohortlens.operators import cdc, quality, serving


def test_acceptance_counts_what_breaks_each_rule(spark, tmp_path):
    mart = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2), ("b", -1)], "k string, n int")
    broken = {("m", "unique_key"): quality.check_grain(mart, ["k", "n"]), ("m", "nonnegative"): mart.where("n < 0"),
              ("m", "single_row"): quality.check_grain(mart, []), ("m", "filled"): mart.where("n is null")}
    out = {r.rule: (r.checked_row_count, r.violation_count, r.ok)
           for r in quality.acceptance({"m": mart}, broken, str(tmp_path / "violations")).collect()}
    assert out == {"unique_key": (5, 2, False), "nonnegative": (5, 1, False), "single_row": (5, 1, False), "filled": (5, 0, True)}
    assert spark.read.parquet(str(tmp_path / "violations")).count() == 4


def test_every_delivered_line_has_one_fate(spark, tmp_path):
    first, second, bad = file_key("b1"), file_key("b2"), file_key("b3")
    at = "2024-03-02T00:00:00+00:00"
    rows = [
        (first, 1, at, envelope("d1", 1)), (first, 2, at, envelope("d2", 1)), (first, 3, at, envelope("d3", 1)),
        (first, 3, at, envelope("d3", 1)),                          # stored twice
        (first, 4, at, envelope("d4", 1, updated="12:30")),         # no instant
        (second, 1, at, envelope("d1", 2)), (second, 2, at, envelope("d2", 2, op="delete")),
        (second, 3, at, envelope("d3", 1)),                         # delivered again
        (bad, 1, at, envelope("d5", 1)), (bad, 2, at, '{"event_id": "cut'),
    ]
    lines = lines_frame(spark, rows)
    cdc.checked_lines(lines).write.parquet(str(tmp_path / "checked"))
    out = {r.source_file: tuple(r)[1:] for r in cdc.delivery_outcomes(spark.read.parquet(str(tmp_path / "checked"))).collect()}
    # rows, rejected, quarantined, repeated, superseded, withdrawn, current
    assert out == {first: (5, 0, 1, 1, 2, 0, 1), second: (3, 0, 0, 1, 0, 1, 1), bad: (2, 2, 0, 0, 0, 0, 0)}


def test_default_school_of_the_driver_list_is_the_latest_known_change(spark):
    rows = [("s2", "2023_autumn", "q1", 9.0, 1), ("s2", "2024_spring", "q1", 2.0, 1), ("s2", "2024_spring", "q2", None, 2),
            ("s3", "2024_spring", "q1", 5.0, 1), ("s1", "2024_summer", "q1", None, 1)]
    drivers = spark.createDataFrame(rows, "school_id string, survey_period string, question_code string, "
                                          "category_change_contribution_pp double, driver_rank int")
    pick = lambda *chosen: [(r.school_id, r.survey_period, r.question_code) for r in serving.school_drivers(drivers, *chosen).collect()]
    assert pick() == [("s2", "2024_spring", "q1"), ("s2", "2024_spring", "q2")]
    assert pick("s3") == [("s3", "2024_spring", "q1")]
    assert pick("s1", "2024_summer") == [("s1", "2024_summer", "q1")]
    assert pick("s1") == []


def test_dashboard_document_holds_choices_panels_and_freshness(spark, tmp_path):
    rows = spark.createDataFrame([("s1", "2024_spring", "q", 0.5), ("s2", "2023_autumn", "q", None)],
                                 "school_id string, survey_period string, question_code string, rate double")
    panels = serving.panel(rows, "trend", [serving.period_place(F.col("survey_period"))], "question_code", "rate")
    assert [tuple(r) for r in panels.orderBy("position").collect()] == [
        ("trend", 1, "s2", "2023_autumn", "q", None), ("trend", 2, "s1", "2024_spring", "q", 0.5)]
    domain = spark.createDataFrame([("school", "s1", 1), ("school", "s2", 2)], "domain string, value string, sort_key int")
    fresh = spark.sql("select 't' trust_id, now() last_loaded_at, now() latest_source_updated_at, 3L logical_event_count")
    serving.write_snapshot(panels, domain, fresh, {"trust_id": "t", "school_id": None}, str(tmp_path / "document"))
    found = spark.read.json(str(tmp_path / "document")).collect()
    assert len(found) == 1 and found[0].selection.trust_id == "t" and found[0].freshness.logical_event_count == 3
    assert [c.value for c in found[0].choices.school] == ["s1", "s2"]
    assert [p["item_code"] for p in found[0].panels.trend] == ["q", "q"]
