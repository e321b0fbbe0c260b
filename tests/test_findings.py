"""Insight cards and restated figures on made-up rows, beyond what the stored tables hold."""

from builders import envelope, file_key, lines_frame
from cohortlens.operators import findings
from cohortlens.plans import review_jobs
from cohortlens.sources.tables import SCHEMAS

SHAPE = ("trust_id string, school_id string, survey_period string, question_code string, indicator_label string, category_code string, "
         "interpretation_note string, answered_response_count long, adverse_response_rate double, period_change_pp double, "
         "trust_gap_pp double, movement_status string")


def test_a_run_passes_over_hidden_periods_and_ends_at_a_low_rate(spark):
    rates = {"2022_autumn": 0.5, "2023_spring": 0.1, "2023_autumn": 0.2, "2024_winter": None, "2024_spring": 0.3, "2024_summer": 0.4}
    rows = [("t", school, period, "q", "Label", "c", "note", 20, rate, None, None, "no_comparison")
            for school in (None, "s2", "s1") for period, rate in rates.items()]
    cards = findings.insight_cards(spark.createDataFrame(rows, SHAPE)).collect()
    assert {(r.survey_period, r.card, r.school_id, r.value) for r in cards} == {
        ("2024_spring", "persistent_high", "s1", 2.0), ("2024_summer", "persistent_high", "s1", 3.0)}
    assert all("s1" in r.headline and r.survey_period in r.headline and "Label" in r.headline for r in cards)


def test_restated_figures_name_their_reasons(spark, tmp_path):
    first, late = "2024-03-02T08:00:00", "2024-07-01T08:00:00"
    rows = [(file_key("b1"), k, first, envelope(f"d{k}", 1, answers={"lonely": "Never"})) for k in range(12)]
    rows += [(file_key("b2"), 1, late, envelope("d0", 2, answers={"lonely": "Often"})),
             (file_key("b2"), 2, late, envelope("d1", 2, op="delete", routing_only=True)),
             (file_key("b2"), 3, late, envelope("d20", 1, answers={"lonely": None})),
             (file_key("b2"), 4, late, envelope("d21", 1, answers={"lonely": "Never"})),
             (file_key("b2"), 5, late, envelope("d22", 1, school="sch_new", answers={"lonely": "Never"}))]
    lines_frame(spark, rows).write.parquet(str(tmp_path / "submission_events.parquet"))
    for name, values in (("indicator_catalog", [("lonely", "Lonely", "c", "C", "often", "up", "note")]),
                         ("answer_scale", [("often", "Often", 1, True), ("often", "Never", 2, False)])):
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [tuple(r)[1:] for r in review_jobs.restated_figures(spark, str(tmp_path)).collect()] == [
        ("sch_1", "2024_spring", "lonely", 12, 13, 12, 12, 0.0, 0.0833, 8.33, 2, 1, 1)]
    assert review_jobs.restated_figures(spark, str(tmp_path), cutoff="2024-08-01T00:00:00Z").count() == 0
