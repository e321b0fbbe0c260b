"""Each check finds a defect planted in otherwise clean made-up rows."""

from pyspark.sql import functions as F

from builders import envelope, file_key, lines_frame
from cohortlens.operators import operations as ops
from cohortlens.operators import quality as Q
from cohortlens.sources.deliveries import batch_folder


def test_grain_and_single_row(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "batch_id string")
    got = {(r.batch_id, r.row_count) for r in Q.check_grain(df, ["batch_id"]).collect()}
    assert got == {(None, 2), ("a", 2)}
    assert Q.check_grain(df.limit(1), []).count() == 0
    assert Q.check_grain(df, []).first().row_count == 5


def test_orphans_and_batch_counts(spark):
    lines = lines_frame(spark, [(file_key("batch_a"), 1, "2024-03-02T08:00:00", "{}"),
                                (file_key("batch_a"), 2, "2024-03-02T08:00:00", "{}"),
                                (file_key("batch_x"), 1, "2024-03-02T08:00:00", "{}")])
    manifests = spark.createDataFrame([("batch_a", 3), ("batch_m", 5)], "batch_id string, row_count long")
    orphans = Q.orphan_keys(lines.select(batch_folder().alias("batch_id")), manifests, "batch_id", "deliveries")
    assert [r.batch_id for r in orphans.collect()] == ["batch_x"]
    got = sorted((r.batch_id, r.delivered_row_count, r.expected_row_count)
                 for r in Q.reconcile_batches(lines, manifests, batch_folder()).collect())
    assert got == [("batch_a", 2, 3), ("batch_m", 0, 5)]


def test_row_rules_and_audit(spark):
    events = spark.createDataFrame([("e1", "upsert", "t", "s", "p", None, {"q": "x"}),
                                    ("e2", "upsert", "t", "s", "p", None, None),
                                    ("e3", "delete", "t", "s", None, None, None)],
                                   "event_id string, operation string, trust_id string, school_id string, "
                                   "survey_period string, submitted_at timestamp, answers map<string,string>")
    events = events.withColumn("submitted_at", F.when(F.col("event_id") == "e1", F.current_timestamp()))
    assert [r.id for r in Q.upsert_payload_violations(events).collect()] == ["e2"]
    runs = spark.createDataFrame([("r1", "SUCCEEDED", 5, 4, True, 0), ("r2", "RUNNING", 5, None, False, None),
                                  ("r3", "SUCCEEDED", 5, 5, True, 0)],
                                 "run_id string, status string, expected_row_count long, observed_batch_row_count long, "
                                 "done boolean, exit_code int")
    runs = runs.withColumn("completed_at", F.when(F.col("done"), F.current_timestamp()))
    assert [r.id for r in Q.audit_status_violations(runs, ops.audit_consistent()).collect()] == ["r1"]


def test_suppression_leak_and_additivity(spark):
    mart = spark.createDataFrame([("t", "s", "p", "q", True, 3), ("t", "s", "p", "q2", True, None),
                                  ("t", "s", "p", "q3", False, 4)],
                                 "trust_id string, school_id string, survey_period string, question_code string, "
                                 "is_suppressed boolean, response_count long")
    leaks = Q.suppression_leaks(mart, "m", "question_code", ["response_count"]).collect()
    assert [(r.item_code, r.column_name) for r in leaks] == [("q", "response_count")]
    drivers = spark.createDataFrame([("t", "s", "p", "c", 1.0, 2.0), ("t", "s", "p", "c", 1.5, 2.0)],
                                    "trust_id string, school_id string, survey_period string, category_code string, "
                                    "category_change_contribution_pp double, category_change_pp double")
    shares = spark.createDataFrame([("t", "s", "p", "q", False, 0.5), ("t", "s", "p", "q", False, 0.5)],
                                   "trust_id string, school_id string, survey_period string, question_code string, "
                                   "is_suppressed boolean, response_rate double")
    out = Q.additivity(drivers, shares).collect()
    assert [(r.check, r.total, r.expected) for r in out] == [("drivers", 2.5, 2.0)]


def test_duplicate_deliveries_and_tenant_isolation(spark):
    typed = spark.createDataFrame([("e1",), ("e1",), ("e2",)], "event_id string")
    logical = spark.createDataFrame([("e1",), ("e2",)], "event_id string")
    assert [(r.event_id, r.ok) for r in Q.duplicate_deliveries(typed, logical).collect()] == [("e1", True)]
    published = spark.createDataFrame([("t1", "t1"), ("t1", "t2")], "_tenant string, trust_id string")
    tenants = spark.createDataFrame([("t1",), ("t3",)], "trust_id string")
    got = {r.trust_id: (r.published_row_count, r.foreign_row_count, r.ok)
           for r in Q.tenant_isolation(published, tenants).collect()}
    assert got == {"t1": (2, 1, False), "t3": (0, 0, False)}


def test_catalog_coverage_issues(spark, data_root):
    import os
    from cohortlens.sources import catalog, tables
    folder = os.path.join(data_root, "sf0.001")
    indicators = tables.indicator_catalog(spark, folder)
    answers = catalog.catalog_answers(indicators, tables.answer_scale(spark, folder))
    fact = spark.createDataFrame(
        [("d1", "sad_or_upset", "Every day", True), ("d2", "sad_or_upset", "Sometimes?", False),
         ("d3", "made_up_question", "Never", False), ("d4", "sad_or_upset", "never", True),
         ("d5", "sad_or_upset", None, None)],
        "document_id string, question_code string, answer_value string, is_adverse_response boolean")
    got = sorted((r.question_code, r.answer_value, r.issue, r.row_count)
                 for r in Q.catalog_coverage(fact, indicators, answers).collect())
    assert got == [("made_up_question", "Never", "uncatalogued_question", 1),
                   ("sad_or_upset", "Sometimes?", "unknown_answer", 1),
                   ("sad_or_upset", "never", "adverse_mismatch", 1)]


def test_a_single_hidden_school_is_recoverable_from_the_trust_total(spark):
    rows = [("t", "s1", "p", "q1", True, None, 9), ("t", "s2", "p", "q1", False, 4, 9), ("t", "s3", "p", "q1", False, 2, 9),  # 9 - 6
            ("t", "s1", "p", "q2", True, None, 9), ("t", "s2", "p", "q2", True, None, 9),  # two hidden schools cover each other
            ("t", "s1", "p", "q3", True, None, None), ("t", "s1", "p", "q4", False, 5, 5), ("t", "s5", "p", "q5", True, None, 3)]
    mart = spark.createDataFrame(rows, "trust_id string, school_id string, survey_period string, question_code string, "
                                       "is_suppressed boolean, adverse_response_count bigint, trust_adverse_response_count bigint")
    found = sorted((r.question_code, r.suppressed_school_id, r.recoverable_adverse_count) for r in Q.differencing_risk(mart).collect())
    assert found == [("q1", "s1", 3), ("q5", "s5", 3)]


def test_recomputed_totals_are_compared_both_ways(spark):
    text = lambda rows: Q.row_text(spark.createDataFrame(rows, "school string, n int"), ["school", "n"])
    found = Q.two_way("m", text([("a", 1), ("b", None), ("b", None)]), text([("a", 2), ("b", None)])).collect()
    assert sorted(map(tuple, found)) == [("m", "mart_only", "a|1"), ("m", "recomputed_only", "a|2")]
