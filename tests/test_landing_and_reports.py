"""Landed files as a reader finds them, the file ledger, the load report and the trend matrix, on made-up rows."""

import datetime as dt
import gzip
import hashlib
import json

from builders import envelope, lines_frame
from cohortlens.operators import operations, serving
from cohortlens.sources import deliveries as D


def test_loaded_files_are_skipped_unless_forced(spark):
    lines = lines_frame(spark, [(name, k, "2024-03-02T08:00:00", "{}") for name, k in (("a", 1), ("a", 2), ("b", 1), ("b", 1), ("A", 1))])
    runs = spark.createDataFrame([("a", "RUNNING"), ("a", "SUCCEEDED"), ("a", "SUCCEEDED"), ("b", "FAILED")], "source_file string, status string")
    ledger = D.loaded_file_ledger(runs)
    left = lambda **options: sorted(r.source_file for r in D.skip_loaded_files(lines, ledger, **options).collect())
    assert left() == ["A", "b", "b"] and left(force=True) == ["A", "a", "a", "b", "b"]


def test_load_history_shows_the_latest_status_and_the_first_error(spark):
    now = operations.DEFAULT_AS_OF
    ago = lambda days: now - dt.timedelta(days=days)
    rows = [("f1", "LOAD_FAILED", 0, 2, "second", ago(3)), ("f1", "LOAD_FAILED", 0, 1, "first", ago(5)), ("f1", "LOADED", 10, 0, None, ago(1)),
            ("f2", "LOADED", 7, 0, None, ago(2)), ("f1", "LOADED", 99, 9, "too old", ago(20)), ("f3", "LOADED", 5, 0, None, ago(15))]
    history = spark.createDataFrame(rows, "file_name string, status string, row_count bigint, error_count bigint, "
                                          "first_error_message string, last_load_time timestamp")
    assert [tuple(r)[:5] for r in operations.load_history_report(history).collect()] == [
        ("f1", "LOADED", 10, 3, "first"), ("f2", "LOADED", 7, 0, None)]


def test_trend_matrix_has_a_column_for_each_school(spark):
    rows = [("s1", "2024_spring", 0.3, 0.4), ("s2", "2024_spring", None, 0.4), ("s1", "2023_autumn", 0.2, 0.25), ("s3", "2023_autumn", 0.9, 0.25)]
    table = spark.createDataFrame(rows, "school_id string, survey_period string, adverse_response_rate double, trust_adverse_response_rate double")
    found = serving.trend_matrix(table, ["s1", "s2"])
    assert found.columns == ["survey_period", "s1", "s2", "trust_benchmark"]
    assert [tuple(r) for r in found.collect()] == [("2023_autumn", 0.2, None, 0.25), ("2024_spring", 0.3, None, 0.4)]
