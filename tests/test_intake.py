"""Intake of school exports: verdicts, landed batches, manifests, the trend and the profile (made-up respondents)."""

import csv
import datetime as dt
import hashlib
import io
import json

import pytest

from builders import QUESTIONS
from cohortlens.plans import intake_jobs
from cohortlens.sources.tables import SCHEMAS

WIDTH = 39


def export(ids, authority="North", comment="fine", answer="Never", end=""):
    """Lines of one export; cells that hold a comma, quote or line break are quoted."""
    heads = [["h"] * WIDTH, ["", "Respondent", "Type", "Authority", "Year", *["b"] * 5, *[f"Label {q}" for q in QUESTIONS], *["o"] * 10, "Comment"]]
    rows = [[str(k), rid, "Academy", authority, "Year 7", *["x"] * 5, answer, "", *["Never"] * 16, *["y"] * 10, comment] for k, rid in enumerate(ids)]
    out = io.StringIO()
    csv.writer(out, lineterminator=end + "\n").writerows(heads + rows)
    return ("﻿" + out.getvalue()).removesuffix("\n").split("\n")


@pytest.fixture
def tables(spark, tmp_path):
    files = {
        "a.csv": export(["r1", " r2 "], comment='one, "two"\r\nthree', end="\r"),
        "b.csv": export(["r1", "r3"], answer="Often"),
        "c.csv": export(["r4", "r4"]),
        "d.csv": export(["r1", " r2 "], comment='one, "two"\r\nthree', end="\r"),
        "e.csv": export(["r5"]),
        "f.csv": export([]),
    }
    lines = [(name, k + 1, line) for name, texts in files.items() for k, line in enumerate(texts)]
    frames = {
        "school_extracts": (lines + lines[:3], SCHEMAS["school_extracts"]),
        "survey_schools": ([("s1", "t1"), ("s2", "t1"), ("s3", "t2")], "school_id string, trust_id string"),
        "survey_periods": ([("2024_spring", dt.datetime(2024, 1, 8)), ("2023_autumn", dt.datetime(2023, 9, 4))],
                           "survey_period string, starts_at timestamp"),
        "indicator_catalog": ([(q, f"Label {q}", "cat", "Cat", "often", "up", "note") for q in QUESTIONS] +
                              [("absent", "No such label", "cat", "Cat", "often", "up", "note")], SCHEMAS["indicator_catalog"]),
        "answer_scale": ([("often", "Often", 1, True), ("often", "Never", 2, False)], SCHEMAS["answer_scale"]),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), files


def test_each_export_is_judged_and_only_accepted_ones_land(spark, tables, tmp_path):
    folder, files = tables
    sha = {name: hashlib.sha256("\n".join(texts).encode()).hexdigest() for name, texts in files.items()}
    announced = [("a.csv", sha["a.csv"].upper(), 2), ("b.csv", None, None), ("e.csv", sha["e.csv"], 7)]
    expected = spark.createDataFrame(announced, "extract_file string, source_file_sha256 string, response_count long")
    root = tmp_path / "intake"
    found = {r.extract_file: r for r in intake_jobs.export_intake(spark, folder, expected, str(root)).collect()}
    assert {name: r.outcome for name, r in found.items()} == {
        "a.csv": "landed", "b.csv": "landed", "c.csv": "invalid", "d.csv": "resent", "e.csv": "unexpected", "f.csv": "invalid"}
    assert {name: r.source_file_sha256 for name, r in found.items()} == sha
    assert found["c.csv"].response_count == 2 and found["c.csv"].batch_id is None and found["c.csv"].field_names is None
    assert found["a.csv"].batch_id == "batch_m1_" + sha["a.csv"][:12] and len(found["a.csv"].field_names) == WIDTH
    assert set(found["a.csv"].question_fields) == set(QUESTIONS)
    assert found["a.csv"].question_fields["lonely"] == "h_label_lonely"

    manifests = [json.loads(line) for path in root.glob("manifests/*/*.json") for line in path.read_text().splitlines()]
    assert {(m["source_file"], m["row_count"], m["response_count"], m["source_file_sha256"]) for m in manifests} == {
        (name, 2, 2, sha[name]) for name in ("a.csv", "b.csv")}
    for m in manifests:
        assert hashlib.sha256((root / "landing" / m["landing_key"]).read_bytes()).hexdigest() == m["data_file_sha256"]
        assert m["question_fields"]["happy"] == "h_label_happy" and m["field_names"][1] == "h_respondent"


def test_every_landed_record_counts_once_for_each_question(spark, tables):
    rows = intake_jobs.exports_to_trend(spark, tables[0]).collect()
    totals = {}
    for r in rows:
        counts = totals.setdefault(r.question_code, [0, 0, 0])
        for k, name in enumerate(("eligible_submission_count", "answered_response_count", "adverse_response_count")):
            counts[k] += r[name]
    # Landed: a.csv, b.csv and e.csv with five records, of which the two of b.csv say Often to the first question.
    assert totals == {**{q: [5, 5, 0] for q in QUESTIONS}, QUESTIONS[0]: [5, 5, 2], QUESTIONS[1]: [5, 0, 0], "absent": [5, 0, 0]}
    respondent = {rid: (["s1", "s2", "s3"][int(hashlib.sha256(f"42:school:{rid}".encode()).hexdigest()[:8], 16) % 3],
                        ["2023_autumn", "2024_spring"][int(hashlib.sha256(f"42:period:{rid}".encode()).hexdigest()[:8], 16) % 2])
                  for rid in ("r1", "r2", "r3", "r5")}
    assert {(r.school_id, r.survey_period) for r in rows} == set(respondent.values())


def test_profile_equals_a_plain_recount(spark, tables):
    folder, files = tables
    want = {}
    for name, texts in files.items():
        heads, *rows = [None, *list(csv.reader(io.StringIO("\n".join(texts).removeprefix("﻿") + "\n", newline="")))[2:]]
        for place in (1, 10, 11, 38):
            files_, values = want.setdefault(place, (set(), []))
            files_.add(name)
            values += [row[place].strip(" ").replace("\r\n", "\n") for row in rows]
    names = {1: "h_respondent", 10: f"h_label_{QUESTIONS[0]}", 11: f"h_label_{QUESTIONS[1]}", 38: "h_comment"}
    found = {r.normalized_field_name: tuple(r)[1:] for r in intake_jobs.profile_exports(spark, folder).collect()}
    assert len(found) == WIDTH
    for place, (files_, values) in want.items():
        filled = [v for v in values if v]
        assert found[names[place]] == (len(files_), len(values), len(filled), len(set(filled)))
