"""Survey CSV parsing over physical lines (made-up respondents)."""

from cohortlens.sources import survey as S

WIDTH = 39


def line_rows(name, lines):
    return [(name, i + 1, text) for i, text in enumerate(lines)]


def make_lines():
    broad = ["Unnamed: 0", "Pupil details", "", "", ""] + ["Background"] + [f"Unnamed: {i}" for i in range(6, 10)] \
        + ["How often"] + [""] * 17 + ["Other items"] + [""] * 9 + ["Comments"]
    items = ["", "Respondent ID", "Classification", "Local authority", "Year group"] + [f"Bg {i}" for i in range(5)] \
        + [f"Q {i}" for i in range(18)] + ["Café food", "Café food"] + [f"Item {i}" for i in range(8)] + ["Comment"]
    rec1 = ["1", "r1", "Academy", '"Town, North"', "Year 7"] + ["x"] * 5 + ["Never"] * 18 + ["y"] * 10 + ['"say ""hi"""']
    rec2 = ["2", " r2 ", "", '"Town, North"', "Year 8"] + ["x"] * 5 + [" Rarely "] * 18 + ["y"] * 10 + ['"Line one']
    return ["﻿" + ",".join(broad) + "\r", ",".join(items) + "\r", ",".join(rec1) + "\r", ",".join(rec2) + "\r",
            'line two"\r', "3,r3,Academy,Town\r"]


def test_records_headers_and_checks(spark):
    df = spark.createDataFrame(line_rows("f.csv", make_lines()), "extract_file string, line_number bigint, line string")
    data = {r.record_number: r for r in S.read_wide_survey(df).collect()}
    assert sorted(data) == [1, 2, 3]
    assert data[1].local_authority == "Town, North" and data[1].cells[38] == 'say "hi"'
    assert data[2].respondent_id == "r2" and data[2].school_classification is None
    assert data[2].cells[38] == "Line one\nline two" and data[2].cell_count == WIDTH
    assert data[3].cell_count == 4 and data[3].year_group is None
    headers = {r.position: r for r in S.reconstruct_headers(df).collect()}
    assert headers[0].normalized_field_name == "column_0"
    assert headers[1].normalized_field_name == "pupil_details_respondent_id"
    assert headers[3].normalized_field_name == "pupil_details_local_authority"
    assert headers[6].normalized_field_name == "background_bg_1"
    assert headers[28].normalized_field_name == "other_items_cafe_food"
    assert headers[29].normalized_field_name == "other_items_cafe_food_2"
    check = S.validate_survey_extract(df).first()
    assert check.record_count == 3 and check.bad_width_count == 1 and not check.valid


def test_ids_are_salted_hashes(spark):
    import hashlib
    df = spark.createDataFrame(line_rows("f.csv", make_lines()), "extract_file string, line_number bigint, line string")
    ids = {r.record_number: r for r in S.pseudonymize_ids(S.read_wide_survey(df)).collect()}
    doc = "submission_" + hashlib.sha256(b"survey:r1").hexdigest()[:32]
    assert ids[1].document_id == doc
    assert ids[1].event_id == "evt_" + hashlib.sha256(f"{doc}:1".encode()).hexdigest()[:32]
    buckets = {r.respondent_id: r.bucket for r in S.stable_assign(S.read_wide_survey(df)).collect()}
    assert buckets["r1"] == int(hashlib.sha256(b"42:school:r1").hexdigest()[:8], 16) % 4


def test_exports_are_landed_with_a_school_and_period_each(spark):
    """A made-up export of two respondents, one with a comma, quotes and a line break in its comment."""
    import datetime as dt
    import json

    from cohortlens.plans.survey_jobs import envelope_lines
    from cohortlens.sources import survey

    cells = lambda rid, comment: ",".join(["1", rid, "Academy", "North", "Year 7", *["x"] * 5, *["Never"] * 18, *["y"] * 10, comment])
    texts = [",".join(["h"] * 39), ",".join(["i"] * 39), cells("r1", '"a, ""b""'), 'c"', cells("r2", "plain")]
    extracts = spark.createDataFrame([("e.csv", k + 1, t) for k, t in enumerate(texts)], "extract_file string, line_number long, line string")
    valid = survey.validate_survey_extract(extracts)
    assert valid.first().valid
    schools = spark.createDataFrame([("s1", "t1"), ("s2", "t2")], "school_id string, trust_id string")
    periods = spark.createDataFrame([("2024_spring", dt.datetime(2024, 1, 8))], "survey_period string, starts_at timestamp")
    lines = [json.loads(r.envelope) for r in envelope_lines(survey.survey_to_envelopes(extracts, valid), schools, periods).collect()]
    assert len({x["document_id"] for x in lines}) == 2
    for x in lines:
        assert (x["payload"]["school_id"], x["payload"]["trust_id"]) in {("s1", "t1"), ("s2", "t2")}
        assert x["payload"]["survey_period"] == "2024_spring" and len(x["payload"]["answers"]) == 18


def test_an_open_quote_does_not_overflow(spark):
    from cohortlens.sources import survey

    lines = [("e.csv", k + 1, '1,"open' if k == 2 else "a,b,c") for k in range(3000)]
    extracts = spark.createDataFrame(lines, "extract_file string, line_number long, line string")
    assert survey.read_wide_survey(extracts).count() == 0 or survey.records(extracts).count() >= 3
