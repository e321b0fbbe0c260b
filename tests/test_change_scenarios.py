"""Change scenarios applied to a baseline of version-1 documents."""

import os

import pytest
from pyspark.sql import functions as F

from builders import QUESTIONS, envelope, file_key, lines_frame
from cohortlens.plans.build import build_from_lines
from cohortlens.operators import cdc
from cohortlens.sources import deliveries as D
from cohortlens.sources.raw_history import RawHistory

N = 6


def scenario_rows():
    base = [(file_key("batch_base"), i + 1, "2024-03-02T08:00:00", envelope(f"doc{i}", 1, batch="batch_base"))
            for i in range(N)]
    changed = {**{q: "Never" for q in QUESTIONS}, "happy": "Every day"}
    later = [
        (file_key("batch_new", "2024-03-03"), 1, "2024-03-03T08:00:00", envelope("docN1", 1, batch="batch_new")),
        (file_key("batch_new", "2024-03-03"), 2, "2024-03-03T08:00:00", envelope("docN2", 1, batch="batch_new")),
        (file_key("batch_v3", "2024-03-04"), 1, "2024-03-04T08:00:00",
         envelope("doc0", 3, answers=changed, updated="2024-03-04T10:00:00.000Z", batch="batch_v3")),
        (file_key("batch_v3", "2024-03-04"), 2, "2024-03-04T08:00:00",
         envelope("doc0", 3, answers=changed, updated="2024-03-04T10:00:00.000Z", batch="batch_v3")),
        (file_key("batch_late", "2024-03-05"), 1, "2024-03-05T08:00:00",
         envelope("doc0", 2, updated="2024-03-03T10:00:00.000Z", batch="batch_late")),
        (file_key("batch_del", "2024-03-06"), 1, "2024-03-06T08:00:00",
         envelope("doc1", 2, op="delete", routing_only=True, batch="batch_del")),
        (file_key("batch_again", "2024-03-07"), 1, "2024-03-07T08:00:00",
         envelope("doc0", 2, updated="2024-03-03T10:00:00.000Z", batch="batch_again")),
    ]
    return base + later


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_totals_after_change_batches(spark, tables_dir):
    b = build_from_lines(spark, tables_dir, lines_frame(spark, scenario_rows()))
    assert b.lines.count() == N + 7
    assert b.events.count() == N + 5
    assert b.latest.count() == N + 2
    assert b.current.count() == N + 1
    assert b.fact.count() == 18 * (N + 1)
    winner = b.latest.where("document_id = 'doc0'").first()
    assert winner.source_version == 3
    assert b.fact.where("document_id = 'doc0' and question_code = 'happy'").first().answer_value == "Every day"
    tomb = b.latest.where("document_id = 'doc1'").first()
    assert tomb.operation == "delete"
    assert b.fact.where("document_id = 'doc1'").count() == 0


def line(file, row, day, text):
    return (file_key(file), row, f"2024-03-{day:02d}T08:00:00", text)


# Made-up deliveries, each cut into slices in which lines that belong together arrive apart.
CUTS = {
    "a file in two slices": [[line("b1", 1, 2, envelope("d1", 1))], [line("b1", 2, 2, envelope("d2", 1))]],
    "a malformed line in a later slice": [[line("b1", 1, 2, envelope("d1", 1)), line("b2", 1, 2, envelope("d2", 1))],
                                          [line("b1", 2, 3, envelope("d3", 1)[:50])]],
    "another delivery of a withdrawn event": [[line("b1", 1, 2, envelope("d1", 1, event="same"))],
                                              [line("b2", 1, 3, envelope("d1", 2, event="same"))],
                                              [line("b1", 2, 4, envelope("d3", 1)[:50])]],
    "the earliest delivery last": [[line("b2", 1, 5, envelope("d1", 9, event="same"))],
                                   [line("b1", 1, 2, envelope("d1", 1, event="same"))]],
    "no document id": [[line("b1", 1, 2, envelope(None, 1, event="e1"))], [line("b2", 1, 3, envelope(None, 2, event="e2"))]],
}


@pytest.mark.parametrize("slices", CUTS.values(), ids=CUTS)
def test_raw_history_does_not_depend_on_the_cut(spark, tmp_path, slices):
    history = RawHistory(spark, str(tmp_path / "raw"))
    for part in slices:
        history.load(lines_frame(spark, part))
    history.load(lines_frame(spark, slices[0]))
    expected = D.distinct_lines(D.accepted_lines(lines_frame(spark, [row for part in slices for row in part])))
    assert sorted(map(str, history.raw().collect())) == sorted(map(str, expected.collect()))


def test_changes_stored_from_one_parse_equal_typed_envelopes(spark, tables_dir):
    # Made-up deliveries: a truncated line rejects its file, a wrong date only its line.
    rows = scenario_rows() + [line("b8", 1, 8, envelope("d8", 1)), line("b8", 2, 8, envelope("d9", 1)[:50]),
                              line("b9", 1, 9, envelope("d10", 1)), line("b9", 2, 9, envelope("d11", 1, updated="2024-02-30T10:00:00.000Z"))]
    plain, stored = (build_from_lines(spark, tables_dir, lines_frame(spark, rows)) for _ in range(2))
    stored.store_changes()
    assert stored.changes.columns == plain.changes.columns
    assert sorted(map(str, stored.changes.collect())) == sorted(map(str, plain.changes.collect()))
    assert "accepted" not in stored.__dict__


def test_only_whole_objects_and_full_instants_count(spark):
    good = envelope("d1", 1)
    texts = {good: False, good + "\t": False, good + "\r": False, good + ' {"b": 2}': True, good + " x}": True,
             f"{good},{good}": True, "[1]": True, "": True}
    lines = lines_frame(spark, [line(f"f{k}", 1, 2, text) for k, text in enumerate(texts)])
    rejected = {r.source_file for r in D.reject_bad_files(lines).collect()}
    assert [file_key(f"f{k}") in rejected for k in range(len(texts))] == list(texts.values())
    doubtful = [envelope("d", 1, updated=time) for time in ("12:30", "2024", "2024-3-1", "2024-03-01T10:00:00Z")]
    doubtful.append(envelope("d", 1).replace('"source_version": 1, ', ""))
    typed = cdc.type_envelopes(lines_frame(spark, [line("f", k, 2, text) for k, text in enumerate(doubtful)]))
    assert [r.source_file_row_number for r in typed.collect()] == [3]


def test_old_upsert_after_delete_does_not_revive(spark, tables_dir):
    rows = [(file_key("b1"), 1, "2024-03-02T08:00:00", envelope("docY", 1, batch="b1")),
            (file_key("b2"), 1, "2024-03-03T08:00:00", envelope("docY", 3, op="delete", routing_only=True, batch="b2")),
            (file_key("b3"), 1, "2024-03-04T08:00:00", envelope("docY", 2, batch="b3"))]
    b = build_from_lines(spark, tables_dir, lines_frame(spark, rows))
    assert b.current.count() == 0
    assert b.latest.first().operation == "delete"


def test_operation_in_other_case_is_not_current(spark, tables_dir):
    rows = [(file_key("b1"), 1, "2024-03-02T08:00:00", envelope("docZ", 1, op="Upsert", batch="b1"))]
    b = build_from_lines(spark, tables_dir, lines_frame(spark, rows))
    assert b.latest.count() == 1 and b.current.count() == 0


def test_bad_line_rejects_whole_file_and_bad_cast_is_quarantined(spark, tables_dir):
    good = envelope("docA", 1, batch="bx")
    # Made-up corrupted lines: a truncated envelope and one with a repeated nested key.
    truncated = good[: len(good) // 2]
    repeated_key = good.replace('"trust_id": "trust_a"', '"trust_id": "trust_a", "trust_id": "trust_b"')
    bad_time = envelope("docC", 1, updated="2024-02-30T10:00:00.000Z", batch="by")
    rows = [(file_key("bx"), 1, "2024-03-02T08:00:00", good), (file_key("bx"), 2, "2024-03-02T08:00:00", truncated),
            (file_key("bz"), 1, "2024-03-02T08:00:00", repeated_key),
            (file_key("by"), 1, "2024-03-02T08:00:00", envelope("docB", 1, batch="by")),
            (file_key("by"), 2, "2024-03-02T08:00:00", bad_time)]
    lines = lines_frame(spark, rows)
    rejected = {r.source_file: r for r in D.reject_bad_files(lines).collect()}
    assert set(rejected) == {file_key("bx"), file_key("bz")}
    assert rejected[file_key("bx")].first_bad_row_number == 2 and rejected[file_key("bx")].line_count == 2
    typed = cdc.type_envelopes(D.accepted_lines(lines))
    assert [r.document_id for r in typed.collect()] == ["docB"]
    quarantined = cdc.quarantined_envelopes(D.accepted_lines(lines)).collect()
    assert [(q.source_file_row_number, q.reason) for q in quarantined] == [(2, "bad_cast")]


def test_answers_null_text_and_absent_keys(spark, tables_dir):
    answers = {"sad_or_upset": None, "lonely": "null", "confident": " Never", "happy": "NEVER",
               "made_up_question": "Most days"}
    rows = [(file_key("b1"), 1, "2024-03-02T08:00:00", envelope("docQ", 1, answers=answers, batch="b1"))]
    b = build_from_lines(spark, tables_dir, lines_frame(spark, rows))
    fact = {r.question_code: r for r in b.fact.collect()}
    assert set(fact) == set(answers)
    assert fact["sad_or_upset"].answer_value is None and fact["sad_or_upset"].is_adverse_response is None
    assert fact["lonely"].answer_value is None and not fact["lonely"].is_answered
    assert fact["confident"].is_adverse_response is False  # padded text is not on the scale
    assert fact["happy"].is_adverse_response is True  # case does not matter
    assert fact["made_up_question"].is_adverse_response is False
