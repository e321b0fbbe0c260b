"""Small delivery tables built inside tests (all ids, schools and answers are made up)."""

from __future__ import annotations

import datetime as dt
import json

from cohortlens.sources.tables import SCHEMAS

QUESTIONS = ["sad_or_upset", "lonely", "confident", "stressed_or_anxious", "happy", "bad_tempered_or_angry",
             "happiness_with_number_of_good_friends", "bullying_frequency", "school_belonging",
             "school_helps_when_worried", "enjoys_school", "school_is_welcoming_and_caring",
             "relationship_with_school_staff", "safety_school_toilets", "safety_travelling_to_from_school",
             "safety_during_lessons", "safety_outside_lessons", "healthy_lifestyle_encouragement"]


def envelope(doc: str, version: int, op: str = "upsert", trust: str = "trust_a", school: str = "sch_1",
             period: str | None = "2024_spring", answers: dict | None = None, updated: str = "2024-03-01T10:00:00.000Z",
             classification: str | None = "Academy", event: str | None = None, batch: str = "batch_t1",
             routing_only: bool = False, extra: dict | None = None) -> str:
    payload = {"trust_id": trust, "school_id": school}
    if not routing_only:
        payload.update({"school_classification": classification, "year_group": "year_7", "survey_period": period,
                        "submitted_at": "2024-03-01T09:00:00.000Z",
                        "answers": answers if answers is not None else {q: "Never" for q in QUESTIONS},
                        "provenance": {"note": "test"}})
    body = {"event_id": event or f"evt_{doc}_{version}", "collection": "wellbeing_submissions", "document_id": doc,
            "operation": op, "source_version": version, "source_updated_at": updated,
            "extracted_at": "2024-03-02T00:00:00.000Z", "batch_id": batch, "region": "uk", "schema_version": "1.0.0",
            "payload": payload}
    body.update(extra or {})
    return json.dumps(body)


def file_key(batch: str, day: str = "2024-03-02") -> str:
    return f"region=uk/collection=wellbeing_submissions/date={day}/batch_id={batch}/{batch}.ndjson.gz"


def lines_frame(spark, rows):
    """rows: (source_file, row_number, loaded_at ISO text, envelope text[, run id])."""
    data = []
    for r in rows:
        run = r[4] if len(r) > 4 else "run_test"
        data.append((r[3], r[0], r[1], dt.datetime.fromisoformat(r[2]), run))
    return spark.createDataFrame(data, SCHEMAS["submission_events"])
