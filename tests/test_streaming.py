"""Streaming load and state resolution over several delivery files, with a restart."""

import os

from builders import envelope, file_key, lines_frame
from cohortlens.plans.build import build_from_lines
from cohortlens.sources import deliveries as D
from cohortlens.streaming import jobs as S


def delivery_parts(spark):
    good = envelope("s1", 1, batch="b1")
    return [
        [(file_key("b1"), 1, "2024-03-02T08:00:00", good), (file_key("b1"), 2, "2024-03-02T08:00:00", envelope("s2", 1, batch="b1"))],
        [(file_key("b2"), 1, "2024-03-03T08:00:00", envelope("s1", 2, batch="b2", updated="2024-03-03T10:00:00.000Z"))],
        # The first file delivered again in a later file: nothing new may be added.
        [(file_key("b1"), 1, "2024-03-04T08:00:00", good)],
        # Made-up corrupted file: the truncated second line rejects the whole file.
        [(file_key("b3"), 1, "2024-03-05T08:00:00", envelope("s3", 1, batch="b3")),
         (file_key("b3"), 2, "2024-03-05T08:00:00", good[:40])],
    ]


def write_parts(spark, folder, parts):
    for rows in parts:
        lines_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_auto_ingest_restart_equals_batch(spark, tmp_path):
    parts = delivery_parts(spark)
    src = tmp_path / "incoming"
    root = str(tmp_path / "raw")
    ckpt = str(tmp_path / "ckpt")
    write_parts(spark, str(src), parts[:2])
    S.auto_ingest(spark, str(src), root, ckpt, files_per_batch=1)
    first = S.auto_ingest(spark, str(src), root, ckpt, files_per_batch=1).raw().count()
    assert first == 3
    # More files arrive; the restarted stream picks up only those.
    write_parts(spark, str(src), parts[2:])
    history = S.auto_ingest(spark, str(src), root, ckpt, files_per_batch=1)
    got = sorted((r.source_file, r.source_file_row_number) for r in history.raw().collect())
    all_rows = lines_frame(spark, [r for p in parts for r in p])
    expected = sorted((r.source_file, r.source_file_row_number)
                      for r in D.distinct_lines(D.accepted_lines(all_rows)).collect())
    assert got == expected
    assert {r.source_file for r in history.quarantine().collect()} == {file_key("b3")}


def test_stream_state_restart_equals_batch(spark, tmp_path, data_root):
    parts = delivery_parts(spark)
    src = tmp_path / "incoming"
    write_parts(spark, str(src), parts)
    full = build_from_lines(spark, os.path.join(data_root, "sf0.001"),
                            lines_frame(spark, [r for p in parts for r in p]))
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    S.stream_current_state(spark, str(src), root, ckpt, full.rules, files_per_batch=2)
    state = S.stream_current_state(spark, str(src), root, ckpt, full.rules, files_per_batch=2)
    got = sorted(tuple(r) for r in state.fact().collect())
    assert got == sorted(tuple(r) for r in full.fact.collect())
    assert state.latest().where("document_id = 's1'").first().source_version == 2
