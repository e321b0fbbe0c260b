"""Raw-history loads: ledger, forced reload, abort mode and the run audit."""

import pytest

from builders import envelope, file_key, lines_frame
from cohortlens.operators import operations as ops
from cohortlens.sources.audit import AuditLog, audited_load
from cohortlens.sources.raw_history import LoadRejected, RawHistory


def rows():
    good = envelope("d1", 1, batch="batch_a")
    return [(file_key("batch_a"), 1, "2024-03-02T08:00:00", good),
            (file_key("batch_a"), 2, "2024-03-02T08:00:00", envelope("d2", 1, batch="batch_a")),
            (file_key("batch_a"), 2, "2024-03-02T09:00:00", envelope("d2", 1, batch="batch_a")),
            # Made-up corrupted file: its only line is cut short.
            (file_key("batch_b"), 1, "2024-03-02T08:00:00", good[:30])]


def test_reload_is_a_noop_and_force_reloads(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw"))
    lines = lines_frame(spark, rows())
    history.load(lines)
    history.load(lines)
    raw = history.raw().collect()
    assert sorted((r.source_file_row_number, str(r.loaded_at)) for r in raw) == [(1, "2024-03-02 08:00:00"),
                                                                                 (2, "2024-03-02 08:00:00")]
    assert {r.source_file: r.decision for r in history.ledger().collect()} == {file_key("batch_a"): "accepted",
                                                                              file_key("batch_b"): "rejected"}
    history.load(lines, force=True)
    assert history.raw().count() == 4


def test_abort_mode_loads_nothing(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw"))
    with pytest.raises(LoadRejected):
        history.load(lines_frame(spark, rows()), on_error="abort")
    assert history.raw().count() == 0


def test_audited_runs(spark, tmp_path):
    history = RawHistory(spark, str(tmp_path / "raw"))
    audit = AuditLog(spark, str(tmp_path / "audit"))
    lines = lines_frame(spark, rows())
    assert audited_load(history, audit, lines, "batch_a", file_key("batch_a"), 2, run_id="run_ok") == "SUCCEEDED"
    assert audited_load(history, audit, lines, "batch_b", file_key("batch_b"), 1, run_id="run_bad") == "FAILED"
    latest = {r.run_id: r for r in ops.audit_load_runs(audit.read()).collect()}
    assert latest["run_ok"].status == "SUCCEEDED" and latest["run_ok"].consistent
    assert latest["run_bad"].status == "FAILED" and latest["run_bad"].observed_batch_row_count == 0
    assert audit.read().count() == 4
