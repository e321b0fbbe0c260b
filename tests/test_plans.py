"""Physical-plan properties the fact path relies on at scale."""

import os
import re

import pytest

from builders import envelope, file_key, lines_frame
from cohortlens.plans.build import Build
from cohortlens.sources.deliveries import distinct_lines


@pytest.fixture(scope="module")
def build(spark, data_root):
    return Build(spark, os.path.join(data_root, "sf0.01"))


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_envelopes_are_parsed_once_in_the_typed_projection(build):
    plan = physical(build.changes)
    # One parse for the typed rows; the file-level check is a separate, checkpointed input.
    assert len(re.findall(r"parseJson", plan)) == 1


def test_fact_path_has_no_python_evaluation(build):
    plan = physical(build.indicator)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_catalogue_joins_are_broadcast(build):
    plan = physical(build.fact)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fact_aggregation_is_hash_based(build):
    plan = physical(build.trend)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_only_the_text_of_repeated_lines_is_shuffled(spark):
    rows = [(file_key("b"), k, f"2024-03-02T0{hour}:00:00", envelope(f"d{k}", 1)) for k, hour in ((1, 8), (2, 9), (2, 8), (3, 8))]
    found = distinct_lines(lines_frame(spark, rows))
    assert sorted((r.source_file_row_number, r.loaded_at.hour) for r in found.collect()) == [(1, 8), (2, 8), (3, 8)]
    single = found._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LeftAnti" in single and "Aggregate" not in single
