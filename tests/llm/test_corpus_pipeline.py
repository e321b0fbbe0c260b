"""Every stage of the corpus pipeline on rows with null ids and on rows delivered several times."""

from collections import Counter

import pytest
from rows import texts

import corpus_pipeline

# All texts are made up for the tests.
LINE = "A made-up line that several of the documents hold, word for word."
PASSAGE = " ".join(f"passage{k}" for k in range(12))
LONG = texts()[0]
THREE, FOUR = "three drei trois tres tre", "four vier quatre cuatro quattro"
ROWS = [(1, LONG), (1, LONG), (2, f"{LONG} end"), (2, f"{LONG} end"), (None, LONG), (None, LONG), (None, None),
        *[(3, f"{THREE}\n{LINE}")] * 3, *[(4, f"{FOUR}\n{LINE}")] * 2,
        (5, f"{PASSAGE} five"), *[(6, f"six words come before {PASSAGE}")] * 2, (7, "bad"), (7, "good"), (None, "bad")]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(k, t, "bad" if t == "bad" else None, k, len(t or "")) for k, t in ROWS],
                                 "doc_id long, text string, lang string, id long, n_chars long")


def left_by(stage, spark, rows, folder=""):
    result = stage(spark, rows, folder)
    assert result.columns == rows.columns
    kept = result.collect()
    assert all(r.id == r.doc_id and (r.n_chars or 0) == len(r.text or "") for r in kept)
    return Counter((r.doc_id, r.text or "") for r in kept)


def expected(change=lambda key, text: text):
    changed = [(k, change(k, t or "")) for k, t in ROWS]
    return Counter((k, t) for k, t in changed if t is not None)


def test_toxic_rows_go_and_others_of_their_id_stay(spark, rows, tmp_path, monkeypatch):
    fit = corpus_pipeline.fit_toxicity

    def strict(*tables):
        model = fit(*tables)
        model.thresholds["bad"] = 0.0  # everything in this language is toxic
        return model

    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", strict)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert left_by(corpus_pipeline.drop_toxic, spark, rows, str(tmp_path)) == expected(lambda k, t: None if t == "bad" else t)


def test_common_lines_are_counted_by_document(spark, rows):
    assert left_by(corpus_pipeline.drop_common_lines, spark, rows) == expected()


def test_near_duplicates_go_in_all_deliveries(spark, rows):
    assert left_by(corpus_pipeline.drop_near_duplicates, spark, rows) == expected(lambda k, t: None if k == 2 else t)


def test_repeated_passages_are_cut_from_each_delivery(spark, rows):
    cut = {2: " end", 4: FOUR, 6: "six words come before "}
    assert left_by(corpus_pipeline.drop_repeated_passages, spark, rows) == expected(lambda k, t: cut.get(k, t))


def test_every_row_is_packed_once(spark, rows):
    assert Counter(r.doc_id for r in corpus_pipeline.pack_sequences(spark, rows, "").collect()) == Counter(k for k, _ in ROWS)
