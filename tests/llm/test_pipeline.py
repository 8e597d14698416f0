"""The corpus pipeline on small made-up documents: columns, kept texts and whole runs."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, n_lines int, n_removed_lines int, "
          "n_words string, n_removed int, kept_text string, lang_pred string")
OWN = (0.5, 77, 78, "five", 6, "mine", "xx")


def _rows():
    draw = np.random.RandomState(3)
    def words(n):
        return " ".join(f"w{i}" for i in draw.randint(0, 500, n))
    passage = words(60)
    texts = [words(90), words(80) + "\n" + words(30), passage + " " + words(120), words(110) + " " + passage, "12 ...", None, "short text"]
    texts += [texts[0], texts[1], texts[0] + " w1"]
    return [(i, t, ["aa", "bb"][i % 2], "s", len(t or ""), *OWN) for i, t in enumerate(texts)], passage


@pytest.fixture
def stored(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return write


def test_stages_keep_columns_and_remove_copies(spark):
    rows, passage = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        assert all(tuple(r)[5:] == OWN and r.n_chars == len(r.text) for r in docs.collect())
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {0, 1, 2, 3, 6}
    assert {i: kept[i] for i in (0, 1, 2, 6)} == {i: rows[i][1] for i in (0, 1, 2, 6)}
    assert kept[3] == rows[3][1].replace(" " + passage, "")


def test_run_packs_what_the_stages_keep(spark, stored):
    rows, _ = _rows()
    assert {r.doc_id for r in corpus_pipeline.run(spark, stored(rows)).collect()} == {0, 1, 2, 3, 6}


def test_run_on_an_empty_table(spark, stored):
    assert corpus_pipeline.run(spark, stored([])).count() == 0
