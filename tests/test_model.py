"""The classifier pipeline on made-up separable rows, and the quality figures from counts."""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from threadlens.operators import metrics as M
from threadlens.plans import model as MP
from threadlens.plans import scoring
from threadlens.sources.tables import Tables


def _counts_frame(spark, matrix):
    labels = ["bot", "normal", "troll"]
    rows = [(labels[i], labels[j], n) for i, row in enumerate(matrix) for j, n in enumerate(row)]
    return spark.createDataFrame(rows, "target string, status string, n long")


def test_mcc_of_logged_matrix(spark):
    counts = _counts_frame(spark, [[3248, 350, 268], [76, 9849, 317], [71, 125, 1708]])
    assert abs(M.mcc_from_counts(counts).first().mcc - 0.8560782592928817) < 1e-12
    overall = M.overall_from_counts(counts).first()
    assert overall.rows == 16012
    assert abs(overall.accuracy - (3248 + 9849 + 1708) / 16012) < 1e-12
    assert abs(overall.mcc - 0.8560782592928817) < 1e-12


def test_mcc_undefined_is_zero(spark):
    counts = _counts_frame(spark, [[5, 0, 0], [0, 0, 0], [0, 0, 0]])
    assert M.mcc_from_counts(counts).first().mcc == 0.0


def test_training_on_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="train-test-")
    paths = MP.train(spark, sf001, out, min_rows_per_leaf=20)
    metrics = {(r.split, r["class"]): r for r in spark.read.parquet(paths["metrics"]).collect()}
    n = spark.read.parquet(paths["training_rows"]).count()
    assert metrics[("test", "all")].support == math.ceil(0.3 * n)
    assert metrics[("train", "all")].support == n - math.ceil(0.3 * n)
    for (split, cls), r in metrics.items():
        if cls != "all":
            assert 0.0 <= r.precision <= 1.0 and 0.0 <= r.recall <= 1.0 and 0.0 <= r.f1 <= 1.0
    assert sum(r.support for (s, c), r in metrics.items() if s == "test" and c != "all") == \
        metrics[("test", "all")].support
    cm = spark.read.parquet(paths["confusion_test"]).collect()
    assert [r.target for r in cm] and {r.target for r in cm} == {"bot", "normal", "troll", "All"}


def test_labelled_history_holds_unflagged_comments(spark, tmp_path):
    # Made-up labelled comments: one account with two flagged comments and an unflagged one between them.
    base = Tables(spark, os.path.join(data_root(), "odd"))
    like = base.labelled_comments.limit(1)
    parts = [like.withColumns({"author": F.lit("someone"), "link_id": F.lit(f"t3_{i}"), "body": F.lit(body), "created_utc": F.lit(
        1_710_000_000.0 + i), "is_bot": F.lit(bot), "is_troll": F.lit(False)}) for i, (body, bot) in enumerate(
            [("a first", True), ("b second", False), ("c third", True)])]
    # Two bot comments are drawn for each troll comment.
    troll = parts[0].withColumns({"author": F.lit("other"), "body": F.lit("d"), "is_bot": F.lit(False), "is_troll": F.lit(True)})
    parts[0].union(parts[1]).union(parts[2]).union(troll).write.parquet(f"{tmp_path}/labelled_comments.parquet")
    for name in ("author_comments", "sentiment_lexicon"):
        getattr(base, name).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = MP.feature_rows(spark, str(tmp_path)).where("source = 'labelled'").collect()
    assert {r.body: r.recent_num_comments for r in rows} == {"a first": 0, "c third": 2, "d": 0}


def test_one_training_run_serves_all_jobs(spark, sf001, monkeypatch):
    runs = []
    train = MP.train
    monkeypatch.setattr(MP, "train", lambda *a, **k: runs.append(a) or train(*a, **k))
    first = MP.classifier(spark, sf001)
    assert MP.classifier(spark, sf001) == first
    status = MP.commenter_status(spark, sf001)
    features = spark.read.parquet(first["feature_rows"]).where("source = 'scraped'")
    assert status.count() == features.count()
    assert {r.status for r in status.select("status").distinct().collect()} <= {"bot", "normal", "troll"}
    leaves = MP.leaf_report(spark, sf001).collect()
    assert sum(r.rows for r in leaves) == spark.read.parquet(first["training_rows"]).count()
    total = MP.feature_importances(spark, sf001).agg(F.sum("importance")).first()[0]
    assert abs(total - 1) < 1e-9 or total == 0
    verdicts = scoring.request_scoring_batch(spark, sf001)
    assert verdicts.count() == Tables(spark, sf001).score_requests.select("request_id").distinct().count()
    assert len(runs) <= 1


def test_wide_classifier_labels_every_parsable_row(spark, sf001):
    out = MP.wide_classifier_training(spark, sf001).cache()
    table = Tables(spark, sf001).labelled_comments
    assert out.columns == MP.WIDE_COLUMNS
    assert out.count() == MP.H.embedded_history(table.distinct()).where("_hist IS NOT NULL").count()
    assert out.where("split = 'test'").count() == math.ceil(0.3 * out.count())
    assert out.where("status NOT IN ('bot', 'troll', 'normal') OR status IS NULL").count() == 0
