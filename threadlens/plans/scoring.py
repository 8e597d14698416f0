"""Scoring requests: each JSON request carries its own history and gets a verdict text.

A request is scored from its own ``recent_comments`` array, so scoring needs no lookup,
join or shuffle: parsing, the history features and the saved model's tree are all
per-row expressions (plus the Arrow similarity step). The same function serves a batch
table and a stream. Requests that do not parse, or lack a field the model needs, get
``Classification error`` and are kept, with their payload, in a quarantine table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.functions.sentiment import Lexicon
from threadlens.operators import history as H
from threadlens.operators import model as ML
from threadlens.operators import requests as R
from threadlens.plans import model as MP
from threadlens.session import work_path
from threadlens.sources.sinks import write_table
from threadlens.sources.tables import Tables

VERDICT_COLUMNS = ["request_id", "received_utc", "verdict"]
QUARANTINE_COLUMNS = ["request_id", "received_utc", "payload"]


def verdicts(requests: DataFrame, lexicon: Lexicon, model: PipelineModel) -> DataFrame:
    """(request_id, received_utc, verdict, scorable, payload) for requests already one per id.

    One pass over the rows, with no union or join, so it also runs on a stream: every row
    goes through the model, and rows that are not scorable get the error verdict.
    """
    parsed = R.scorable(R.parse_requests_rows(requests))
    feats = H.embedded_features(parsed, lexicon, history_col="_hist", body_col="body",
                                created_col="created_utc", cut_body=False)
    scored = ML.predict(model, feats.select("request_id", "received_utc", "payload", "scorable", *ML.MODEL_INPUTS),
                        keep=["request_id", "received_utc", "payload", "scorable", "status"])
    text = F.when(F.col("scorable"), ML.verdict(F.col("status"))).otherwise(F.lit(ML.VERDICT_ERROR))
    return scored.select("request_id", "received_utc", text.alias("verdict"), "scorable", "payload")


def score_requests(spark: SparkSession, base_dir: str, model: PipelineModel, out_dir: str) -> dict[str, str]:
    """Score every distinct stored request; write verdicts and the quarantined payloads."""
    lex = Lexicon.from_table(Tables(spark, base_dir).sentiment_lexicon)
    reqs = H.spread_for_python(Tables(spark, base_dir).score_requests, ["request_id"]).dropDuplicates(["request_id"])
    out = spark.read.parquet(write_table(verdicts(reqs, lex, model), f"{out_dir}/all"))
    return {"verdicts": write_table(out.select(*VERDICT_COLUMNS), f"{out_dir}/verdicts"),
            "quarantine": write_table(out.where(~F.col("scorable")).select(*QUARANTINE_COLUMNS),
                                      f"{out_dir}/quarantine")}


def request_scoring_batch(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Verdict text of each distinct stored request, from the saved model.

    Without ``model_path`` the tables' own classifier is used.
    """
    if model_path is None:
        model_path = MP.classifier(spark, base_dir)["model"]
    paths = score_requests(spark, base_dir, ML.load(model_path), work_path(spark, "request_scores"))
    return spark.read.parquet(paths["verdicts"])
