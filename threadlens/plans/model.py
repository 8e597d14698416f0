"""Training the bot, troll or normal classifier and scoring scraped comments with it.

Training rows come from two sources that get the same history features:

* the labelled dump, typed like a scrape, deduplicated on the comment key and cut to each
  author's 25 newest comments, then rebalanced to every troll row plus twice as many bot rows
  (normal rows of the dump are dropped). The features of the drawn rows see the whole history;
* the scraped comments of study commenters, all labelled ``normal``.

The two are united by column name (a labelled row wins a shared key), named authors
get forced labels, and normal rows of authors with any bot row become bot. Feature rows
are written once, so the slow similarity step never reruns while the tree is fitted,
split, evaluated and reported on.

A training run is recorded under the files it read. Jobs that need the classifier look it up
there (``classifier``), so one run serves them all until the tables change.
"""

from __future__ import annotations

import zlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.functions.flags import decode_flag
from threadlens.functions.sentiment import Lexicon
from threadlens.functions.text import typed_body
from threadlens.functions.timecols import seconds_to_timestamp
from threadlens.operators import authors as A
from threadlens.operators import history as H
from threadlens.operators import labels as L
from threadlens.operators import metrics as M
from threadlens.operators import model as ML
from threadlens.operators import sampling as S
from threadlens.plans import authors as AP
from threadlens.plans import labels as LP
from threadlens.session import checkpoint_dir, work_path
from threadlens.sources.sinks import write_table
from threadlens.sources.tables import Tables, path_exists, table_path

TRAINING_COLUMNS = ["author", "link_id", "created_utc", "source", *ML.MODEL_INPUTS, "target"]
STATUS_COLUMNS = ["author", "link_id", "status", "created_utc", "recent_avg_diff_ratio", "recent_max_diff_ratio",
                  "author_comment_karma", "author_link_karma"]
METRIC_COLUMNS = ["split", "class", "support", "precision", "recall", "f1"]


def labelled_as_comments(labelled: DataFrame) -> DataFrame:
    """The labelled dump in the layout of typed scraped comments, with its flag target."""
    return labelled.select(
        "link_id", "author", decode_flag("author_verified").alias("author_verified"),
        F.col("author_comment_karma").cast("double").alias("author_comment_karma"),
        F.col("author_link_karma").cast("double").alias("author_link_karma"),
        F.col("num_comments").cast("double").alias("num_comments"),
        seconds_to_timestamp("created_utc").alias("created_utc"), F.col("score").cast("double").alias("score"),
        typed_body("body").alias("body"), F.col("controversiality").cast("double").alias("controversiality"),
        F.col("ups").cast("double").alias("ups"), L.target_of(F.col("is_bot"), F.col("is_troll")).alias("target"))


def labelled_history(spark: SparkSession, base_dir: str, max_comments: int | None = A.LATEST_LIMIT) -> DataFrame:
    """The labelled comments that get features: one per comment key, flagged copies before unflagged ones.

    ``max_comments`` bounds the sample that the classifier is fitted on to each author's newest comments;
    None takes all of them.
    """
    rows = labelled_as_comments(Tables(spark, base_dir).labelled_comments)
    unflagged = F.when(F.col("target") == "bot", 0).when(F.col("target") == "troll", 1).otherwise(2)
    rows = A.dedup_comments(rows.withColumn("_class", unflagged), first_by="_class").drop("_class")
    if max_comments is not None:
        rows = A.latest_comments(rows, max_comments).drop("ordinal")
    return rows


FEATURE_ROW_COLUMNS = ["source", "author", "link_id", "created_utc", "author_verified", "body", *ML.MODEL_INPUTS,
                       "target"]


def feature_rows(spark: SparkSession, base_dir: str, max_comments: int | None = A.LATEST_LIMIT) -> DataFrame:
    """History features of the labelled comments to train on and of all scraped comments, in one pass.

    Both sources share the windows, the shuffle and the Arrow similarity step; the window
    groups are (source, author), so an author's labelled and scraped comments never enter
    each other's history. Labelled rows are drawn first: those left out count as history,
    but nothing is compared for them. Scraped rows are exactly the live feature table, target normal.
    """
    lex = Lexicon.from_table(Tables(spark, base_dir).sentiment_lexicon)
    cols = ["link_id", "author", "author_verified", "author_comment_karma", "author_link_karma", "num_comments",
            "created_utc", "score", "body", "controversiality", "ups"]
    checkpoint_dir(spark)
    lab = labelled_history(spark, base_dir, max_comments).select(*cols, "target").checkpoint()
    drawn = LP.rebalance(lab, keep=A.COMMENT_KEY).withColumn("_drawn", F.lit(True))
    lab = lab.join(drawn, A.COMMENT_KEY, "left").withColumns(
        {"_drawn": F.coalesce("_drawn", F.lit(False)), "source": F.lit("labelled")})
    scr = AP.recent(spark, base_dir).select(*cols).withColumns(
        {"target": F.lit("normal"), "_drawn": F.lit(True), "source": F.lit("scraped")})
    feats = H.live_features(lab.unionByName(scr), lex, group=("source", "author"), wanted="_drawn")
    return feats.select(*FEATURE_ROW_COLUMNS)


def training_rows_from(features: DataFrame, overrides=LP.DEFAULT_OVERRIDES) -> DataFrame:
    """Model-ready rows from feature rows: one row per comment key (labelled first), relabelled, missing as 0."""
    prio = F.when(F.col("source") == "labelled", F.lit(0)).otherwise(F.lit(1))
    merged = A.dedup_comments(features.select(*TRAINING_COLUMNS).withColumn("_prio", prio), first_by="_prio").drop("_prio")
    forced = L.override_labels(merged, LP.overrides_table(features.sparkSession, overrides))
    relabelled = L.propagate_bot_labels(forced)
    return relabelled.na.fill(0.0, ML.MODEL_INPUTS).select(*TRAINING_COLUMNS)


def labelled_training_rows(spark: SparkSession, base_dir: str, max_comments: int | None = A.LATEST_LIMIT,
                           overrides=LP.DEFAULT_OVERRIDES) -> DataFrame:
    """Model-ready feature rows with targets: both sources, one per comment key, relabelled.

    ``max_comments`` bounds each labelled author's comments (``labelled_history``); None takes all of them. The
    feature rows are written before relabelling, whose self-join would otherwise compute them
    (similarity included) once per side.
    """
    run = work_path(spark, "training_rows")
    feats = spark.read.parquet(write_table(feature_rows(spark, base_dir, max_comments), f"{run}/feature_rows"))
    return spark.read.parquet(write_table(training_rows_from(feats, overrides), f"{run}/training_rows"))


def split_metrics(scored: DataFrame, split: str) -> DataFrame:
    """Per class: support, precision, recall, F1; plus class ``all`` with accuracy, MCC and macro F1."""
    return metrics_from_counts(M.confusion_counts(scored), split)


def metrics_from_counts(counts: DataFrame, split: str) -> DataFrame:
    """``split_metrics`` from one split's (target, status, n) counts."""
    per = M.class_metrics_from_counts(counts).select("class", "support", "precision", "recall", "f1")
    overall = M.overall_from_counts(counts).select(
        F.lit("all").alias("class"), F.col("rows").alias("support"), F.col("accuracy").alias("precision"),
        F.col("mcc").alias("recall"), F.col("macro_f1").alias("f1"))
    return per.unionByName(overall).select(F.lit(split).alias("split"), *METRIC_COLUMNS[1:])


def train(spark: SparkSession, base_dir: str, out_dir: str, test_fraction: float = LP.TEST_FRACTION,
          seed: int = LP.SPLIT_SEED, by_author: bool = False, max_comments: int | None = A.LATEST_LIMIT,
          **tree_params) -> dict[str, str]:
    """Fit, evaluate and save the classifier; every output is a folder below ``out_dir``.

    ``max_comments`` bounds each labelled author's comments; None takes all of them.

    Writes the training rows with their split, the saved pipeline model, hold-out and
    training metrics, both confusion matrices and the feature importances.
    """
    feats = spark.read.parquet(write_table(feature_rows(spark, base_dir, max_comments), f"{out_dir}/feature_rows"))
    rows = spark.read.parquet(write_table(training_rows_from(feats), f"{out_dir}/training_rows"))
    if by_author:
        split = S.split_by_author(rows, test_fraction, seed)
    else:
        split = S.split_by_row(rows, test_fraction, seed, TRAINING_COLUMNS)
    split = spark.read.parquet(write_table(split, f"{out_dir}/split_rows"))
    train_rows = split.where(F.col("split") == "train")
    model = ML.fit(train_rows, **tree_params)
    model_path = ML.save(model, f"{out_dir}/model")
    scored = spark.read.parquet(write_table(ML.predict(model, split), f"{out_dir}/scored_rows"))
    # One pass over the scored rows; every figure below comes from these few counts.
    counts = scored.groupBy("split", "target", "status").agg(F.count(F.lit(1)).alias("n"))
    counts = spark.read.parquet(write_table(counts, f"{out_dir}/confusion_counts"))
    per_split = {part: counts.where(F.col("split") == part).drop("split") for part in ("test", "train")}
    metrics = metrics_from_counts(per_split["test"], "test").unionByName(
        metrics_from_counts(per_split["train"], "train"))
    paths = {"model": model_path, "feature_rows": f"{out_dir}/feature_rows",
             "training_rows": f"{out_dir}/training_rows", "split_rows": f"{out_dir}/split_rows",
             "metrics": write_table(metrics, f"{out_dir}/metrics"),
             "importances": write_table(ML.importances(spark, model), f"{out_dir}/importances")}
    for part, part_counts in per_split.items():
        paths[f"confusion_{part}"] = write_table(M.confusion_matrix_from_counts(part_counts),
                                                 f"{out_dir}/confusion_{part}")
    return paths


# Raise when the features or the training steps change, so that stored runs are not used any more.
TRAINING_VERSION = 2


def training_settings() -> tuple:
    """Everything besides the tables that ``train`` depends on when called with its usual settings."""
    return (TRAINING_VERSION, LP.DEFAULT_OVERRIDES, LP.REBALANCE_RATIO, LP.REBALANCE_SEED, LP.SPLIT_SEED, LP.TEST_FRACTION,
            A.LATEST_LIMIT, sorted(ML.CLASS_WEIGHTS.items()), ML.MAX_DEPTH, ML.MIN_ROWS_PER_LEAF, ML.MAX_BINS, ML.MODEL_INPUTS)


def input_version(spark: SparkSession, base_dir: str) -> str:
    """A key that changes with the training settings and the files (names, sizes or times) that training reads."""
    paths = [table_path(base_dir, t) for t in ("labelled_comments", "author_comments", "sentiment_lexicon")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.count("*"), F.bit_xor("h")).first()
    return f"{seen[0]}-{seen[1] & (2**64 - 1):016x}-{zlib.crc32(repr(training_settings()).encode()):08x}"


def classifier(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Outputs of ``train`` with its usual settings on these tables; trains only if no such run is on record.

    Records lie in the shared folder of ``spark.checkpoint.dir``, so later sessions find them too.
    """
    own = checkpoint_dir(spark)
    shared = spark.conf.get("spark.checkpoint.dir", None) or own
    record = f"{shared.rstrip('/')}/classifiers/{input_version(spark, base_dir)}"
    if path_exists(spark, f"{record}/_SUCCESS"):
        paths = spark.read.parquet(record).first().asDict()
        if all(path_exists(spark, f"{p}") for p in paths.values()):
            return paths
    paths = train(spark, base_dir, work_path(spark, "classifier"))
    spark.createDataFrame([paths]).coalesce(1).write.mode("overwrite").parquet(record)
    return paths


def bot_classifier_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out and training quality of the classifier, per split and class."""
    paths = classifier(spark, base_dir)
    return spark.read.parquet(paths["metrics"]).select(*METRIC_COLUMNS)


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each of the fourteen inputs in the fitted tree, highest first."""
    paths = classifier(spark, base_dir)
    return spark.read.parquet(paths["importances"])


def leaf_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leaf's rule with its row count per class over the training rows."""
    paths = classifier(spark, base_dir)
    return ML.leaf_report(ML.load(paths["model"]), spark.read.parquet(paths["training_rows"]))


def scraped_features(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The live feature rows of scraped comments that a training run wrote beside its model."""
    return spark.read.parquet(paths["feature_rows"]).where(F.col("source") == "scraped").drop("source")


def score_commenters(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Status of every recent scraped comment (one per row of the live feature table)."""
    return ML.predict(model, features, keep=STATUS_COLUMNS)


def commenter_status(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Statuses from the saved model, written as the prediction table and read back.

    Without ``model_path`` the tables' own classifier is used, and the live features
    that its training computed are scored rather than computed again.
    """
    if model_path is None:
        paths = classifier(spark, base_dir)
        model_path, features = paths["model"], scraped_features(spark, paths)
    else:
        features = AP.live_history_features(spark, base_dir)
    scored = score_commenters(ML.load(model_path), features)
    return spark.read.parquet(write_table(scored, work_path(spark, "commenter_status")))


def model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commenter statuses computed by a model saved to a folder and loaded back from it."""
    paths = classifier(spark, base_dir)
    reloaded = ML.load(paths["model"])
    return score_commenters(reloaded, scraped_features(spark, paths)).select(
        "author", "link_id", "created_utc", "status")


TUNING_DEPTHS = (2, 3, 4, 5, 6)
TUNING_FOLDS = 5


def tune_depth(rows: DataFrame, out_dir: str, depths: tuple[int, ...] = TUNING_DEPTHS, folds: int = TUNING_FOLDS,
               seed: int = LP.SPLIT_SEED, **tree_params) -> dict[str, str]:
    """Try tree depths on authors that the tree has not seen; every output is a folder below ``out_dir``.

    Authors are dealt to folds. Each fold is judged by a tree fitted on the others, cut at each depth in turn: that
    gives the trees that would be fitted with these depths. The depth with the best mean MCC is chosen (the smaller on a tie) and its tree fitted on all ``rows``. Writes each author's fold, the scores
    and that model.
    """
    spark = rows.sparkSession
    dealt = rows.withColumn("fold", S.fold_of_author(folds, seed))
    dealt = spark.read.parquet(write_table(dealt, f"{out_dir}/rows"))
    authors = spark.read.parquet(write_table(dealt.select("author", "fold").distinct(), f"{out_dir}/folds"))
    for fold in range(1, folds + 1):
        own, others = dealt.where(F.col("fold") == fold), dealt.where(F.col("fold") != fold)
        if own.isEmpty() or others.isEmpty():
            continue
        judged = ML.predict_by_depth(ML.fit(others, max_depth=max(depths), **tree_params), own, depths)
        counts = judged.groupBy("depth", "fold", "target", "status").agg(F.count(F.lit(1)).alias("n"))
        write_table(counts, f"{out_dir}/counts", mode="append")
    scores = M.overall_from_counts(spark.read.parquet(f"{out_dir}/counts"), by=("depth", "fold")).checkpoint()
    means = scores.groupBy("depth").agg(F.round(F.avg("mcc"), 12).alias("mean"))
    chosen = means.orderBy(F.col("mean").desc(), "depth").first().depth
    sizes = authors.groupBy("fold").agg(F.count(F.lit(1)).alias("test_authors"))
    table = scores.join(sizes, "fold").select("depth", "fold", F.col("rows").alias("test_rows"), "test_authors", "accuracy", "mcc",
                                              (F.col("depth") == chosen).alias("chosen"))
    return {"scores": write_table(table, f"{out_dir}/scores"), "folds": f"{out_dir}/folds",
            "model": ML.save(ML.fit(dealt, max_depth=chosen, **tree_params), f"{out_dir}/model")}


def classifier_depth_tuning(spark: SparkSession, base_dir: str, depths: tuple[int, ...] = TUNING_DEPTHS) -> DataFrame:
    """How well trees of several depths label the comments of accounts they have not seen, and the depth to use."""
    rows = spark.read.parquet(classifier(spark, base_dir)["training_rows"])
    return spark.read.parquet(tune_depth(rows, work_path(spark, "depth_tuning"), depths)["scores"])


WIDE_COLUMNS = ["author", "link_id", "created_utc", *ML.WIDE_INPUTS, "target", "split", "status"]


def train_wide(spark: SparkSession, base_dir: str, out_dir: str, max_comments: int | None = None,
               **tree_params) -> dict[str, str]:
    """Fit, evaluate and save the classifier on all twenty request inputs; every output is a folder below ``out_dir``.

    Each labelled comment is described by its own embedded history, or by the ``max_comments`` newest entries
    of it. Rows whose history does not parse go to a quarantine table.
    """
    parsed = H.embedded_history(LP.relabelled(spark, base_dir).distinct())
    quarantine = write_table(parsed.where("_hist IS NULL").drop("_hist"), f"{out_dir}/quarantine")
    good = parsed.where("_hist IS NOT NULL")
    if max_comments is not None:
        newest = F.array_sort("_hist", lambda a, b: F.coalesce(F.signum(b["created_utc"] - a["created_utc"]), F.lit(0.0)).cast("int"))
        good = good.withColumn("_hist", F.slice(newest, 1, max_comments))
    lex = Lexicon.from_table(Tables(spark, base_dir).sentiment_lexicon)
    feats = H.embedded_features(H.spread_for_python(good, ["author", "link_id", "created_utc"]), lex)
    rows = feats.select(*WIDE_COLUMNS[:-2])
    rows = spark.read.parquet(write_table(rows, f"{out_dir}/training_rows"))
    split = S.split_by_row(rows, LP.TEST_FRACTION, LP.SPLIT_SEED, rows.columns)
    split = spark.read.parquet(write_table(split, f"{out_dir}/split_rows"))
    model = ML.fit(split.where("split = 'train'"), inputs=ML.WIDE_INPUTS, **tree_params)
    scored = write_table(ML.predict(model, split, keep=WIDE_COLUMNS), f"{out_dir}/scored_rows")
    metrics = split_metrics(spark.read.parquet(scored).where("split = 'test'"), "test")
    return {"model": ML.save(model, f"{out_dir}/model"), "scored_rows": scored, "quarantine": quarantine,
            "metrics": write_table(metrics, f"{out_dir}/metrics")}


def wide_classifier_training(spark: SparkSession, base_dir: str, max_comments: int | None = None) -> DataFrame:
    """Every labelled comment with a parsable history, its twenty inputs, and the label that the tree gives it."""
    paths = train_wide(spark, base_dir, work_path(spark, "wide_classifier"), max_comments)
    return spark.read.parquet(paths["scored_rows"])
