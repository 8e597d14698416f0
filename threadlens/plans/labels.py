"""Jobs over the labelled dump: targets, relabelling, class statistics, draws and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.operators import labels as L
from threadlens.operators import metrics as M
from threadlens.operators import sampling as S
from threadlens.sources.tables import Tables

# Authors whose label is forced whatever their flags say: (author, label).
DEFAULT_OVERRIDES = (("DailyDigestBot", "bot"),)
REBALANCE_RATIO = 2
REBALANCE_SEED = 7
SPLIT_SEED = 16
TEST_FRACTION = 0.3
TARGET_COLUMNS = ["author", "link_id", "created_utc", "target"]


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).labelled_comments


def targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.derive_target(labelled(spark, base_dir))


def overrides_table(spark: SparkSession, overrides=DEFAULT_OVERRIDES) -> DataFrame:
    return spark.createDataFrame(list(overrides), "author string, label string")


def relabelled(spark: SparkSession, base_dir: str, overrides=DEFAULT_OVERRIDES) -> DataFrame:
    """Targets after the forced labels and bot propagation (all labelled columns kept)."""
    forced = L.override_labels(targets(spark, base_dir), overrides_table(spark, overrides))
    return L.propagate_bot_labels(forced)


def derived_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class target of each labelled comment from its two flags."""
    return targets(spark, base_dir).select(*TARGET_COLUMNS)


def label_overrides(spark: SparkSession, base_dir: str, overrides=DEFAULT_OVERRIDES) -> DataFrame:
    """Targets with the listed authors forced to their listed label."""
    return L.override_labels(targets(spark, base_dir), overrides_table(spark, overrides)).select(*TARGET_COLUMNS)


def bot_label_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal rows of authors with any bot row relabelled bot."""
    return relabelled(spark, base_dir).select(*TARGET_COLUMNS)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled comments per target class after relabelling."""
    return L.class_distribution(relabelled(spark, base_dir))


def labelled_class_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bot, troll and normal comments and distinct bot, troll and all authors of the dump."""
    return L.class_census(labelled(spark, base_dir))


def class_feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and numeric column: n, mean, deviation, min, exact quartiles, max."""
    return L.describe_by_class(targets(spark, base_dir), exact=True)


def class_feature_summary_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary with approximate quartiles (bounded memory per class)."""
    return L.describe_by_class(targets(spark, base_dir), exact=False)


def rebalance(df: DataFrame, ratio: int = REBALANCE_RATIO, seed: int = REBALANCE_SEED,
              keep: list[str] | None = None) -> DataFrame:
    """Every troll row plus min(ratio * trolls, bots) bot rows drawn by the seed; normal rows dropped.

    ``keep`` names the columns to return (all by default).
    """
    trolls = df.where(F.col("target") == "troll").select(*(keep or df.columns))
    bots = df.where(F.col("target") == "bot")
    sizes = df.agg(F.count_if(F.col("target") == "troll").alias("t"), F.count_if(F.col("target") == "bot").alias("b"))
    t, b = sizes.first()
    k = min(ratio * t, b)
    return trolls.unionByName(S.seeded_take(bots, k, seed, bots.columns, keep))


def class_rebalance_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """All troll rows plus exactly twice as many bot rows, drawn with a seed."""
    return rebalance(targets(spark, base_dir), keep=TARGET_COLUMNS)


def train_test_split(spark: SparkSession, base_dir: str, by_author: bool = False) -> DataFrame:
    """A seeded 70/30 split of the relabelled rows with exactly ceil(0.3 n) test rows."""
    rows = relabelled(spark, base_dir)
    if by_author:
        out = S.split_by_author(rows, TEST_FRACTION, SPLIT_SEED)
    else:
        out = S.split_by_row(rows, TEST_FRACTION, SPLIT_SEED, rows.columns, keep=TARGET_COLUMNS)
    return out.select("author", "link_id", "created_utc", "split")


def _standin(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.standin_status(targets(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """True-by-predicted counts with All margins, for the rule-based stand-in predictions."""
    return M.confusion_matrix(_standin(spark, base_dir))


def prediction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.accuracy(_standin(spark, base_dir))


def prediction_mcc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.mcc(_standin(spark, base_dir))


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.class_metrics(_standin(spark, base_dir)).select("class", "precision", "recall", "f1")


_TARGET_SQL = """CASE WHEN is_bot THEN 'bot' WHEN is_troll THEN 'troll' ELSE 'normal' END"""

DERIVED_TARGETS_SQL = f"SELECT author, link_id, created_utc, {_TARGET_SQL} AS target FROM labelled_comments"

LABEL_OVERRIDES_SQL = f"""
SELECT author, link_id, created_utc,
       CASE WHEN author = 'DailyDigestBot' THEN 'bot' ELSE {_TARGET_SQL} END AS target
FROM labelled_comments
"""

_PROPAGATED_SQL = f"""forced AS (
  SELECT *, CASE WHEN author = 'DailyDigestBot' THEN 'bot' ELSE {_TARGET_SQL} END AS target
  FROM labelled_comments),
prop AS (
  SELECT author, link_id, created_utc,
         CASE WHEN target = 'normal' AND author IN (SELECT author FROM forced WHERE target = 'bot')
              THEN 'bot' ELSE target END AS target
  FROM forced)"""

BOT_LABEL_PROPAGATION_SQL = f"WITH {_PROPAGATED_SQL} SELECT * FROM prop"

CLASS_DISTRIBUTION_SQL = f"WITH {_PROPAGATED_SQL} SELECT target, count(*) AS n FROM prop GROUP BY target"

LABELLED_CLASS_CENSUS_SQL = """
SELECT count(*) FILTER (WHERE is_bot) AS bot_comments,
       count(*) FILTER (WHERE is_troll) AS troll_comments,
       count(*) FILTER (WHERE NOT is_bot AND NOT is_troll) AS normal_comments,
       count(DISTINCT author) FILTER (WHERE is_bot) AS bot_authors,
       count(DISTINCT author) FILTER (WHERE is_troll) AS troll_authors,
       count(DISTINCT author) AS authors
FROM labelled_comments
"""

CLASS_FEATURE_SUMMARY_SQL = f"""
WITH t AS (SELECT {_TARGET_SQL} AS target, * FROM labelled_comments),
long AS (
  UNPIVOT (SELECT target, CAST(score AS DOUBLE) AS score, CAST(ups AS DOUBLE) AS ups,
                  CAST(num_comments AS DOUBLE) AS num_comments, CAST(controversiality AS DOUBLE) AS controversiality,
                  CAST(author_comment_karma AS DOUBLE) AS author_comment_karma,
                  CAST(author_link_karma AS DOUBLE) AS author_link_karma FROM t)
  ON score, ups, num_comments, controversiality, author_comment_karma, author_link_karma
  INTO NAME feature VALUE value)
SELECT target, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY target, feature
"""

_STANDIN_SQL = f"""pred AS (
  SELECT {_TARGET_SQL} AS target,
         CASE WHEN NOT author_verified THEN 'bot' WHEN score < 0 THEN 'troll' ELSE 'normal' END AS status
  FROM labelled_comments)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_STANDIN_SQL},
labels AS (SELECT unnest(['bot', 'normal', 'troll', 'All']) AS target),
m AS (
  SELECT coalesce(target, 'All') AS target,
         count(*) FILTER (WHERE status = 'bot') AS bot, count(*) FILTER (WHERE status = 'normal') AS normal,
         count(*) FILTER (WHERE status = 'troll') AS troll, count(*) AS "All"
  FROM pred GROUP BY ROLLUP (target))
SELECT l.target, coalesce(m.bot, 0) AS bot, coalesce(m.normal, 0) AS normal, coalesce(m.troll, 0) AS troll,
       coalesce(m."All", 0) AS "All"
FROM labels l LEFT JOIN m ON m.target = l.target
"""

PREDICTION_ACCURACY_SQL = f"WITH {_STANDIN_SQL} SELECT avg(CAST(target = status AS DOUBLE)) AS accuracy FROM pred"

PREDICTION_MCC_SQL = f"""
WITH {_STANDIN_SQL},
k AS (SELECT unnest(['bot', 'normal', 'troll']) AS k),
per AS (
  SELECT k.k, CAST((SELECT count(*) FROM pred WHERE target = k.k) AS DOUBLE) AS t,
         CAST((SELECT count(*) FROM pred WHERE status = k.k) AS DOUBLE) AS p FROM k),
s AS (
  SELECT CAST((SELECT count(*) FROM pred) AS DOUBLE) AS s,
         CAST((SELECT count(*) FROM pred WHERE target = status) AS DOUBLE) AS c,
         sum(t * p) AS pt, sum(p * p) AS pp, sum(t * t) AS tt FROM per)
SELECT CASE WHEN (s * s - pp) * (s * s - tt) > 0 THEN (c * s - pt) / sqrt((s * s - pp) * (s * s - tt)) ELSE 0.0 END AS mcc
FROM s
"""

PER_CLASS_METRICS_SQL = f"""
WITH {_STANDIN_SQL},
k AS (SELECT unnest(['bot', 'normal', 'troll']) AS class),
per AS (
  SELECT class,
         CAST((SELECT count(*) FROM pred WHERE target = class AND status = class) AS DOUBLE) AS tp,
         CAST((SELECT count(*) FROM pred WHERE status = class) AS DOUBLE) AS predicted,
         CAST((SELECT count(*) FROM pred WHERE target = class) AS DOUBLE) AS support FROM k),
pr AS (
  SELECT class, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM per)
SELECT class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM pr
"""
