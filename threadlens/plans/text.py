"""Text jobs: comment sentiment, study-period volumes, leading terms and cloud weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.functions.sentiment import Lexicon, polarity
from threadlens.operators import text as X
from threadlens.plans import study
from threadlens.session import checkpoint_dir, work_path
from threadlens.sources.sinks import write_table
from threadlens.sources.tables import Tables


def study_comments(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("body",), ranked: bool = False) -> DataFrame:
    """Study thread comments down to the pull's depth limit, one row per (pull, comment)."""
    rows = study._thread_rows(spark, base_dir, columns, ranked)
    return rows.where(F.col("depth") <= F.col("comment_levels"))


def comment_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon polarity in [-1, 1] of every thread comment."""
    lexicon = Lexicon.from_table(Tables(spark, base_dir).sentiment_lexicon)
    return Tables(spark, base_dir).thread_comments.select(
        "comment_id", "post_id", polarity("body", lexicon).alias("sentiment_polarity"))


def thread_comment_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study thread comments with their polarity, depth and depth rank kept (written, then read)."""
    lexicon = Lexicon.from_table(Tables(spark, base_dir).sentiment_lexicon)
    rows = study_comments(spark, base_dir, ranked=True).select(*study.THREAD_COMMENT_COLUMNS)
    scored = rows.withColumn("sentiment_polarity", polarity("comment", lexicon))
    path = write_table(scored, work_path(spark, "thread_sentiment"))
    return spark.read.parquet(path)


def _in_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.assign_periods(study_comments(spark, base_dir), Tables(spark, base_dir).study_periods)


def period_comment_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study thread comments per study period, zero included."""
    return X.period_volume(study_comments(spark, base_dir, ()), Tables(spark, base_dir).study_periods)


def term_counts_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every non-stop-word term in study thread comments per period."""
    return X.term_counts(_in_periods(spark, base_dir), Tables(spark, base_dir).stop_terms).select(
        *X.PERIOD_KEY, "term", "n")


def period_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent non-stop-word terms per study period."""
    counts = X.term_counts(_in_periods(spark, base_dir), Tables(spark, base_dir).stop_terms)
    return X.top_terms(counts).select(*X.PERIOD_KEY, "term", "n", "term_rank")


def merged_stoplist(spark: SparkSession, base_dir: str) -> DataFrame:
    """One list of distinct stop terms, with the names of the lists that hold each."""
    return X.merged_stoplist(Tables(spark, base_dir).stop_terms)


def period_cloud_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted words and phrases behind each study period's word cloud."""
    return X.cloud_weights(_in_periods(spark, base_dir), Tables(spark, base_dir).stop_terms)


MERGED_STOPLIST_SQL = "SELECT term, list_sort(list(DISTINCT list_name)) AS lists FROM stop_terms GROUP BY term"

_PERIOD_ROWS_SQL = f"""{study._STUDY_TREE_SQL},
comments AS (SELECT req_name, post_date, comment_id, comment FROM rows WHERE depth <= comment_levels),
in_period AS (
  SELECT p.req_name, p.start_date, p.end_date, c.comment_id, c.comment
  FROM comments c JOIN study_periods p
    ON p.req_name = c.req_name AND c.post_date BETWEEN p.start_date AND p.end_date)"""

PERIOD_COMMENT_VOLUME_SQL = f"""
WITH RECURSIVE {_PERIOD_ROWS_SQL}
SELECT p.req_name, p.start_date, p.end_date, count(i.comment_id) AS n
FROM study_periods p LEFT JOIN in_period i
  ON i.req_name = p.req_name AND i.start_date = p.start_date AND i.end_date = p.end_date
GROUP BY p.req_name, p.start_date, p.end_date
"""

_TERMS_SQL = f"""{_PERIOD_ROWS_SQL},
tokens AS (
  SELECT req_name, start_date, end_date,
         unnest(regexp_split_to_array(lower(comment), '[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+')) AS term
  FROM in_period WHERE comment IS NOT NULL),
counts AS (
  SELECT req_name, start_date, end_date, term, count(*) AS n FROM tokens
  WHERE term <> '' AND term NOT IN (SELECT term FROM stop_terms)
  GROUP BY req_name, start_date, end_date, term)"""

TERM_COUNTS_BY_PERIOD_SQL = f"""
WITH RECURSIVE {_TERMS_SQL}
SELECT req_name, start_date, end_date, term, n FROM counts
"""

PERIOD_TOP_TERMS_SQL = f"""
WITH RECURSIVE {_TERMS_SQL}
SELECT * FROM (
  SELECT req_name, start_date, end_date, term, n,
         CAST(row_number() OVER (PARTITION BY req_name, start_date, end_date
                                 ORDER BY n DESC, term COLLATE "C") AS INTEGER) AS term_rank
  FROM counts) WHERE term_rank <= 10
"""


def period_distinctive_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms significantly more frequent in a study period than in all other periods together."""
    counts = term_counts_by_period(spark, base_dir)
    checkpoint_dir(spark)
    return X.distinctive_terms(counts.checkpoint())


PERIOD_DISTINCTIVE_TERMS_SQL = f"""
WITH RECURSIVE {_TERMS_SQL},
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY term) - n AS m,
         sum(n) OVER (PARTITION BY req_name, start_date, end_date) AS c, sum(n) OVER () AS total
  FROM counts),
scores AS (
  SELECT *, 2 * (n * ln(n * total / (c * (n + m)))
                 + CASE WHEN m > 0 THEN m * ln(m * total / ((total - c) * (n + m))) ELSE 0 END) AS score
  FROM sums WHERE n * (total - c) > m * c)
SELECT req_name, start_date, end_date, term, n, CAST(m AS BIGINT) AS n_elsewhere, score
FROM scores WHERE score > 3.84
"""
