"""Stream jobs over the study tables: request scoring, comment ingest, daily mood and author features.

Each job reads its table's files in ``base_dir`` as a stream, runs until it has caught up
(``availableNow``), and returns what its sink holds. The sinks and checkpoints live in a
new folder below the session's checkpoint folder; pointing a job at the same folders
again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.functions.sentiment import Lexicon
from threadlens.operators import model as ML
from threadlens.plans import authors as AP
from threadlens.plans import model as MP
from threadlens.session import work_path
from threadlens.sources.tables import Tables, parquet_stream, read_table
from threadlens.streaming import features as FT
from threadlens.streaming import ingest as IG
from threadlens.streaming import mood as MD
from threadlens.streaming import requests as RS


def score_request_files(spark: SparkSession, folder: str, file_glob: str | None, lexicon: Lexicon,
                        model_path: str, table_path: str, checkpoint: str, schema,
                        max_files_per_trigger: int | None = None) -> str:
    """Score the request files in ``folder`` not yet seen by ``checkpoint``; append to ``table_path``."""
    stream = parquet_stream(spark, folder, schema, file_glob, max_files_per_trigger)
    RS.run_until_caught_up([RS.start_scoring(stream, lexicon, ML.load(model_path), table_path, checkpoint)])
    return table_path


def request_stream_scoring(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Verdicts of the stored requests read as a stream, one row per request id."""
    if model_path is None:
        model_path = MP.classifier(spark, base_dir)["model"]
    lex = Lexicon.from_table(Tables(spark, base_dir).sentiment_lexicon)
    run = work_path(spark, "request_stream")
    schema = read_table(spark, base_dir, "score_requests").schema
    table = score_request_files(spark, base_dir, "score_requests.parquet", lex, model_path, f"{run}/table",
                                f"{run}/checkpoint", schema)
    return RS.stored_verdicts(spark, table)


def ingest_comment_files(spark: SparkSession, folder: str, file_glob: str | None, table_path: str,
                         checkpoint: str, schema, max_files_per_trigger: int | None = None) -> str:
    """Append what the scrape files in ``folder`` add to ``table_path``."""
    stream = parquet_stream(spark, folder, schema, file_glob, max_files_per_trigger)
    q = IG.start_ingest(stream, table_path, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return table_path


def author_comment_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean comment table after ingesting the scraped comments incrementally."""
    run = work_path(spark, "comment_ingest")
    schema = read_table(spark, base_dir, "author_comments").schema
    table = ingest_comment_files(spark, base_dir, "author_comments.parquet", f"{run}/table",
                                 f"{run}/checkpoint", schema)
    return IG.stored_comments(spark, table)


def community_mood_files(spark: SparkSession, folder: str, file_glob: str | None, posts: DataFrame, lexicon: Lexicon,
                         table_path: str, checkpoint: str, schema, max_files_per_trigger: int | None = None) -> str:
    """Count the comment files in ``folder`` not yet seen by ``checkpoint`` into the daily table."""
    stream = parquet_stream(spark, folder, schema, file_glob, max_files_per_trigger)
    RS.run_until_caught_up([MD.start_daily_mood(stream, posts, lexicon, table_path, checkpoint)])
    return table_path


def community_sentiment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment volume and mood per community and day, from the thread comments read as a stream."""
    t, run = Tables(spark, base_dir), work_path(spark, "community_mood")
    lexicon = Lexicon.from_table(t.sentiment_lexicon)
    table = community_mood_files(spark, base_dir, "thread_comments.parquet", t.archive_posts, lexicon, f"{run}/table",
                                 f"{run}/checkpoint", t.thread_comments.schema)
    return MD.daily_mood(spark, table)


def author_feature_files(spark: SparkSession, folder: str, file_glob: str | None, lexicon: Lexicon, table_path: str,
                         checkpoint: str, schema, max_files_per_trigger: int | None = None) -> str:
    """Bring the feature table up to date with the scrape files in ``folder`` not yet seen by ``checkpoint``."""
    stream = parquet_stream(spark, folder, schema, file_glob, max_files_per_trigger)
    RS.run_until_caught_up([FT.start_author_features(stream, lexicon, table_path, checkpoint)])
    return table_path


def author_feature_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history features of every author's newest comments, from the scraped comments read as a stream."""
    t, run = Tables(spark, base_dir), work_path(spark, "author_features")
    table = author_feature_files(spark, base_dir, "author_comments.parquet", Lexicon.from_table(t.sentiment_lexicon),
                                 f"{run}/table", f"{run}/checkpoint", t.author_comments.schema)
    return FT.current_features(spark, table).withColumn("target", F.lit("normal")).select(*AP.LIVE_FEATURE_COLUMNS)


AUTHOR_COMMENT_INGEST_SQL = f"""
WITH {AP._TYPED_SQL}, {AP._DEDUP_SQL}
SELECT {", ".join(IG.INGEST_COLUMNS)} FROM dedup
"""
