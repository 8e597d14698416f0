"""Readers for the study's Parquet tables.

Every job takes the folder that holds the tables (``base_dir``) and reads
``{base_dir}/{name}.parquet``. Reading through this one function keeps column
pruning and filter pushdown intact: callers select and filter afterwards and
Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "archive_posts", "post_scores", "thread_comments", "author_profiles",
    "author_comments", "labelled_comments", "score_requests", "study_pulls",
    "study_periods", "sentiment_lexicon", "stop_terms",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one study table by name."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).archive_posts`` reads that table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def parquet_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``.

    ``file_glob`` keeps only matching names (one table among several in a folder), each of a
    Parquet file or of a folder of them; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # The braces make any name a pattern: Spark streams a single file only if a pattern finds it.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
