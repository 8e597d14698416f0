"""Writers for stage outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a stage output, replacing what was there. CSV keeps a header, quotes embedded
    quotes and keeps leading and trailing white space of free text."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = (writer.option("header", True).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def spread_by_folder(df: DataFrame, folder_col: str) -> DataFrame:
    """Lay rows out so each output folder is written by as many tasks as its size asks for.

    Rows are dealt by folder; at run time Spark splits large folders (one shard holding a
    prolific account) into partitions of the advisory size and merges small ones.
    """
    return df.hint("rebalance", F.col(folder_col))


def read_written(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the column types of ``df``, which was written there.

    Folder names are text: without the types, a folder called ``007`` would come back as the number 7.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_per_source(df: DataFrame, path: str, source_col: str = "source_file", fmt: str = "parquet") -> str:
    """One output folder per input file: ``path/source_file=<name>/``."""
    return write_table(spread_by_folder(df, source_col), path, fmt=fmt, partition_by=[source_col])
