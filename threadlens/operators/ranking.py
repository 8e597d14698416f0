"""Exact positions in an order without funnelling a large group through one task.

``row_number()`` over a window sends every row of a partition key to one task. That is
fine for bounded groups and for top-k (Spark plans ``row_number() <= k`` with a literal
``k`` as a map-side ``WindowGroupLimit``), but a level of a huge reply tree, or a global
order, would land in a single task. The operators here instead:

1. add a tiebreak id, range-partition by (group, order, tiebreak) and sort within
   partitions, so even one enormous group spreads over many tasks;
2. checkpoint that layout once, so the positions are stable if an executor is lost;
3. count rows per (partition, group) - at most groups + partitions rows - and turn the
   counts into offsets with a window whose groups hold at most one row per partition;
4. add the offset to each row's index within its partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from threadlens.session import checkpoint_dir

_LOCAL_MASK = (1 << 33) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, sort_cols: list[Column], partitions: int | None) -> DataFrame:
    n = _partitions(df, partitions)
    laid_out = (df.withColumn("_tiebreak", F.monotonically_increasing_id())
                  .repartitionByRange(n, *sort_cols, F.col("_tiebreak"))
                  .sortWithinPartitions(*sort_cols, F.col("_tiebreak"))
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    checkpoint_dir(df.sparkSession)
    return laid_out.checkpoint(eager=True)


def with_global_position(df: DataFrame, order, name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (exact; copies get distinct positions)."""
    ranged = _ranged(df, _cols(order), partitions)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset", "_tiebreak")


def with_group_position(df: DataFrame, group: list[str], order, name: str = "position",
                        partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its ``group``
    (null group values form a group of their own)."""
    ranged = _ranged(df, _cols(group) + _cols(order), partitions)
    spans = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_pid")
                               .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_before", F.coalesce(before, F.lit(0))).drop("_n")
    spans = spans.select([F.col(c).alias(f"_s_{c}") for c in spans.columns])
    cond = reduce(lambda a, b: a & b,
                  [ranged["_pid"] == spans["_s__pid"]] + [ranged[g].eqNullSafe(spans[f"_s_{g}"]) for g in group])
    out = ranged.join(spans, cond)
    pos = F.col("_s__before") + F.col("_local") - F.col("_s__start") + F.lit(1)
    return out.withColumn(name, pos.cast("long")).drop(
        *[c for c in out.columns if c.startswith("_s_")], "_pid", "_local", "_tiebreak")


def top_per_group(df: DataFrame, group: list[str], order, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (ties never extend k).

    ``k`` is a literal, so Spark keeps only the top k per group on the map side before
    the shuffle (``WindowGroupLimit``): a hot group cannot overload one task.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))
