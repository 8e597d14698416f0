"""Exact, repeatable subsets: slices, heads, seeded draws and train/test splits.

Seeded draws rank rows by a hash of (seed, row content); exact sizes come from global
positions in that order (``ranking.with_global_position``), which never depend on how
the input happens to be partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from threadlens.operators.ranking import with_global_position


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def seeded_key(seed: int, cols: list[str]) -> Column:
    """A pseudo-random but reproducible sort key from the seed and the row's content."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def even_slices(df: DataFrame, order, n_slices: int = 8, name: str = "slice") -> DataFrame:
    """Cut rows, in ``order``, into ``n_slices`` contiguous slices: slice k holds positions
    floor(k n / s) .. floor((k+1) n / s) - 1. No row is lost or repeated."""
    n = df.count()
    if n == 0:
        return df.withColumn(name, F.lit(None).cast("int"))
    pos = with_global_position(df, order, name="_pos")
    return pos.withColumn(name, F.floor((F.col("_pos") * n_slices + (n_slices - 1)) / F.lit(n)).cast("int")).drop("_pos")


def head_subset(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n; fewer rows if the table is smaller)."""
    return df.orderBy(*_cols(order)).limit(n)


def nth_row(df: DataFrame, n: int, order) -> DataFrame:
    """The row at 0-based position ``n`` in ``order``, or no row."""
    return df.orderBy(*_cols(order)).offset(n).limit(1)


def _drawn(df: DataFrame, seed: int, content: list[str], keep: list[str] | None) -> DataFrame:
    """The ``keep`` columns (all by default) with ``_pos``, their position in the seed's order.

    The order is that of 128 bits hashed from the row's content, so only the kept columns are sorted and stored.
    """
    keys = [seeded_key(seed, content).alias("_draw"), seeded_key(seed + 1, content).alias("_tie")]
    return with_global_position(df.select(*(keep or df.columns), *keys), [F.col("_draw"), F.col("_tie")],
                                name="_pos").drop("_draw", "_tie")


def seeded_take(df: DataFrame, k: int, seed: int, content: list[str], keep: list[str] | None = None) -> DataFrame:
    """Exactly ``min(k, rows)`` rows without replacement, chosen by the seed alone."""
    if k <= 0:
        return df.select(*(keep or df.columns)).limit(0)
    return _drawn(df, seed, content, keep).where(F.col("_pos") < F.lit(k)).drop("_pos")


def split_by_row(df: DataFrame, test_fraction: float, seed: int, content: list[str],
                 name: str = "split", keep: list[str] | None = None) -> DataFrame:
    """Label exactly ceil(test_fraction * n) rows ``test`` and the rest ``train``."""
    n_test = math.ceil(test_fraction * df.count())
    return _drawn(df, seed, content, keep).withColumn(
        name, F.when(F.col("_pos") < F.lit(n_test), "test").otherwise("train")).drop("_pos")


def split_by_author(df: DataFrame, test_fraction: float, seed: int, author: str = "author",
                    name: str = "split") -> DataFrame:
    """All rows of an author in one split; about ``test_fraction`` of authors go to test.

    The decision is a hash of (seed, author) compared with a threshold, so it needs no
    shuffle at all.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(author)), F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn(name, F.when(u < F.lit(test_fraction), "test").otherwise("train"))


def fold_of_author(folds: int, seed: int, author: str = "author"):
    """The fold, from 1 to ``folds``, that all rows of an author belong to."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.col(author)), F.lit(folds)) + 1).cast("int")
