"""Class targets of labelled comments and per-class statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadlens.operators.common import broadcast_if_small
from threadlens.operators.ranking import with_group_position

# Class labels in their fixed model order.
LABELS = ("bot", "normal", "troll")
SUMMARY_FEATURES = ("score", "ups", "num_comments", "controversiality", "author_comment_karma", "author_link_karma")
QUARTILES = (0.25, 0.5, 0.75)


def target_of(is_bot, is_troll):
    """bot when the bot flag is set, else troll when the troll flag is, else normal."""
    return (F.when(F.coalesce(is_bot, F.lit(False)), F.lit("bot"))
             .when(F.coalesce(is_troll, F.lit(False)), F.lit("troll"))
             .otherwise(F.lit("normal")))


def derive_target(df: DataFrame) -> DataFrame:
    return df.withColumn("target", target_of(F.col("is_bot"), F.col("is_troll")))


def override_labels(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Force the target of listed authors (exact names) to their listed label."""
    o = broadcast_if_small(overrides.select("author", F.col("label").alias("_forced")).dropDuplicates(["author"]))
    return df.join(o, "author", "left").withColumn("target", F.coalesce(F.col("_forced"), F.col("target"))).drop(
        "_forced")


def propagate_bot_labels(df: DataFrame) -> DataFrame:
    """Authors with any bot row have their normal rows relabelled bot; troll rows stay.

    The set of bot authors is an aggregate (one row per author); joining it back is a
    join against a distinct key, which AQE splits if one author dominates the rows.
    """
    bots = df.where(F.col("target") == "bot").select("author").distinct().withColumn("_has_bot", F.lit(True))
    j = df.join(bots, "author", "left")
    return j.withColumn("target", F.when(F.col("_has_bot") & (F.col("target") == "normal"), F.lit("bot"))
                        .otherwise(F.col("target"))).drop("_has_bot")


def class_distribution(df: DataFrame, col: str = "target") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("n"))


def class_census(df: DataFrame) -> DataFrame:
    """Bot, troll and normal comment counts and distinct bot, troll and all authors (one row)."""
    bot = F.coalesce(F.col("is_bot"), F.lit(False))
    troll = F.coalesce(F.col("is_troll"), F.lit(False))
    return df.agg(
        F.count_if(bot).cast("long").alias("bot_comments"),
        F.count_if(troll).cast("long").alias("troll_comments"),
        F.count_if(~bot & ~troll).cast("long").alias("normal_comments"),
        F.count_distinct(F.when(bot, F.col("author"))).cast("long").alias("bot_authors"),
        F.count_distinct(F.when(troll, F.col("author"))).cast("long").alias("troll_authors"),
        F.count_distinct("author").cast("long").alias("authors"))


def exact_quantiles(long: DataFrame, group: list[str], value: str, qs=QUARTILES,
                    names=("p25", "p50", "p75")) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between order statistics.

    No group is gathered in one task: values get exact 1-based positions within their
    group from a range-partitioned layout (``with_group_position``), and only the (at most
    two per quantile) positions each quantile needs are joined back.
    """
    counts = long.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    picks = []
    for i, q in enumerate(qs):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        picks.append(F.struct(F.lit(i).alias("qi"), (F.floor(h) + 1).cast("long").alias("lo"),
                              (F.ceil(h) + 1).cast("long").alias("hi"), (h - F.floor(h)).alias("frac")))
    wanted = counts.select(*group, F.explode(F.array(*picks)).alias("w")).select(*group, "w.*")
    positions = (wanted.select(*group, F.col("lo").alias("_pos"))
                 .unionByName(wanted.select(*group, F.col("hi").alias("_pos"))).distinct())
    ranked = with_group_position(long.select(*group, value), group, [F.col(value).asc()], name="_pos")
    at = ranked.join(broadcast_if_small(positions), [*group, "_pos"])
    lo = at.select(*group, F.col("_pos").alias("lo"), F.col(value).alias("v_lo"))
    hi = at.select(*group, F.col("_pos").alias("hi"), F.col(value).alias("v_hi"))
    q = wanted.join(lo, [*group, "lo"]).join(hi, [*group, "hi"]).select(
        *group, "qi", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("v"))
    wide = q.groupBy(*group).pivot("qi", list(range(len(qs)))).agg(F.first("v"))
    return wide.select(*group, *[F.col(str(i)).cast("double").alias(n) for i, n in enumerate(names)])


def describe_by_class(df: DataFrame, features=SUMMARY_FEATURES, exact: bool = True,
                      accuracy: int = 10000) -> DataFrame:
    """Per (target, feature): n, mean, sample deviation, min, quartiles, max over non-null values.

    Exact quartiles interpolate linearly between order statistics (``exact_quantiles``,
    which never holds a whole class in one task); ``exact=False`` uses
    ``percentile_approx``, whose memory per group is bounded by ``accuracy``.
    """
    long = df.select("target", *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        ["target"], list(features), "feature", "value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = [F.count(F.lit(1)).cast("long").alias("n"), F.avg("value").alias("mean"),
             F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max")]
    cols = ["target", "feature", "n", "mean", "stddev", "min", "p25", "p50", "p75", "max"]
    if exact:
        agg = long.groupBy("target", "feature").agg(*stats)
        return agg.join(exact_quantiles(long, ["target", "feature"], "value"), ["target", "feature"]).select(*cols)
    agg = long.groupBy("target", "feature").agg(
        *stats, F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
    return agg.select("target", "feature", "n", "mean", "stddev", "min",
                      F.col("_q")[0].cast("double").alias("p25"), F.col("_q")[1].cast("double").alias("p50"),
                      F.col("_q")[2].cast("double").alias("p75"), "max")


def filter_class(df: DataFrame, cls: str, col: str = "target") -> DataFrame:
    """Rows of one class. On raw flags, ``normal`` means neither flag is set."""
    if col in df.columns:
        return df.where(F.col(col) == F.lit(cls))
    return df.where(target_of(F.col("is_bot"), F.col("is_troll")) == F.lit(cls))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    return df.na.drop(subset=list(cols))
