"""How many commenters communities share, from sketches that can be added up.

Each community and UTC day has a theta sketch of its commenters, a summary of bounded size. The sketches of
any range of days unite into one per community, so a question about dates never reads the comments again.
Up to ``2 ** SKETCH_SIZE`` commenters are counted exactly; beyond that the usual error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadlens.functions.timecols import utc_date
from threadlens.operators.authors import named_authors

SKETCH_SIZE = 14


def daily_audiences(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """``audience``, the sketch of distinct named commenters, per ``community`` and ``comment_date``.

    Comments on posts missing from ``posts`` are left out.
    """
    community = posts.select("post_id", "community").dropDuplicates(["post_id"])
    named = named_authors(comments.select("post_id", "author", utc_date("created_utc").alias("comment_date")))
    return named.join(community, "post_id").groupBy("community", "comment_date").agg(
        F.theta_sketch_agg("author", SKETCH_SIZE).alias("audience"))


def audience_overlap(audiences: DataFrame, first=None, last=None) -> DataFrame:
    """Commenters of every two communities from ``first`` to ``last`` (dates, both included), and how many they share."""
    if first is not None:
        audiences = audiences.where(F.col("comment_date") >= F.lit(first))
    if last is not None:
        audiences = audiences.where(F.col("comment_date") <= F.lit(last))
    whole = audiences.groupBy("community").agg(F.theta_union_agg("audience", SKETCH_SIZE).alias("s"))
    a, b = (whole.select(F.col("community").alias(f"community_{x}"), F.col("s").alias(x)) for x in "ab")
    pairs = a.join(b, F.col("community_a") < F.col("community_b"))  # every pair of communities is a result row
    count = {name: F.theta_sketch_estimate(sketch) for name, sketch in (
        ("commenters_a", F.col("a")), ("commenters_b", F.col("b")), ("shared", F.theta_intersection("a", "b")),
        ("_either", F.theta_union("a", "b", SKETCH_SIZE)))}
    return pairs.withColumns(count).select("community_a", "community_b", "commenters_a", "commenters_b", "shared",
                                           (F.col("shared") / F.col("_either")).alias("overlap"))
