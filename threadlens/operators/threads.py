"""Reply trees flattened to (depth, depth_rank).

Depth: a top-level comment (null ``parent_id``) is depth 1 and a reply is its parent's
depth plus 1. Siblings are ordered by score descending (nulls last), then comment id;
``depth_rank`` is the 1-based position within all comments of the post at that depth,
ordered by the sequence of sibling positions along the path from the top level, so a
reply ranks after every reply of an earlier parent.

Paths are found by pointer doubling rather than level-by-level recursion: every open
comment jumps to its current ancestor's ancestor and prepends that ancestor's path
segment, so a thread of depth D needs about log2(D) joins instead of D. A comment whose
chain reaches a ``parent_id`` absent from its post (a deleted comment), or never reaches
the top level (a cycle), is orphaned: null depth and rank, and so are its replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadlens.operators.ranking import with_group_position
from threadlens.session import checkpoint_dir


def _sibling_order():
    return [F.col("score").desc_nulls_last(), F.col("comment_id").asc()]


def _climb(steps: DataFrame, joined) -> DataFrame:
    """Follow every comment to the top level, gathering the ``seg`` of each comment on the way.

    ``joined(upper, lower)`` puts two gathered segments together. A comment that has arrived, or whose chain is
    broken, is written once; each round rewrites only those still on their way. Returns ``post_id``,
    ``comment_id``, ``parent_id``, ``seg`` (null for broken chains) and ``orphaned``.
    """
    checkpoint_dir(steps.sparkSession)
    state = steps.select("post_id", "comment_id", "parent_id", F.col("parent_id").alias("anc"), "seg",
                         F.col("parent_id").isNull().alias("done"), F.lit(False).alias("orphaned")).checkpoint()
    ended = F.col("done") | F.col("orphaned")
    settled, on_way, before = state.where(ended), state.where(~ended), None
    while (left := on_way.count()) not in (0, before):  # a round that settles nothing leaves only cycles, which never end
        before = left
        up = settled.unionByName(on_way).select(
            F.col("post_id").alias("u_post"), F.col("comment_id").alias("u_id"), F.col("anc").alias("u_anc"),
            F.col("seg").alias("u_seg"), F.col("done").alias("u_done"), F.col("orphaned").alias("u_orphaned"))
        met = on_way.join(up, (F.col("post_id") == F.col("u_post")) & (F.col("anc") == F.col("u_id")), "left")
        missing = F.col("u_id").isNull()
        stepped = met.select(
            "post_id", "comment_id", "parent_id", F.when(~missing, F.col("u_anc")).alias("anc"),
            F.when(~missing, joined(F.col("u_seg"), F.col("seg"))).alias("seg"),
            F.coalesce("u_done", F.lit(False)).alias("done"),
            (missing | F.coalesce("u_orphaned", F.lit(False))).alias("orphaned")).checkpoint()
        settled, on_way = settled.unionByName(stepped.where(ended)), stepped.where(~ended)
    rows = settled.unionByName(on_way)
    return rows.select("post_id", "comment_id", "parent_id", F.when(F.col("done") & ~F.col("orphaned"), F.col("seg")).alias("seg"),
                       (~F.col("done") | F.col("orphaned")).alias("orphaned"))


def reply_paths(comments: DataFrame) -> DataFrame:
    """Per comment: ``path`` (sibling positions from the top level), or ``orphaned`` true."""
    base = comments.select("post_id", "comment_id", "parent_id", "score")
    placed = with_group_position(base, ["post_id", "parent_id"], _sibling_order(), name="sib_pos")
    steps = placed.withColumn("seg", F.array(F.col("sib_pos").cast("int")))
    return _climb(steps, F.concat).withColumnRenamed("seg", "path")


def reply_depths(comments: DataFrame) -> DataFrame:
    """One row per comment: ``depth`` and ``orphaned``, without the cost of ranking siblings and levels."""
    steps = comments.select("post_id", "comment_id", "parent_id", F.lit(1).cast("long").alias("seg"))
    return _climb(steps, lambda upper, lower: upper + lower).withColumnRenamed("seg", "depth")


def reply_tree_depths(comments: DataFrame) -> DataFrame:
    """One row per comment: depth, depth_rank and orphaned (see module doc)."""
    paths = reply_paths(comments).withColumn("depth", F.size("path").cast("long"))
    rooted = paths.where(~F.col("orphaned"))
    ranked = with_group_position(rooted, ["post_id", "depth"], [F.col("path").asc()], name="depth_rank")
    orphans = (paths.where(F.col("orphaned"))
               .withColumn("depth", F.lit(None).cast("long"))
               .withColumn("depth_rank", F.lit(None).cast("long")))
    cols = ["comment_id", "post_id", "parent_id", "depth", "depth_rank", "orphaned"]
    return ranked.select(*cols).unionByName(orphans.select(*cols))
