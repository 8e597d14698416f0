"""Author history: each comment compared with the same author's other comments.

Two sources of history:

* **live** – a table of scraped comments (at most 25 per author after
  ``latest_comments``); the history of a comment is the author's rows before it in
  ``(body, link_id, created_utc)`` order, taken with running window frames;
* **embedded** – the labelled dump, where each row carries its own ``recent_comments``
  JSON array; features are array expressions on the row itself, with no shuffle.

Both produce the same features; an empty history gives 0 everywhere, sentiment included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from threadlens.functions.json_schemas import parse_history
from threadlens.functions.sentiment import Lexicon, polarities, polarity
from threadlens.functions.similarity import history_ratios, with_ratios_to_earlier
from threadlens.functions.text import typed_body
from threadlens.functions.timecols import THIRTY_DAYS_SECONDS, epoch_seconds, epoch_to_timestamp

FEATURES = ["recent_num_comments", "recent_num_last_30_days", "recent_avg_responses",
            "recent_percent_neg_score", "recent_avg_score", "recent_min_score",
            "recent_avg_controversiality", "recent_avg_ups", "recent_avg_diff_ratio",
            "recent_max_diff_ratio", "recent_avg_sentiment_polarity", "recent_min_sentiment_polarity"]
EMBEDDED_EXTRA = ["recent_avg_no_follow", "recent_avg_gilded"]
HISTORY_ENTRY = ["link_id", "created_utc", "body", "score"]


def history_order(kind: str = "body") -> list[Column]:
    """Order that defines "earlier" within an author.

    ``body`` (the default): body text, then link, then time, all ascending with nulls
    last. ``time``: oldest first. ``newest_first``: newest first, so history holds later
    comments.
    """
    link = F.col("link_id").asc_nulls_last()
    if kind == "body":
        return [F.col("body").asc_nulls_last(), link, F.col("created_utc").asc_nulls_last()]
    if kind == "time":
        return [F.col("created_utc").asc_nulls_last(), link, F.col("body").asc_nulls_last()]
    if kind == "newest_first":
        return [F.col("created_utc").desc_nulls_last(), link, F.col("body").asc_nulls_last()]
    raise ValueError(f"unknown history order {kind!r}")


def _before(group=("author",), order: str = "body") -> Window:
    return Window.partitionBy(*group).orderBy(*history_order(order)).rowsBetween(Window.unboundedPreceding, -1)


def _upto(group=("author",), order: str = "body") -> Window:
    return Window.partitionBy(*group).orderBy(*history_order(order)).rowsBetween(Window.unboundedPreceding, 0)


def attach_history(rows: DataFrame, order: str = "body") -> DataFrame:
    """Add ``history`` (earlier rows' link, time, body, score, in order) and ``history_size``."""
    entry = F.struct(*[F.col(c) for c in HISTORY_ENTRY])
    out = rows.withColumn("history", F.collect_list(entry).over(_before(order=order)))
    return out.withColumn("history_size", F.size("history").cast("int"))


def history_pairs(with_history: DataFrame, *values: str) -> DataFrame:
    """One row per (comment, earlier comment of the same author): k(k-1)/2 per author.

    ``values`` names array columns that hold one value per earlier comment; each pair gets its own.
    """
    p = with_history.select("author", "link_id", "created_utc", "body", F.explode(F.arrays_zip("history", *values)).alias("e"))
    return p.select("author", "link_id", "created_utc", F.col("e.history.link_id").alias("prev_link_id"),
                    F.col("e.history.created_utc").alias("prev_created_utc"), F.col("e.history.body").alias("prev_body"),
                    "body", *[f"e.{v}" for v in values])


def spread_for_python(df: DataFrame, key: list[str]) -> DataFrame:
    """Hash-spread rows over an explicit number of partitions before an Arrow UDF.

    Python work is slow per row but the input is small in bytes, so AQE would otherwise
    coalesce it into very few tasks. An explicit count keeps every core busy, and several tasks
    a core even out authors with long and short texts. The count differs from the session's own:
    rows already dealt by the same key to as many partitions would stay where they are, in few tasks.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 4 * spark.sparkContext.defaultParallelism) + 1
    return df.repartition(n, *[F.col(c) for c in key])


def similarity_pairs(rows: DataFrame, autojunk: bool = True) -> DataFrame:
    """Pairs of each comment body (a) and each earlier body (b) of its author, with their gestalt similarity.

    Each comment is compared with its whole history where its author's rows lie, before the pairs are made:
    every body is moved once, not once per pair.
    """
    with_history = attach_history(spread_for_python(rows, ["author"]))
    earlier = F.transform("history", lambda h: h["body"])
    return history_pairs(with_history.withColumn("ratio", history_ratios(F.col("body"), earlier, autojunk)), "ratio")


def _zero_if_empty(n: Column, value: Column) -> Column:
    return F.when(n > 0, F.coalesce(value, F.lit(0.0))).otherwise(F.lit(0.0))


def live_features(rows: DataFrame, lexicon: Lexicon, autojunk: bool = True, group=("author",),
                  order: str = "body", wanted: str | None = None) -> DataFrame:
    """The twelve history features of each row against the earlier rows of its group.

    ``rows`` is one author-bounded set of comments (typed, deduplicated, latest 25), so
    every window partition is small. ``group`` is the author column, optionally with a
    source column so that several sources are featured in one pass without mixing their
    histories. Rows are dealt by group once: the windows and the similarity step, which reads
    each group's bodies in order, share that layout, so each body moves once.
    Sentiment is scored once per row and averaged with a running frame that includes the row itself.
    ``order`` picks what "earlier" means (``history_order``). ``wanted`` names a boolean column: only its rows
    are compared with their history and returned, while all rows count as history.
    """
    h, hc = _before(group, order), _upto(group, order)
    secs = F.unix_micros("created_utc") / 1_000_000
    # Sentiment comes first: a Python step after the rows are dealt would hide their layout, and they would be dealt again.
    scored = rows.withColumn("_sec", secs).withColumn("_pol", polarity(F.col("body"), lexicon))
    df = spread_for_python(scored, list(group))
    df = df.select(
        "*",
        F.count(F.lit(1)).over(h).alias("_n"),
        F.collect_list("_sec").over(h).alias("_secs"),
        F.avg("num_comments").over(h).alias("_avg_resp"),
        F.avg(F.when(F.col("score") < 0, 1.0).otherwise(0.0)).over(h).alias("_neg"),
        F.avg("score").over(h).alias("_avg_score"),
        F.min("score").over(h).alias("_min_score"),
        F.avg("controversiality").over(h).alias("_avg_contro"),
        F.avg("ups").over(h).alias("_avg_ups"),
        F.avg("_pol").over(hc).alias("_avg_pol"),
        F.min("_pol").over(hc).alias("_min_pol"),
    )
    df = with_ratios_to_earlier(df, list(group), "_n", wanted=wanted, autojunk=autojunk, name="_ratios")
    if wanted:
        df = df.where(F.col(wanted))
    n = F.col("_n")
    recent30 = F.size(F.filter("_secs", lambda x: x > F.col("_sec") - F.lit(THIRTY_DAYS_SECONDS)))
    ratio_sum = F.aggregate("_ratios", F.lit(0.0), lambda a, x: a + x)
    out = df.select(
        *[c for c in rows.columns],
        n.cast("long").alias("recent_num_comments"),
        F.when(n > 0, recent30).otherwise(0).cast("long").alias("recent_num_last_30_days"),
        _zero_if_empty(n, F.col("_avg_resp")).alias("recent_avg_responses"),
        _zero_if_empty(n, F.col("_neg") * 100.0).alias("recent_percent_neg_score"),
        _zero_if_empty(n, F.col("_avg_score")).alias("recent_avg_score"),
        _zero_if_empty(n, F.col("_min_score")).alias("recent_min_score"),
        _zero_if_empty(n, F.col("_avg_contro")).alias("recent_avg_controversiality"),
        _zero_if_empty(n, F.col("_avg_ups")).alias("recent_avg_ups"),
        _zero_if_empty(n, ratio_sum / n).alias("recent_avg_diff_ratio"),
        _zero_if_empty(n, F.array_max("_ratios")).alias("recent_max_diff_ratio"),
        _zero_if_empty(n, F.col("_avg_pol")).alias("recent_avg_sentiment_polarity"),
        _zero_if_empty(n, F.col("_min_pol")).alias("recent_min_sentiment_polarity"),
    )
    return out


def _mean_of(arr: Column, field: str) -> Column:
    vals = F.filter(F.transform(arr, lambda r: r[field]), lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(vals) > 0, total / F.size(vals)).otherwise(F.lit(0.0))


def embedded_history(df: DataFrame, col: str = "recent_comments") -> DataFrame:
    """Add ``_hist``: the parsed history array (null when the text is not a JSON array)."""
    return df.withColumn("_hist", parse_history(F.col(col)))


def embedded_features(parsed: DataFrame, lexicon: Lexicon, autojunk: bool = True,
                      history_col: str = "_hist", body_col: str = "body",
                      created_col: str = "created_utc", cut_body: bool = True) -> DataFrame:
    """History features from each row's own parsed history array (rows with a parsed array).

    Similarity compares the row's body and each history body. History bodies always lose
    backslashes and are cut to 200 code points; the row's own body is treated the same
    way when ``cut_body`` is set (the labelled dump) and is used whole otherwise (scoring
    requests). Sentiment uses the uncut texts of history plus the row itself. Adds the
    no-follow share and mean gilded of the history.
    """
    arr = F.col(history_col)
    n = F.size(arr)
    cur = epoch_seconds(F.col(created_col))
    own = typed_body(F.col(body_col)) if cut_body else F.coalesce(F.col(body_col), F.lit(""))
    df = parsed.withColumn(
        "_ratios", history_ratios(own, F.transform(arr, lambda r: typed_body(r["body"])), autojunk))
    df = df.withColumn("_pols", polarities(F.concat(F.transform(arr, lambda r: r["body"]), F.array(body_col)), lexicon))
    pols = F.col("_pols")
    ratio_sum = F.aggregate("_ratios", F.lit(0.0), lambda a, x: a + x)
    pol_sum = F.aggregate(pols, F.lit(0.0), lambda a, x: a + x)
    feats = {
        "recent_num_comments": n.cast("long"),
        "recent_num_last_30_days": F.size(F.filter(
            arr, lambda r: r["created_utc"] > cur - F.lit(THIRTY_DAYS_SECONDS))).cast("long"),
        "recent_avg_responses": _mean_of(arr, "num_comments"),
        "recent_percent_neg_score": F.when(n > 0, 100.0 * F.size(F.filter(arr, lambda r: r["score"] < 0)) / n)
                                     .otherwise(F.lit(0.0)),
        "recent_avg_score": _mean_of(arr, "score"),
        "recent_min_score": F.coalesce(F.array_min(F.transform(arr, lambda r: r["score"])), F.lit(0.0)),
        "recent_avg_controversiality": _mean_of(arr, "controversiality"),
        "recent_avg_ups": _mean_of(arr, "ups"),
        "recent_avg_diff_ratio": _zero_if_empty(n, ratio_sum / n),
        "recent_max_diff_ratio": _zero_if_empty(n, F.array_max("_ratios")),
        "recent_avg_sentiment_polarity": _zero_if_empty(n, pol_sum / F.size(pols)),
        "recent_min_sentiment_polarity": _zero_if_empty(n, F.array_min(pols)),
        "recent_avg_no_follow": F.when(n > 0, F.size(F.filter(
            arr, lambda r: F.coalesce(r["no_follow"], F.lit(False)))) / n).otherwise(F.lit(0.0)),
        "recent_avg_gilded": _mean_of(arr, "gilded"),
    }
    out = df
    for name, expr in feats.items():
        out = out.withColumn(name, expr)
    return out.drop("_ratios", "_pols")


def exploded_history(parsed: DataFrame, keep: list[str], history_col: str = "_hist") -> DataFrame:
    """One row per history record with its 0-based position; created_utc as a timestamp."""
    e = parsed.select(*keep, F.posexplode(history_col).alias("position", "h"))
    return e.select(*keep, F.col("position").cast("int"),
                    F.col("h.link_id").alias("hist_link_id"),
                    epoch_to_timestamp(F.col("h.created_utc")).alias("hist_created_utc"),
                    F.col("h.score").alias("hist_score"), F.col("h.num_comments").alias("hist_num_comments"),
                    F.col("h.controversiality").alias("hist_controversiality"), F.col("h.ups").alias("hist_ups"),
                    F.col("h.gilded").alias("hist_gilded"), F.col("h.no_follow").alias("hist_no_follow"),
                    F.col("h.body").alias("hist_body"))
