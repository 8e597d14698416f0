"""Comment text: sentiment, study periods, term counts and word-cloud weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from threadlens.functions.text import tokenize
from threadlens.operators.common import broadcast_if_small
from threadlens.operators.ranking import top_per_group, with_group_position
from threadlens.session import checkpoint_dir

PERIOD_KEY = ["req_name", "start_date", "end_date"]
TOP_TERMS = 10
# Dunning log-likelihood score above which an adjacent word pair counts as a phrase.
COLLOCATION_THRESHOLD = 30.0
# Word pattern of the cloud tokenizer: a word character followed by word characters or apostrophes.
CLOUD_WORD = r"\w[\w']*"


def assign_periods(comments: DataFrame, periods: DataFrame) -> DataFrame:
    """Comments tagged with each period of their pull whose [start, end] holds the post date."""
    p = broadcast_if_small(periods.select(*PERIOD_KEY))
    cond = ((comments["req_name"] == p["req_name"])
            & (comments["post_date"] >= p["start_date"]) & (comments["post_date"] <= p["end_date"]))
    return comments.join(p, cond).drop(p["req_name"])


def period_volume(comments: DataFrame, periods: DataFrame) -> DataFrame:
    """Comments per period, zero for periods without any."""
    counts = assign_periods(comments, periods).groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (periods.select(*PERIOD_KEY).join(counts, PERIOD_KEY, "left")
                   .select(*PERIOD_KEY, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def stop_words(stop_terms: DataFrame) -> DataFrame:
    """Distinct stop terms from every list (exact text)."""
    return stop_terms.select("term").distinct()


def merged_stoplist(stop_terms: DataFrame) -> DataFrame:
    """One row per distinct term with the sorted names of the lists holding it."""
    return stop_terms.groupBy("term").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))


def term_counts(in_periods: DataFrame, stop_terms: DataFrame, text_col: str = "comment") -> DataFrame:
    """(period, term, n) over lower-cased white-space tokens, stop terms removed.

    Each comment is tokenised on its own. Counting is an aggregate, combined map-side,
    so a frequent term or a busy period never gathers raw tokens in one task.
    """
    tokens = in_periods.where(F.col(text_col).isNotNull()).select(
        *PERIOD_KEY, F.explode(tokenize(F.col(text_col))).alias("term"))
    stop = broadcast_if_small(stop_words(stop_terms))
    kept = tokens.join(stop, "term", "left_anti")
    return kept.groupBy(*PERIOD_KEY, "term").agg(F.count(F.lit(1)).cast("long").alias("n"))


# Log-likelihood score above which a difference in frequency is significant at 5%.
DISTINCTIVE_SCORE = 3.84


def distinctive_terms(counts: DataFrame, threshold: float = DISTINCTIVE_SCORE) -> DataFrame:
    """Terms of each period that are more frequent there than in all other periods, by log-likelihood ratio.

    ``counts`` holds ``n`` per period and term. ``n_elsewhere`` is the term's count in the other periods.
    """
    per_period = counts.groupBy(*PERIOD_KEY).agg(F.sum("n").alias("_here"))
    everywhere = F.sum("_here").over(Window.partitionBy(F.lit(0)))  # over one row per study period
    per_period = F.broadcast(per_period.withColumn("_total", everywhere))
    per_term = counts.groupBy("term").agg(F.sum("n").alias("_of_term"))
    joined = counts.join(per_period, PERIOD_KEY).join(per_term, "term").withColumn("n_elsewhere", F.col("_of_term") - F.col("n"))
    # As doubles: products of two counts can pass 64 bits.
    n, other, both, total, here = (F.col(c).cast("double") for c in ("n", "n_elsewhere", "_of_term", "_total", "_here"))
    there = total - here
    more = joined.where(n * there > other * here)
    elsewhere = F.when(other > 0, other * F.log(other * total / (there * both))).otherwise(0.0)
    score = 2 * (n * F.log(n * total / (here * both)) + elsewhere)
    return more.select(*PERIOD_KEY, "term", "n", "n_elsewhere", score.alias("score")).where(F.col("score") > threshold)


def top_terms(counts: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    order = [F.col("n").desc(), F.col("term").asc()]
    out = top_per_group(counts, PERIOD_KEY, order, k, name="term_rank")
    return out.withColumn("term_rank", F.col("term_rank").cast("int"))


def _llr_part(k, n, x):
    return (F.log(F.greatest(x, F.lit(1e-10))) * k + F.log(F.greatest(1 - x, F.lit(1e-10))) * (n - k))


def collocation_score(c1, c2, c12, total):
    """Dunning's log-likelihood ratio that words 1 and 2 occur together more than by chance."""
    p = c2 / total
    p1 = c12 / c1
    p2 = (c2 - c12) / (total - c1)
    score = -2 * (_llr_part(c12, c1, p) + _llr_part(c2 - c12, total - c1, p)
                  - _llr_part(c12, c1, p1) - _llr_part(c2 - c12, total - c1, p2))
    # A word that makes up the whole text says nothing about what stands beside it.
    return F.when((c1 < total) & (c2 < total), score).otherwise(0.0)


def _plurals(counts: DataFrame) -> DataFrame:
    """``w`` and its ``singular`` for every word ending in ``s`` (not ``ss``) whose singular occurs in the same period."""
    plural = counts.where(F.col("w").endswith("s") & ~F.col("w").endswith("ss"))
    plural = plural.select(*PERIOD_KEY, "w", F.expr("substring(w, 1, length(w) - 1)").alias("singular"))
    return plural.join(counts.select(*PERIOD_KEY, F.col("w").alias("singular")), [*PERIOD_KEY, "singular"], "left_semi")


def _folded(rows: DataFrame, plurals: DataFrame, word: str) -> DataFrame:
    """``rows`` with the plurals in column ``word`` replaced by their singulars."""
    forms = plurals.withColumnRenamed("w", word)
    return rows.join(forms, [*PERIOD_KEY, word], "left").withColumn(word, F.coalesce("singular", word)).drop("singular")


def cloud_weights(in_periods: DataFrame, stop_terms: DataFrame, text_col: str = "comment",
                  max_words: int | None = None, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """The weighted word and phrase table behind each period's word cloud.

    Words match ``\\w[\\w']*`` (lower-cased), lose a trailing ``'s`` and pure numbers are
    dropped. A plural (``s`` but not ``ss``) counts as its singular when both occur in the period,
    alone and in phrases. Adjacent pairs without stop words whose log-likelihood score exceeds the
    threshold become phrases, and their counts are taken from both words. Every term is
    returned with its rank in the period, or only the first ``max_words``; weight is count over the
    period's largest.
    """
    text = F.lower(F.col(text_col))
    words = F.filter(F.transform(F.regexp_extract_all(text, F.lit(CLOUD_WORD), 0),
                                 lambda w: F.regexp_replace(w, "'s$", "")),
                     lambda w: ~w.rlike(r"^\d+$") & (w != ""))
    docs = in_periods.where(F.col(text_col).isNotNull()).select(*PERIOD_KEY, words.alias("ws"))
    # Each word with the next kept word of the same comment: a shifted copy of the array, so
    # words are never shuffled to find their neighbours.
    following = F.concat(F.slice("ws", 2, F.greatest(F.size("ws") - 1, F.lit(0))),
                         F.array(F.lit(None).cast("string")))
    each = docs.select(*PERIOD_KEY, F.explode(F.arrays_zip(F.col("ws").alias("w"), following.alias("w2"))).alias("z"))
    # A comment without words zips to one padded (null, null) pair; it holds no word.
    pairs = (each.select(*PERIOD_KEY, "z.w", "z.w2").where(F.col("w").isNotNull())
                 .groupBy(*PERIOD_KEY, "w", "w2").agg(F.count(F.lit(1)).alias("c")))
    stop = broadcast_if_small(stop_words(stop_terms).select(F.col("term").alias("w")))
    checkpoint_dir(in_periods.sparkSession)
    pairs = pairs.join(stop, "w", "left_anti").checkpoint()
    counts = pairs.groupBy(*PERIOD_KEY, "w").agg(F.sum("c").alias("c"))
    plurals = _plurals(counts).checkpoint()
    uni = _folded(counts, plurals, "w").groupBy(*PERIOD_KEY, "w").agg(F.sum("c").alias("c"))
    total = uni.groupBy(*PERIOD_KEY).agg(F.sum("c").alias("total"))
    content = pairs.where(F.col("w2").isNotNull()).join(stop.withColumnRenamed("w", "w2"), "w2", "left_anti")
    bi = (_folded(_folded(content, plurals, "w"), plurals, "w2")
          .groupBy(*PERIOD_KEY, F.col("w").alias("w1"), "w2").agg(F.sum("c").alias("c12")))
    u1 = uni.select(*PERIOD_KEY, F.col("w").alias("w1"), F.col("c").alias("c1"))
    u2 = uni.select(*PERIOD_KEY, F.col("w").alias("w2"), F.col("c").alias("c2"))
    scored = bi.join(u1, [*PERIOD_KEY, "w1"]).join(u2, [*PERIOD_KEY, "w2"]).join(total, PERIOD_KEY)
    scored = scored.withColumn("score", collocation_score(F.col("c1"), F.col("c2"), F.col("c12"), F.col("total")))
    phrases = scored.where(F.col("score") > F.lit(threshold)).checkpoint()
    used = (phrases.select(*PERIOD_KEY, F.col("w1").alias("w"), "c12")
            .unionByName(phrases.select(*PERIOD_KEY, F.col("w2").alias("w"), "c12"))
            .groupBy(*PERIOD_KEY, "w").agg(F.sum("c12").alias("used")))
    singles = uni.join(used, [*PERIOD_KEY, "w"], "left").select(
        *PERIOD_KEY, F.col("w").alias("term"), (F.col("c") - F.coalesce(F.col("used"), F.lit(0))).alias("n"),
        F.lit("word").alias("kind"))
    phrase_terms = phrases.select(*PERIOD_KEY, F.concat_ws(" ", "w1", "w2").alias("term"),
                                  F.col("c12").alias("n"), F.lit("phrase").alias("kind"))
    terms = singles.unionByName(phrase_terms).where(F.col("n") > 0)
    order = [F.col("n").desc(), F.col("term").asc()]
    if max_words is None:
        ranked = with_group_position(terms, PERIOD_KEY, order, name="term_rank")
    else:
        ranked = top_per_group(terms, PERIOD_KEY, order, max_words, name="term_rank")
    largest = broadcast_if_small(terms.groupBy(*PERIOD_KEY).agg(F.max("n").alias("largest")))
    return ranked.join(largest, PERIOD_KEY).select(*PERIOD_KEY, "term", "kind", F.col("n").cast("long"),
                      (F.col("n") / F.col("largest")).alias("weight"), F.col("term_rank").cast("int"))
