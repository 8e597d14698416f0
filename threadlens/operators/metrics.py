"""Classifier quality from (target, status) pairs: confusion matrix, accuracy, MCC, per-class scores.

All figures are sums over the confusion counts, which is one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadlens.operators.labels import LABELS


def confusion_counts(df: DataFrame, truth: str = "target", pred: str = "status") -> DataFrame:
    """(target, status, n) for every label pair, zero included."""
    return df.groupBy(truth, pred).agg(F.count(F.lit(1)).alias("n")).select(
        F.col(truth).alias("target"), F.col(pred).alias("status"), "n")


def confusion_matrix(df: DataFrame, truth: str = "target", pred: str = "status", labels=LABELS) -> DataFrame:
    """True by predicted counts with All margins; every label appears as a row and column."""
    return confusion_matrix_from_counts(confusion_counts(df, truth, pred), labels)


def confusion_matrix_from_counts(counts: DataFrame, labels=LABELS) -> DataFrame:
    """``confusion_matrix`` from (target, status, n) counts."""
    cube = counts.cube("target", "status").agg(F.sum("n").alias("n"), F.grouping("target").alias("gt"),
                                                F.grouping("status").alias("gs"))
    cube = cube.select(F.when(F.col("gt") == 1, F.lit("All")).otherwise(F.col("target")).alias("target"),
                       F.when(F.col("gs") == 1, F.lit("All")).otherwise(F.col("status")).alias("status"), "n")
    cols = list(labels) + ["All"]
    wide = cube.groupBy("target").pivot("status", cols).agg(F.first("n"))
    rows = counts.sparkSession.createDataFrame([(r,) for r in cols], "target string")
    out = rows.join(wide, "target", "left")
    return out.select("target", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def accuracy(df: DataFrame, truth: str = "target", pred: str = "status") -> DataFrame:
    return df.agg(F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"))


def mcc_from_counts(counts: DataFrame) -> DataFrame:
    """Multiclass Matthews correlation from (target, status, n); 0 when undefined.

    ``(c s - sum p_k t_k) / sqrt((s^2 - sum p_k^2)(s^2 - sum t_k^2))`` in doubles, so the
    products cannot overflow.
    """
    c = counts.select("target", "status", F.col("n").cast("double").alias("n"))
    per_class = (c.select(F.col("target").alias("k"), F.col("n").alias("t"), F.lit(0.0).alias("p"),
                          F.when(F.col("target") == F.col("status"), F.col("n")).otherwise(F.lit(0.0)).alias("ok"))
                 .unionByName(c.select(F.col("status").alias("k"), F.lit(0.0).alias("t"), F.col("n").alias("p"),
                                       F.lit(0.0).alias("ok")))
                 .groupBy("k").agg(F.sum("t").alias("t"), F.sum("p").alias("p"), F.sum("ok").alias("ok")))
    sums = per_class.agg(F.sum("t").alias("s"), F.sum("ok").alias("c"), F.sum(F.col("t") * F.col("p")).alias("pt"),
                         F.sum(F.col("p") * F.col("p")).alias("pp"), F.sum(F.col("t") * F.col("t")).alias("tt"))
    s = F.coalesce(F.col("s"), F.lit(0.0))
    den = F.sqrt((s * s - F.col("pp")) * (s * s - F.col("tt")))
    return sums.select(F.when(den > 0, (F.col("c") * s - F.col("pt")) / den).otherwise(F.lit(0.0)).alias("mcc"))


def overall_from_counts(counts: DataFrame, labels=LABELS, by: tuple[str, ...] = ()) -> DataFrame:
    """One row (per value of ``by``) from (target, status, n): rows, accuracy, MCC and the unweighted mean F1 over ``labels``."""
    c = counts.select(*by, "target", "status", F.col("n").cast("double").alias("n"))
    per_class = (c.select(*by, F.col("target").alias("k"), F.col("n").alias("t"), F.lit(0.0).alias("p"),
                          F.when(F.col("target") == F.col("status"), F.col("n")).otherwise(F.lit(0.0)).alias("ok"))
                 .unionByName(c.select(*by, F.col("status").alias("k"), F.lit(0.0).alias("t"), F.col("n").alias("p"),
                                       F.lit(0.0).alias("ok")))
                 .groupBy(*by, "k").agg(F.sum("t").alias("t"), F.sum("p").alias("p"), F.sum("ok").alias("ok")))
    prec = F.coalesce(F.try_divide(F.col("ok"), F.col("p")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("ok"), F.col("t")), F.lit(0.0))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    in_labels = F.col("k").isin(*labels)
    sums = per_class.groupBy(*by).agg(F.sum("t").alias("s"), F.sum("ok").alias("c"), F.sum(F.col("t") * F.col("p")).alias("pt"),
                         F.sum(F.col("p") * F.col("p")).alias("pp"), F.sum(F.col("t") * F.col("t")).alias("tt"),
                         F.sum(F.when(in_labels, f1).otherwise(F.lit(0.0))).alias("f1_sum"))
    s = F.coalesce(F.col("s"), F.lit(0.0))
    den = F.sqrt((s * s - F.col("pp")) * (s * s - F.col("tt")))
    return sums.select(*by, s.cast("long").alias("rows"),
                       F.coalesce(F.try_divide(F.col("c"), s), F.lit(0.0)).alias("accuracy"),
                       F.when(den > 0, (F.col("c") * s - F.col("pt")) / den).otherwise(F.lit(0.0)).alias("mcc"),
                       (F.coalesce(F.col("f1_sum"), F.lit(0.0)) / F.lit(float(len(labels)))).alias("macro_f1"))


def mcc(df: DataFrame, truth: str = "target", pred: str = "status") -> DataFrame:
    return mcc_from_counts(confusion_counts(df, truth, pred))


def class_metrics(df: DataFrame, truth: str = "target", pred: str = "status", labels=LABELS) -> DataFrame:
    """Precision, recall and F1 per class (0 where a denominator is 0), with support."""
    return class_metrics_from_counts(confusion_counts(df, truth, pred), labels)


def class_metrics_from_counts(counts: DataFrame, labels=LABELS) -> DataFrame:
    """``class_metrics`` from (target, status, n) counts."""
    rows = counts.sparkSession.createDataFrame([(k,) for k in labels], "class string")
    tp = counts.where(F.col("target") == F.col("status")).select(F.col("target").alias("class"), F.col("n").alias("tp"))
    t = counts.groupBy(F.col("target").alias("class")).agg(F.sum("n").alias("support"))
    p = counts.groupBy(F.col("status").alias("class")).agg(F.sum("n").alias("predicted"))
    j = rows.join(tp, "class", "left").join(t, "class", "left").join(p, "class", "left")
    tpc = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    prec = F.coalesce(F.try_divide(tpc, F.col("predicted").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(tpc, F.col("support").cast("double")), F.lit(0.0))
    j = j.select("class", F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
                 prec.alias("precision"), rec.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return j.withColumn("f1", f1)


def standin_status(df: DataFrame) -> DataFrame:
    """A rule-based stand-in prediction: bot when the account is unverified, else troll when
    the comment scored below zero, else normal. Useful for checking the metric jobs."""
    return df.withColumn("status", F.when(~F.col("author_verified"), F.lit("bot"))
                         .when(F.col("score") < 0, F.lit("troll")).otherwise(F.lit("normal")))
