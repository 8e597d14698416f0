"""Influence of commenters: how much attention they draw from others who draw attention themselves.

Every answer is a link from its author to the author it answers. An author passes influence on to those they
answer, in proportion to the number of answers; ``1 - PASSED_ON`` of all influence is dealt evenly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from threadlens.operators.authors import named_authors
from threadlens.session import checkpoint_dir

PASSED_ON = 0.85
TOLERANCE = 1e-4


def answer_links(comments: DataFrame) -> DataFrame:
    """``author``, ``answered`` and the number of ``answers`` between them, for answers to other named authors."""
    named = named_authors(comments.select("post_id", "comment_id", "parent_id", "author"))
    parents = named.select("post_id", F.col("comment_id").alias("parent_id"), F.col("author").alias("answered"))
    links = named.drop("comment_id").join(parents, ["post_id", "parent_id"]).where("author <> answered")
    return links.groupBy("author", "answered").agg(F.count(F.lit(1)).alias("answers"))


def _mixture(products: np.ndarray) -> np.ndarray:
    """Weights that add up to 1 and make the weighted sum of some vectors shortest, from the vectors' ``products``."""
    lengths = np.sqrt(np.diag(products))
    if not lengths.all():
        return (lengths == 0) / np.count_nonzero(lengths == 0)
    values, vectors = np.linalg.eigh(products / np.outer(lengths, lengths))
    weights = vectors / np.maximum(values, 1e-13 * values.max()) @ (vectors.T @ (1 / lengths)) / lengths
    return weights / weights.sum()


def influence(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``author``, ``answers_received`` and ``influence`` of everyone in ``links`` (``author``, ``answered``, ``answers``).

    The influence of those who answer nobody is dealt evenly, like the share that nobody passes on. Both only
    scale the result, so it is found without them: everyone starts with 1, what arrives is passed on again and
    summed, and the sums are divided by their total. The sum after each round lacks what the next rounds bring, so the
    sums of all rounds are mixed in such a way that these rests cancel out: that takes far fewer rounds than waiting for
    them to fade. It ends when no author's rest is above ``tolerance``; then no sum is off by more than that share of it.
    """
    checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    sent = links.groupBy("author").agg(F.sum("answers").alias("sent"))
    shares = links.join(sent, "author").select(
        "author", "answered", (F.lit(PASSED_ON) * F.col("answers") / F.col("sent")).alias("share")).checkpoint()
    received = links.groupBy(F.col("answered").alias("author")).agg(F.sum("answers").alias("answers_received"))
    state = received.join(sent.select("author"), "author", "full").select(
        "author", F.coalesce("answers_received", F.lit(0)).alias("answers_received"),
        F.array(F.lit(1.0)).alias("arrived")).checkpoint()  # in each round, the first one being the start
    authors, weights, products, arrived = state.count(), np.ones(1), np.zeros((0, 0)), F.col("arrived")
    while authors:
        passed = shares.join(state.select("author", F.element_at("arrived", -1).alias("last")).where("last > 0"), "author").groupBy(
            F.col("answered").alias("author")).agg(F.sum(F.col("share") * F.col("last")).alias("_new"))
        state = state.join(passed, "author", "left").select(
            "author", "answers_received", F.concat("arrived", F.array(F.coalesce("_new", F.lit(0.0)))).alias("arrived")).checkpoint()
        rounds = len(products) + 1
        products = np.pad(products, (0, 1))
        products[-1] = products[:, -1] = state.agg(*[F.sum(arrived[k] * arrived[rounds]) for k in range(1, rounds + 1)]).first()
        weights = _mixture(products)
        if weights @ products @ weights > authors * tolerance ** 2:
            continue  # the rests are too large on average
        rest = sum(F.lit(float(w)) * arrived[k] for k, w in enumerate(weights, 1))
        if state.agg(F.max(F.abs(rest))).first()[0] <= tolerance:
            break
    # What arrived in a round is part of the sums of that round and all later ones.
    total = sum(F.lit(float(w)) * arrived[k] for k, w in enumerate(np.cumsum(weights[::-1])[::-1]))
    sums = state.select("author", "answers_received", total.alias("total"))
    everything = sums.agg(F.sum("total")).first()[0]
    return sums.select("author", "answers_received", (F.col("total") / F.lit(everything)).alias("influence"))
