"""Lexicon sentiment polarity in [-1, 1], computed per row without a shuffle.

Rules, over the lower-cased body split on Unicode white space:

* A token is a *hit* when it equals a plain lexicon word, or does so after some of its trailing
  ``. , ! ? )`` and ``'s`` are removed, one at a time. Its value is the word's polarity.
* An intensifier directly before the hit multiplies the value by its intensity.
* A negation directly before the hit, or before its intensifier, multiplies the value by -0.5, and
  then the intensity divides instead of multiplying. Modifiers keep their punctuation: ``very,`` is none.
* A hit token ending in ``!`` is multiplied by 1.25. Each value is clipped to [-1, 1].
* Polarity is the mean of the hit values; 0 without hits or for null or empty text.

Each Arrow batch of texts is scored with dictionary lookups. A token costs the same whatever the size of
the lexicon, and far less than in a fold over the token array, which Spark interprets.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25
# Unicode white space (the White_Space property).
_WHITESPACE = re.compile("[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class Lexicon:
    """Lower-cased lexicon split by kind: plain polarity, intensifier intensity, negations."""

    def __init__(self, polarity: dict, intensity: dict, negations: set):
        self.polarity = polarity
        self.intensity = intensity
        self.negations = negations

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        """Read the word list whole: it grows with a language's vocabulary, never with the comments."""
        polarity, intensity, negations = {}, {}, set()
        for row in lexicon.select(F.lower("word").alias("w"), "polarity", "intensity", "kind").collect():
            if row.w is None:
                continue
            if row.kind == "plain" and row.polarity is not None:
                polarity[row.w] = float(row.polarity)
            elif row.kind == "intensifier" and row.intensity is not None:
                intensity[row.w] = float(row.intensity)
            elif row.kind == "negation":
                negations.add(row.w)
        return cls(polarity, intensity, negations)

    def word_polarity(self, token: str) -> float | None:
        """Polarity of a token, looked up again after each trailing mark that is removed."""
        while token:
            found = self.polarity.get(token)
            if found is not None:
                return found
            if token[-1] in ".,!?)":
                token = token[:-1]
            elif token.endswith("'s"):
                token = token[:-2]
            else:
                return None
        return None

    def text_polarity(self, text: str | None) -> float:
        if not text:
            return 0.0
        total, hits = 0.0, 0
        before, last = "", ""
        for token in _WHITESPACE.split(text.lower()):
            if not token:
                continue
            value = self.word_polarity(token)
            if value is not None:
                boost = self.intensity.get(last)
                if boost is not None:
                    value = value * NEGATION_FACTOR / boost if before in self.negations else value * boost
                elif last in self.negations:
                    value *= NEGATION_FACTOR
                if token[-1] == "!":
                    value *= EXCLAMATION_FACTOR
                total += max(-1.0, min(1.0, value))
                hits += 1
            before, last = last, token
        return total / hits if hits else 0.0


def polarity(text: Column | str, lexicon: Lexicon) -> Column:
    """Sentiment polarity of a text column in [-1, 1]."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.text_polarity(t) for t in texts], dtype="float64")
    return F.pandas_udf(score, "double")(text)


def polarities(texts: Column | str, lexicon: Lexicon) -> Column:
    """Sentiment polarity of each text of an array column; a null array stays null."""
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else [lexicon.text_polarity(t) for t in r] for r in rows], dtype="object")
    return F.pandas_udf(score, "array<double>")(texts)
