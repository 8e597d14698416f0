"""Boolean flags that arrive spelled in many ways."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Spellings read as true and as false (compared after trimming and lower-casing).
TRUE_SPELLINGS = ("t", "true", "1", "1.0")
FALSE_SPELLINGS = ("f", "false", "0", "0.0")


def _norm(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c.cast("string")))


def decode_flag(c: Column | str) -> Column:
    """Text or boolean to boolean; unknown spellings and null are false. Idempotent."""
    return F.coalesce(_norm(c).isin(*TRUE_SPELLINGS), F.lit(False))


def decode_flag_nullable(c: Column | str) -> Column:
    """Text or boolean to boolean, keeping null (and unknown spellings) as null."""
    n = _norm(c)
    return F.when(n.isin(*TRUE_SPELLINGS), F.lit(True)).when(n.isin(*FALSE_SPELLINGS), F.lit(False))


def encode_flag(c: Column | str, style: str = "text") -> Column:
    """Boolean to ``true``/``false`` text or to 1.0/0.0; null counts as false."""
    b = F.coalesce(decode_flag(c), F.lit(False))
    if style == "text":
        return F.when(b, F.lit("true")).otherwise(F.lit("false"))
    return b.cast("double")
