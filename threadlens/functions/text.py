"""Text cleaning and tokenising expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space (the White_Space property): ASCII controls, NEL and every Z category.
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"
BODY_LIMIT = 200


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_backslashes(c: Column | str) -> Column:
    return F.regexp_replace(_c(c), r"\\", "")


def truncate_body(c: Column | str, n: int = BODY_LIMIT) -> Column:
    """First ``n`` code points; null becomes the empty string."""
    return F.coalesce(F.substring(_c(c), 1, n), F.lit(""))


def typed_body(c: Column | str, n: int = BODY_LIMIT) -> Column:
    """Body as the feature jobs use it: backslashes removed, cut to ``n`` code points, never null."""
    return truncate_body(strip_backslashes(c), n)


def tokenize(c: Column | str) -> Column:
    """Lower-case and split on Unicode white space, dropping empty tokens. Null gives an empty array."""
    parts = F.split(F.lower(_c(c)), WHITESPACE_RUN)
    return F.coalesce(F.filter(parts, lambda t: t != F.lit("")), F.array().cast("array<string>"))
