"""Distinctive terms keep their scores when counts pass 64-bit products."""

import math

import pytest

from threadlens.operators.text import distinctive_terms


def test_counts_in_the_billions(spark):
    day, other = ("a", "2024-01-01", "2024-01-31"), ("b", "2024-01-01", "2024-01-31")  # made-up periods
    rows = [(*day, "x", 4_000_000_000), (*day, "y", 1_000_000_000), (*other, "x", 1_000_000_000), (*other, "y", 8_000_000_000)]
    counts = spark.createDataFrame(rows, "req_name string, start_date string, end_date string, term string, n long")
    found = {(r.req_name, r.term): r.score for r in distinctive_terms(counts).collect()}
    n, m, c, d = 4e9, 1e9, 5e9, 9e9
    e1, e2 = c * (n + m) / (c + d), d * (n + m) / (c + d)
    assert set(found) == {("a", "x"), ("b", "y")}
    assert found["a", "x"] == pytest.approx(2 * (n * math.log(n / e1) + m * math.log(m / e2)))
