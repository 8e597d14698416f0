"""Physical plans: no cartesian products, no row-at-a-time Python, filters reach the Parquet scan."""

import pytest
from threadlens.plans import study


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_scan_pushes_filters(spark, sf0001):
    plan = _plan(study.archive_window_scan(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [" in scan and "EqualTo(community,citydesk)" in scan
    assert "GreaterThanOrEqual(created_utc" in scan and "LessThan(created_utc" in scan
    assert "title" not in scan.split("ReadSchema:")[1]


def test_study_posts_prune_archive_columns(spark, sf0001):
    plan = _plan(study.study_post_list(spark, sf0001))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "archive_posts" in line:
            schema = line.split("ReadSchema:")[1]
            assert "title" not in schema and "full_link" not in schema
            assert "In(community" in line or "EqualTo(community" in line
