"""Each job against the same question answered by SQL in DuckDB, on clean and on dirty tables."""

import os

import pytest

from tests import oracle
from tests.conftest import data_root
from threadlens.plans import  study, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audience_overlap_matches_sql(spark, scale):
    # All pairs of communities are due, so this job has no equality join for the plan checks to find.
    base = os.path.join(data_root(), scale)
    oracle.assert_same(study.community_audience_overlap(spark, base), base, study.COMMUNITY_AUDIENCE_OVERLAP_SQL)
