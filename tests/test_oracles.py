"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.oracle import reference_rows
from tests.registry import job
from toxlens.plans.sql import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    got = job(name)(spark, sf001).collect()
    want = reference_rows(sf001, name)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", [n for n in NAMES if n != "toxic_detection_metrics"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = job(name)(spark, odd).collect()
    want = reference_rows(odd, name)
    assert_same_rows(got, want)
