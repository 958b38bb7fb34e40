"""Every deterministic job against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from panelspark.plans import registry
from tests.compare import assert_same_rows

CASES = sorted(registry.reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck_factory, name, sql):
    job = registry.jobs()[name]
    expected = duck_factory(sf001).sql(sql).df()
    assert_same_rows(job(spark, sf001), expected)
