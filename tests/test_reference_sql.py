"""Every job with reference SQL returns the same rows as the SQL run on DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import duck, same_rows
from tests.conftest import data_dir
from tidewatch.plans.catalog import job
from tidewatch.plans.reference_sql import reference_sql

ORDERED = {"class_distribution", "host_threat_summary", "tier2_catch_by_type", "threat_class_counts"}
NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    where = data_dir(folder)
    result = job(name)(spark, where)
    expected = duck(where).sql(reference_sql()[name])
    assert result.columns == expected.columns, (result.columns, expected.columns)
    ok, why = same_rows(result.collect(), expected.fetchall(), ordered=name in ORDERED)
    assert ok, why
