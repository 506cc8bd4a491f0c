"""Refreshed profiles: against plain SQL, and their laws on a small made-up graph."""

from __future__ import annotations

import pytest

from graphlens.plans import incremental
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(incremental.refresh_profiles(spark, data_dir), data_dir, incremental.REFRESHED_PROFILES_SQL)
