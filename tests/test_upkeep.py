"""Removing repeated interactions, and lists for new viewers."""

import pytest

from curata.plans import upkeep
from curata.sources.store import Store
from tests.conftest import data_dir
from tests.helpers import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upkeep_equals_sql(spark, scratch, scale):
    folder = data_dir(scale)
    kept = assert_same(upkeep.dedupe_interactions_job(spark, folder, scratch), folder, upkeep.DEDUPE_INTERACTIONS_SQL)
    removed = spark.read.parquet(f"{scratch}/parts/removed_interactions-*")
    assert removed.count() == Store.at(spark, folder).table("interactions").count() - kept > 0
    assert upkeep.dedupe_interactions_job(spark, folder, scratch).count() == kept
    assert assert_same(upkeep.cold_start_coverage_job(spark, folder), folder, upkeep.COLD_START_COVERAGE_SQL) > 0
