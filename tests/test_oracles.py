"""Each deterministic job against DuckDB SQL over the same Parquet tables."""

import pytest

from curata.plans import browse, engagements, metrics, recommendation
from tests.conftest import data_dir
from tests.helpers import assert_same


@pytest.mark.parametrize("job,sql", [
    (metrics.pac_per_impression_job, metrics.PAC_PER_IMPRESSION_SQL),
    (metrics.pac_report_job, metrics.PAC_REPORT_SQL),
    (engagements.admit_engagements_job, engagements.ADMIT_ENGAGEMENTS_SQL),
    (recommendation.recommend_baseline_job, recommendation.RECOMMEND_BASELINE_SQL),
    (browse.check_integrity_job, browse.CHECK_INTEGRITY_SQL),
    (metrics.catalog_coverage_job, metrics.CATALOG_COVERAGE_SQL),
    (metrics.pac_by_history_job, metrics.PAC_BY_HISTORY_SQL),
    (metrics.pac_by_action_job, metrics.PAC_BY_ACTION_SQL),
])
def test_odd_rows_match_duckdb(spark, job, sql):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    assert_same(job(spark, folder), folder, sql)
