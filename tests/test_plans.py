"""Test scan counts, column pruning and predicate pushdown for expensive queries when no table can be broadcast."""

from collections import Counter

import pytest

from dealhouse.loading.states import PendingLoad
from dealhouse.models.queries import model_preview
from dealhouse.quality.queries import run_quality_checks
from dealhouse.sources.objects import RAW_TABLES, TASKS
from tests.support import sample_data_dir, get_parquet_scans

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_quality_checks_scan_each_table_once_plus_once_per_dependent_model(spark):
    scans = get_parquet_scans(run_quality_checks(spark, sample_data_dir("sf0.001")))
    scan_counts = Counter(
        name
        for scan in scans
        for name in RAW_TABLES
        if f"/{name}.parquet" in scan.location
    )
    assert scan_counts.pop("raw_accounts") <= 4
    assert (
        scan_counts.pop("raw_opportunities") <= 3
        and scan_counts.pop("raw_campaign_members") <= 3
    )
    assert max(scan_counts.values()) <= 2
    assert max(len(scan.columns) for scan in scans) <= 5


def test_preview_pushes_id_filters_down_to_dimension_scans(spark):
    scans = get_parquet_scans(model_preview(spark, sample_data_dir("sf0.01"), limit=5))
    assert scans and all("In(id, " in scan.pushed_filters for scan in scans)


def test_filter_on_load_result_is_pushed_down_to_raw_scan(spark):
    tasks_df = PendingLoad.of(
        spark, sample_data_dir("sf0.001"), TASKS, "activity_date"
    ).outcome()
    (scan,) = (
        scan
        for scan in get_parquet_scans(tasks_df.filter("activity_date >= '2024-12-01'"))
        if "raw_tasks" in scan.location
    )
    assert "GreaterThanOrEqual(activity_date,2024-12-01)" in scan.pushed_filters
