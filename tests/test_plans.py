"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from countyweave.jobs import analysis, audits, health, homelessness, housing, reports
from countyweave.operators import ordering
from countyweave.plans import panel
from countyweave.plans.health import get_latest_releases, filter_newer_releases
from countyweave.sources import raw
from countyweave.storage.scratch import materialize
from tests.support import get_physical_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.fixture(autouse=True)
def whole_scan_lines(conf):
    conf({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    "job",
    [
        reports.state_summary,
        reports.state_summary_requests,
        reports.county_detail,
        audits.audit_load_counts,
        audits.audit_join_sample,
        audits.health_outliers,
        audits.suggest_county_codes,
        housing.housing_context_fallback,
        homelessness.coc_year_profile,
        homelessness.state_homelessness_history,
        analysis.weighted_summary,
        analysis.worsening_counties,
    ],
)
@pytest.mark.usefixtures("like_a_cluster")
def test_jobs_use_equi_joins_and_force_broadcast_only_on_year_key(
    spark, example_dir, job
):
    plan = get_physical_plan(job(spark, example_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|MapInArrow", plan)
    assert all(
        key.startswith("year#")
        for key in re.findall(r"BroadcastHashJoin \[([^]]*)]", plan)
    )


def test_state_summary_scans_health_measures_once_with_pushdown_and_column_pruning(
    spark, example_dir
):
    (scan,) = find_file_scans(
        get_physical_plan(reports.state_summary(spark, example_dir)), "health_measures"
    )
    assert "EqualTo(data_value_type,Crude prevalence)" in scan
    assert not re.search("total_population|landed_at", scan)


def test_series_year_and_sheet_filters_are_pushed_down(spark, example_dir):
    plan = get_physical_plan(reports.state_summary(spark, example_dir))
    (series_scan,) = find_file_scans(plan, "series_observations")
    assert "In(series_id, [CUSR0000SEHA,MORTGAGE30US])" in series_scan
    assert "GreaterThanOrEqual(obs_date,2015-01-01)" in series_scan
    (hpi_scan,) = find_file_scans(plan, "county_hpi")
    assert "In(hpi_year, [2022,2023])" in hpi_scan
    assert {
        "EqualTo(sheet_year,2023)" in scan
        for scan in find_file_scans(plan, "pit_counts")
    } == {True}


@pytest.mark.usefixtures("like_a_cluster")
def test_single_year_summary_pushes_down_year_filter_and_limits_shuffles(
    spark, data_root
):
    plan = get_physical_plan(
        reports.state_summary(spark, str(data_root / "sf0.1"), year=2023)
    )
    assert "EqualTo(hpi_year,2023)" in find_file_scans(plan, "county_hpi")[0]
    assert (
        "GreaterThanOrEqual(obs_date,2023-01-01)"
        in find_file_scans(plan, "series_observations")[0]
    )
    assert len(re.findall(r"\bExchange ", plan)) <= 17


def test_county_detail_first_avoids_global_sort(spark, example_dir):
    plan = get_physical_plan(reports.county_detail_first(spark, example_dir))
    assert "TakeOrderedAndProject(limit=15" in plan and "rangepartitioning" not in plan


def test_small_correction_batch_is_broadcast_to_avoid_shuffling_stored_table(
    spark, conf, data_root
):
    conf({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    raw_df = raw.read_table(spark, str(data_root / "sf0.01"), raw.HEALTH_MEASURES)
    batch_df, stored_df = (
        materialize(get_latest_releases(df), "releases")
        for df in (raw_df.where("row_id < 9"), raw_df)
    )
    assert re.search(
        "BroadcastHashJoin .* LeftSemi",
        get_physical_plan(filter_newer_releases(batch_df, stored_df)),
    )


def test_correlation_pairs_are_shuffled_only_for_sorting(
    spark, conf, data_root, monkeypatch
):
    conf({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    for module in (panel, ordering):
        monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
    plans.append(
        get_physical_plan(
            analysis.outcome_correlations(spark, str(data_root / "sf0.01"))
        )
    )
    pairs_plan = plans[0]
    assert "Exchange" not in pairs_plan[: pairs_plan.index("Expand")]
    assert "".join(plans).count("Exchange rangepartitioning") == 2
    assert not re.search("SortMergeJoin.*(growth_pct|settled|_slice)#", "".join(plans))


def test_sampling_filters_by_hash_threshold_before_shuffling_full_rows(
    spark, example_dir
):
    plan = get_physical_plan(health.sample_staged_health(spark, example_dir))
    pre_shuffle_plan = plan[plan.rindex("Exchange hashpartitioning") :]
    assert re.search(r"BroadcastHashJoin .*xxhash64\(.* <= ", pre_shuffle_plan)
