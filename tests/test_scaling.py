"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feverline.operators import lookup
from feverline.plans import (
    comparisons,
    delays,
    ingest,
    quality,
    sql,
    surveillance,
    weather,
)
from feverline.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tests.made_up import make_df, municipality
from tests.sql_check import assert_same_table, run_sql

CASE_QUERIES = [
    surveillance.surveillance_summary,
    surveillance.municipality_weekly_counts,
    surveillance.earliest_cases,
    surveillance.peak_week_hotspots,
    surveillance.outbreak_episodes,
    surveillance.yearly_season_summary,
    surveillance.approx_weekly_spread,
    delays.nowcast_recent_weeks,
    delays.approx_delay_quantiles,
    weather.weather_case_weeks,
    comparisons.forecast_errors,
]


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.splitlines()

    return explain


def get_scan_ancestors(plan_lines, scan_index):
    """Return the plan operators from a scan's parent up to the root, nearest first."""
    depths = [len(line) - len(line.lstrip(" :+-")) for line in plan_lines]
    path_indices = [scan_index]
    for index in reversed(range(scan_index)):
        if depths[index] < depths[path_indices[-1]]:
            path_indices.append(index)
    return [plan_lines[index] for index in path_indices[1:]]


@pytest.mark.parametrize("query", [*CASE_QUERIES, quality.ingest_reconciliation])
def test_notifications_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, small_data, plan, query
):
    plan_lines = plan(query(spark, small_data))
    (scan_index,) = [
        index
        for index, line in enumerate(plan_lines)
        if re.search(r"FileScan parquet \[.*dt_notific#", line)
    ]
    assert (
        query is quality.ingest_reconciliation or "ds_obs" not in plan_lines[scan_index]
    )
    first_wide_node = next(
        node
        for node in get_scan_ancestors(plan_lines, scan_index)
        if re.search("Exchange|Aggregate|Sort", node)
    )
    assert "partial_" in first_wide_node
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition", "\n".join(plan_lines)
    )


def test_year_and_period_filters_are_pushed_down(spark, small_data, plan):
    assert "PushedFilters: [In(source_year" in "".join(
        plan(surveillance.monthly_seasonality(spark, small_data))
    )
    assert "GreaterThanOrEqual(obs_date,2018-12-26)" in "".join(
        plan(weather.weather_anomalies(spark, small_data))
    )


@pytest.mark.parametrize(
    "query",
    [surveillance.municipality_weekly_counts, surveillance.surveillance_summary],
)
def test_municipality_filter_is_pushed_down_to_extract_scan(
    spark, small_data, capsys, query
):
    query(spark, small_data, "100001").explain("formatted")
    assert re.search(
        r"PushedFilters: .*StringContains\(id_mn_resi,100001\)", capsys.readouterr().out
    )


def test_municipality_filter_is_pushed_down_to_regional_table_scan(
    spark, awkward_data, plan, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        surveillance, "stage", lambda df, name: staged_dfs.append(df) or df
    )
    surveillance.publish_dashboard_tables(spark, awkward_data, "100001")
    assert (
        "PushedFilters: [IsNotNull(id_mn_resi), EqualTo(id_mn_resi,100001)]"
        in "".join(plan(*staged_dfs))
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query", [surveillance.surveillance_summary, quality.ingest_reconciliation]
)
def test_result_is_unchanged_when_lookup_is_too_large_to_broadcast(
    spark, awkward_data, plan, query
):
    result_df = query(spark, awkward_data)
    assert "Broadcast" not in "".join(plan(result_df))
    assert_same_table(
        result_df, run_sql(awkward_data, sql.load_statement(query.__name__))
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_revisions_are_not_hash_partitioned_by_year_alone(spark, small_data, plan):
    plan_lines = plan(ingest.weekly_count_revisions(spark, small_data))
    assert not re.search(
        r"hashpartitioning\(source_year#\d+, \d+\)", "".join(plan_lines)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_shuffle_lookup_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(64_000, numPartitions=32).select(
        F.format_string("%06d", F.col("id") * 0).alias("municipality")
    )
    joined_df = lookup.join_lookup(
        skewed_df,
        make_df(spark, "municipalities", [municipality("000000", "a")]),
        "municipality",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 64_000 / 3


@pytest.mark.usefixtures("without_broadcasts")
def test_merge_spreads_skewed_stored_key_across_partitions(spark, tmp_path):
    row_id = F.col("id")
    skewed_df = spark.range(300_000, numPartitions=1).select(
        F.when(row_id % 3 == 0, 0).otherwise(row_id).alias("key")
    )
    skewed_df = skewed_df.withColumn("value", F.lit("the same"))
    table = KeyedTable.like(skewed_df, str(tmp_path), ["key"], F.lit(0))
    table.replace(skewed_df)
    merged_df = table._merge(
        table.read(),
        skewed_df.filter("key = 1").withColumn(DELETED_COLUMN, F.lit(False)),
    )
    partition_sizes = Counter(
        merged_df.select(F.spark_partition_id()).toArrow().column(0).to_pylist()
    )
    assert partition_sizes.total() == 300_000 and max(partition_sizes.values()) < 50_000
