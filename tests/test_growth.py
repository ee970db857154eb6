"""Test task sizes and shuffles as tables grow. All data is synthetic, and split sizes are scaled down to match."""

import random
from collections import Counter
from datetime import timedelta
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feverline.plans import ingest, quality, sql, surveillance, weather
from feverline.sources import keyed_table, task_size
from feverline.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tests import made_up
from tests.sql_check import assert_same_table, run_sql

ROWS = 16_000


@pytest.fixture(autouse=True)
def small_splits(monkeypatch):
    monkeypatch.setattr(task_size, "SPLIT_BYTES", 1 << 14)


@pytest.fixture
def merged_rows(monkeypatch):
    """Record how many existing rows each upsert passes to its join."""
    row_counts, original_merge = [], KeyedTable._merge

    def merge_spy(table, existing_df, changes_df):
        row_counts.append(existing_df.count())
        return original_merge(table, existing_df, changes_df)

    monkeypatch.setattr(KeyedTable, "_merge", merge_spy)
    return row_counts


def test_upsert_into_large_partitions_joins_only_rows_with_matching_keys(
    spark, tmp_path, merged_rows
):
    existing_rows = [(key, 5) for key in [*range(ROWS), 1, 4, None]]
    existing_df = spark.createDataFrame(existing_rows, "key long, value long")
    table = KeyedTable(
        spark, str(tmp_path), existing_df.schema, ["key"], F.lit(0), ["value"]
    )
    table.replace(existing_df)
    original_conf = spark.conf.getAll
    changes = [(1, 6, False), (2, 4, False), (3, 6, True), (-1, 1, False)]
    table.upsert(
        spark.createDataFrame(
            changes, f"key long, value long, {DELETED_COLUMN} boolean"
        )
    )
    assert merged_rows == [4] and spark.conf.getAll == original_conf
    assert made_up.collect_sorted_rows(table.read()) == [
        (None, 5),
        (-1, 1),
        (0, 5),
        (1, 6),
        (2, 5),
        (4, 5),
        *existing_rows[4:ROWS],
    ]


def test_weather_upsert_joins_only_affected_municipalities_and_years(
    spark, tmp_path, merged_rows
):
    codes = [str(100_000 + n) for n in range(40)]
    start_date = made_up.parse_iso_date("2023-12-01")
    rng = random.Random(0)
    days = [start_date + timedelta(days=n) for n in range(131)]
    folder = made_up.write_data_dir(
        tmp_path,
        municipalities=[made_up.municipality(code, "north") for code in codes],
        weather_daily=[
            made_up.make_reading(code, day, rng.random())
            for code in codes
            for day in days
        ],
        weather_responses=[
            made_up.make_response(1, codes[0], "2024-02-01", [21.0, 22.0])
        ],
    )
    merged_df = weather.upsert_daily_weather(spark, folder)
    assert merged_rows == [100]
    assert_same_table(
        merged_df, run_sql(folder, sql.load_statement("upsert_daily_weather"))
    )


@pytest.fixture(scope="module")
def long_extract(tmp_path_factory):
    """Create a data directory where each notifications table is a single file spanning many input splits."""
    folder = tmp_path_factory.mktemp("long")
    rng = random.Random(0)
    made_up.write_data_dir(
        folder, municipalities=[made_up.municipality("100001", "north")]
    )
    rows = [
        made_up.make_notification(
            "100001", "2023-03-01", ds_obs=rng.randbytes(12).hex()
        )
        for _ in range(ROWS)
    ]
    for name in ("notifications", "republished_notifications"):
        pq.write_table(
            made_up.make_arrow_table(name, rows),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def assert_sorts_small_splits(spark, folder, query):
    """Assert that sort tasks stay small. Each task writes one file per year, so file row counts reflect task size."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    pattern = "*/source_year=2023/*.parquet"
    existing_files = set(checkpoint_dir.glob(pattern))
    assert_same_table(
        query(spark, folder), run_sql(folder, sql.load_statement(query.__name__))
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in set(checkpoint_dir.glob(pattern)) - existing_files
    ]
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 8


def test_reconciliation_counts_duplicates_in_small_splits(spark, long_extract):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "reconciliation")
    try:
        reconciliation_df = quality.ingest_reconciliation(spark, long_extract)
        assert_same_table(
            reconciliation_df,
            run_sql(long_extract, sql.load_statement("ingest_reconciliation")),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("reconciliation"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) > 8


def test_strict_load_sorts_small_splits(spark, long_extract):
    assert_sorts_small_splits(spark, long_extract, ingest.strict_case_load)


def test_ingest_sorts_small_splits(spark, long_extract):
    assert_sorts_small_splits(spark, long_extract, ingest.ingest_regional_notifications)


def test_dashboard_source_table_is_sorted_in_small_splits(spark, long_extract):
    assert_sorts_small_splits(
        spark, long_extract, surveillance.publish_dashboard_tables
    )


def test_large_initial_upsert_avoids_full_shuffle_of_changes(
    spark, tmp_path, monkeypatch, capsys
):
    source_df = spark.range(ROWS).select(
        F.col("id").alias("key"), F.xxhash64("id").alias("value")
    )
    changes_df = keyed_table.write_table(source_df, str(tmp_path / "changes"))
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        source_df.schema,
        ["key"],
        F.col("key") % 2,
        ["value"],
    )
    table.replace(
        spark.createDataFrame(
            [(-1, None), (0, None), (0, None)], "key long, value long"
        )
    )
    written_dfs = []
    original_write = keyed_table.write_table
    monkeypatch.setattr(
        keyed_table,
        "write_table",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )
    table.upsert(changes_df)
    assert made_up.collect_sorted_rows(table.read()) == [
        (-1, None),
        *made_up.collect_sorted_rows(source_df),
    ]
    staged_df, merged_df = written_dfs
    staged_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    merged_df.explain()
    assert capsys.readouterr().out.count("LeftAnti") == 1


@pytest.fixture
def one_row_group(long_extract, tmp_path, monkeypatch):
    """Rewrite the long extract as a single Parquet row group, which Spark cannot split."""
    monkeypatch.setattr(task_size, "SORTED_ROWS", ROWS // 4)
    folder = made_up.write_data_dir(
        tmp_path, municipalities=[made_up.municipality("100001", "north")]
    )
    for name in ("notifications.parquet", "republished_notifications.parquet"):
        pq.write_table(
            pq.read_table(Path(long_extract, name)),
            tmp_path / name,
            row_group_size=ROWS,
        )
    return folder


def test_strict_load_splits_large_row_group_for_sorting(spark, one_row_group):
    assert_sorts_small_splits(spark, one_row_group, ingest.strict_case_load)


def test_strict_load_splits_row_group_below_shuffle_threshold_for_sorting(
    spark, one_row_group, monkeypatch
):
    monkeypatch.setattr(task_size, "SORTED_ROWS", ROWS)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    pattern = "*/source_year=2023/*.parquet"
    existing_files = set(checkpoint_dir.glob(pattern))
    loaded_df = ingest.strict_case_load(spark, one_row_group)
    assert_same_table(
        loaded_df, run_sql(one_row_group, sql.load_statement("strict_case_load"))
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in set(checkpoint_dir.glob(pattern)) - existing_files
    ]
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 3


@pytest.mark.parametrize("drawn", [False, True])
def test_skewed_input_files_are_shuffled_only_if_plan_is_nondeterministic(
    spark, tmp_path, monkeypatch, capsys, drawn
):
    monkeypatch.setattr(task_size, "SORTED_ROWS", ROWS + 100)
    keys_per_file = [[*range(ROWS), 1, None, None], *([n] for n in range(30))]
    for file_index, keys in enumerate(keys_per_file):
        pq.write_table(pa.table({"key": keys}), tmp_path / f"{file_index}.parquet")
    df = spark.read.parquet(str(tmp_path))
    with task_size.small_tasks(df):
        split_df = task_size.split_for_sorting(
            df.withColumn("draw", F.rand() if drawn else F.lit(0))
        )
        rows = split_df.select("key", F.spark_partition_id().alias("task")).collect()
        split_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == drawn
    assert Counter(row.key for row in rows) == Counter(chain(*keys_per_file))
    assert max(Counter(row.task for row in rows).values()) < ROWS / 3


def test_dashboard_aggregation_task_count_scales_with_table_size(
    spark, long_extract, tmp_path
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    regional_df = ingest.ingest_regional_notifications(spark, long_extract)
    sc.setLocalProperty("spark.jobGroup.id", "dashboard")
    try:
        dashboard_df = surveillance.publish_dashboard(
            spark, regional_df, str(tmp_path)
        ).table
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_table(
        dashboard_df,
        run_sql(long_extract, sql.load_statement("publish_dashboard_tables")),
    )
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("dashboard"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    input_bytes = sum(
        Path(uri.removeprefix("file:")).stat().st_size
        for uri in regional_df.inputFiles()
    )
    assert (
        max(stage.numTasks for stage in stages if stage)
        >= input_bytes / task_size.SPLIT_BYTES
    )
