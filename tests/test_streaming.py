import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from feverline.plans import sql
from feverline.sources.catalog import Catalog
from feverline.sources.parquet import MissingInputError, read_table
from feverline.streaming import notifications, weather
from feverline.streaming.arrivals import FileStreamSource
from tests.made_up import (
    make_arrow_table,
    parse_iso_date,
    forecast,
    make_df,
    municipality,
    make_notification,
    collect_sorted_rows,
    write_file,
)
from tests.sql_check import assert_same_table, run_sql

# Name of the SQL statement for the expected final table -> (stream function, source table).
STREAMS = {
    "stream_ingest_notifications": (notifications.append_monitored, "notifications"),
    "stream_weekly_counts": (notifications.maintain_weekly_counts, "notifications"),
    "stream_late_notifications": (notifications.maintain_lateness, "notifications"),
    "stream_municipality_kpis": (
        notifications.maintain_headline_figures,
        "notifications",
    ),
    "stream_forecast_breaches": (notifications.maintain_breaches, "notifications"),
    "stream_weather_responses": (weather.maintain_daily_weather, "weather_responses"),
    "stream_weekly_weather": (weather.maintain_weekly_weather, "weather_daily"),
}


@pytest.fixture
def register(spark):
    return make_df(
        spark,
        "municipalities",
        [municipality("100001", "north"), municipality("200001", "south")],
    )


def delete_last_commits(target_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in target_dir.glob("_checkpoints/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def write_stream_input(folder: Path, *rows: dict) -> FileStreamSource:
    write_file(
        folder / f"{len(list(folder.glob('*')))}.parquet",
        make_arrow_table("notifications", list(rows)),
    )
    return FileStreamSource(str(folder))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_unaffected_by_batching_order_and_restart(
    spark, awkward_data, tmp_path, name
):
    (run_stream, source_name), catalog = STREAMS[name], Catalog(spark, awkward_data)
    landing_dir = tmp_path / "landing"
    target_dir = tmp_path / "target"
    extra_args = (
        (catalog.filed_forecasts(), 2024)
        if run_stream is notifications.maintain_breaches
        else ()
    )
    source_table = pq.read_table(catalog.path(source_name))
    first_indices, second_indices, third_indices = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 3
    )

    write_file(landing_dir / "a.parquet", source_table.take(first_indices))
    run_stream(
        FileStreamSource(str(landing_dir)),
        catalog.municipalities(),
        str(target_dir),
        *extra_args,
    )
    delete_last_commits(target_dir)
    write_file(landing_dir / "b.parquet", source_table.take(second_indices))
    write_file(landing_dir / "c.parquet", source_table.take(third_indices))
    os.utime(landing_dir / "c.parquet", (1e9, 1e9))
    (landing_dir / "d.txt").write_text("not a table")
    result_df = run_stream(
        FileStreamSource(str(landing_dir), files_per_batch=1),
        catalog.municipalities(),
        str(target_dir),
        *extra_args,
    )

    expected = run_sql(awkward_data, sql.load_statement(name))
    assert_same_table(result_df.select(*expected.column_names), expected)
    if run_stream is notifications.maintain_lateness:
        assert spark.read.parquet(str(target_dir / "late_cases")).count() == sum(
            expected["late_cases"].to_pylist()
        )
    if run_stream is weather.maintain_daily_weather:
        assert_same_table(
            read_table(spark, str(target_dir / "daily_weather")).select(
                *expected.column_names
            ),
            expected,
        )
        rejected_df = spark.read.parquet(str(target_dir / "rejected_responses"))
        assert collect_sorted_rows(
            rejected_df.dropna(subset="reason"), "response_id"
        ) == [(5,), (6,), (7,), (8,), (9,)]


def test_alert_is_upserted_once_count_exceeds_forecast(spark, register, tmp_path):
    forecasts_df = make_df(
        spark, "filed_forecasts", forecast("north", "v2", "2024-01-07", [1.0])
    )
    alert_snapshots = []
    for _ in range(3):
        source = write_stream_input(
            tmp_path / "landing", make_notification("100001", "2024-01-03", 2024)
        )
        alerts_df = notifications.maintain_breaches(
            source, register, str(tmp_path / "target"), forecasts_df, 2024
        )
        alert_snapshots.append(collect_sorted_rows(alerts_df, "cases", "excess"))
    assert alert_snapshots == [[], [(2, 1.0)], [(3, 2.0)]]


def test_late_record_updates_peak_week_and_publishes_only_affected_municipality(
    spark, register, tmp_path
):
    landing_dir = tmp_path / "landing"
    target_dir = tmp_path / "target"
    source = write_stream_input(
        landing_dir,
        make_notification("100001", "2023-03-01"),
        make_notification("200001", "2023-03-01"),
    )
    notifications.maintain_headline_figures(source, register, str(target_dir))
    source = write_stream_input(landing_dir, make_notification("100001", "2023-02-08"))
    assert (
        notifications.maintain_headline_figures(
            source, register, str(target_dir)
        ).count()
        == 2
    )
    changes_df = spark.read.parquet(str(target_dir / "figures/_last_changes/rows"))
    assert collect_sorted_rows(
        changes_df, "municipality", "mean_cases", "peak_week"
    ) == [("100001", 0.5, parse_iso_date("2023-02-12"))]


def test_single_municipality_batch_prunes_unaffected_partitions(
    spark, register, tmp_path
):
    landing_dir = tmp_path / "landing"
    target_dir = tmp_path / "target"
    notifications.maintain_headline_figures(
        write_stream_input(landing_dir, make_notification("200001", "2023-03-01")),
        register,
        str(target_dir),
    )
    [partition_file] = target_dir.glob("figure_weeks/section=*/*.parquet")
    # Deliberately corrupt the file so that any attempt to read it fails.
    partition_file.write_text("unreadable")
    source = write_stream_input(landing_dir, make_notification("100001", "2023-03-01"))
    assert (
        notifications.maintain_headline_figures(
            source, register, str(target_dir)
        ).count()
        == 2
    )


def test_polling_stream_ingests_files_added_while_running(spark, register, tmp_path):
    landing_dir = tmp_path / "landing"
    target_dir = tmp_path / "target"

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 60
        while not (
            target_dir / f"_checkpoints/weekly_counts/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    write_stream_input(landing_dir, make_notification("100001", "2023-03-01"))
    with ThreadPoolExecutor(1) as pool:
        polling_source = FileStreamSource(str(landing_dir), poll_seconds=1)
        stream_future = pool.submit(
            notifications.maintain_weekly_counts,
            polling_source,
            register,
            str(target_dir),
        )
        try:
            wait_for_batch(0)
            (landing_dir / "again.parquet").hardlink_to(landing_dir / "0.parquet")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(stream_future.result()) == [
        ("100001", parse_iso_date("2023-03-05"), 2)
    ]


def test_missing_landing_directory_error_includes_path(register, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        notifications.append_monitored(
            FileStreamSource(str(tmp_path / "nowhere")),
            register,
            str(tmp_path / "target"),
        )
