import pytest

from feverline import cli
from feverline.reporting import log
from tests.made_up import collect_sorted_rows


@pytest.fixture(autouse=True)
def restore_log_level():
    level = log.level
    yield
    log.setLevel(level)


def test_query_prints_rows_and_logs_findings(spark, awkward_data, capsys, caplog):
    assert (
        cli.main(["regional_actuals", "--data-dir", awkward_data, "--year", "2022"])
        == 0
    )
    assert "|health_region|" in capsys.readouterr().out
    assert (
        "regions without cases:" in caplog.text
        and "health_region=disjoint" in caplog.text
    )


def test_jobs_chain_through_output_tables(spark, awkward_data, tmp_path):
    for command in (
        f"ingest_extracts --source {awkward_data}/notifications.parquet --years 2021 2022"
        f" --municipalities {awkward_data}/municipalities.parquet --target {tmp_path}/regional",
        f"build_history_features --regional {tmp_path}/regional --target {tmp_path}/features --keys",
        f"forecast_from_history --features {tmp_path}/features --target {tmp_path}/forecast --keys"
        f" --year 2023 --trees 5 --horizon 2 --save {tmp_path}/copy --save-findings {tmp_path}/findings",
    ):
        assert cli.main([*command.split(), "--quiet"]) == 0
    weeks = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/copy"), "week_end")
    assert [str(week) for (week,) in weeks] == ["2023-01-01", "2023-01-08"]
    assert spark.read.parquet(f"{tmp_path}/findings/peaks").count() == 1


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert cli.main(["surveillance_summary", "--data-dir", str(tmp_path)]) == 1
    assert "notifications.parquet" in caplog.text
