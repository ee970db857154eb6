from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feverline.operators.layouts import normalize_extract, union_with_schema
from feverline.plans import comparisons, ingest, quality, surveillance, weather
from feverline.sources import schemas
from feverline.sources.catalog import Catalog
from feverline.sources.parquet import MissingInputError
from tests.made_up import (
    make_arrow_table,
    parse_iso_date,
    forecast,
    make_df,
    municipality,
    make_notification,
    make_response,
    collect_sorted_rows,
    write_file,
)

MUNICIPALITY_CODE = "100001"


@pytest.fixture
def register(spark):
    return make_df(
        spark,
        "municipalities",
        [municipality(MUNICIPALITY_CODE, "north"), municipality("200001", "south")],
    )


def make_extract(year, num_rows=1, code=MUNICIPALITY_CODE):
    return make_arrow_table(
        "notifications", [make_notification(code, f"{year}-03-01", year)] * num_rows
    )


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory with valid, empty and invalid files. The corruption is synthetic."""
    folder = tmp_path / "landing"
    write_file(folder / "good.parquet", make_extract(2019, 3))
    write_file(folder / "no-rows.parquet", make_extract(2019, 0))
    write_file(
        folder / "no-rows-large.parquet",
        make_extract(2019, 0).replace_schema_metadata({"note": "x" * 600_000}),
    )
    write_file(
        folder / "no-code.parquet", make_extract(2020, 5).drop_columns("id_mn_resi")
    )
    valid_bytes = Path(
        write_file(folder / "bad-page.parquet", make_extract(2021, 7))
    ).read_bytes()
    (folder / "bad-page.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:]
    )
    (folder / "cut-short.parquet").write_bytes(valid_bytes[:100])
    (folder / "notes.txt").write_text("not a table")
    return folder


def test_ingest_skips_and_reports_years_with_missing_file_or_code_column(
    spark, register, tmp_path
):
    write_file(
        tmp_path / "DENG2019.parquet", make_extract(2018, 2).drop_columns("source_year")
    )
    write_file(
        tmp_path / "DENG2020.parquet", make_extract(2020).drop_columns("id_mn_resi")
    )
    write_file(tmp_path / "DENG2021.parquet", make_extract(2021, code="999999"))
    write_file(
        tmp_path / "DENG2023.parquet",
        pa.table({"ID_MN_RESI": [f" {MUNICIPALITY_CODE}"], "DT_NOTIFIC": ["20230301"]}),
    )
    source = str(tmp_path / "DENG{year}.parquet")
    target = tmp_path / "regional"
    result = ingest.ingest_extracts(
        spark, source, range(2019, 2024), register, str(target)
    )
    assert (result.report["absent_years"], result.report["years_without_code"]) == (
        [2022],
        [2020],
    )
    assert collect_sorted_rows(result.report["rows_per_year"]) == [
        (2019, 2),
        (2020, 0),
        (2021, 0),
        (2022, 0),
        (2023, 1),
    ]
    assert collect_sorted_rows(result.report["rows_in_total"]) == [(3,)]
    assert sorted(path.name for path in target.glob("source_year=*")) == [
        "source_year=2019",
        "source_year=2023",
    ]


def test_republished_year_overwrites_only_its_partition_even_after_failed_load(
    spark, register, tmp_path
):
    def run_ingest(df):
        return collect_sorted_rows(
            ingest.ingest_extracts(spark, df, None, register, str(tmp_path)).report[
                "rows_per_year"
            ]
        )

    assert run_ingest(
        spark.createDataFrame(
            pa.concat_tables([make_extract(2019, 2), make_extract(2020, 3)])
        )
    ) == [(2019, 2), (2020, 3)]
    all_mtimes = get_file_mtimes(tmp_path)
    mtimes_2019 = get_file_mtimes(tmp_path / "source_year=2019")
    republished_df = spark.createDataFrame(
        pa.concat_tables([make_extract(2020, 1), make_extract(2021, 4)])
    )
    failing_expr = F.when(
        F.col("source_year") == 2021, F.raise_error("stopped")
    ).otherwise("")
    with pytest.raises(Exception, match="stopped"):
        run_ingest(republished_df.repartition(4).withColumn("ds_obs", failing_expr))
    assert all_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert (
        run_ingest(republished_df)
        == run_ingest(republished_df)
        == [(2019, 2), (2020, 1), (2021, 4)]
    )
    assert get_file_mtimes(tmp_path / "source_year=2019") == mtimes_2019


def test_archive_scan_accepts_custom_code_column_names(spark, register, tmp_path):
    write_file(
        tmp_path / "disease=ZIKA/source_year=2016/a.parquet",
        pa.table({"old_code": [MUNICIPALITY_CODE, "1"]}),
    )
    write_file(
        tmp_path / "disease=ZIKA/source_year=2017/a.parquet",
        pa.table({"cs_zona": ["1"]}),
    )
    write_file(
        tmp_path / "disease=DENG/source_year=2018/a.parquet",
        pa.table({"old_code": [MUNICIPALITY_CODE]}),
    )
    result = ingest.select_archived(
        spark, str(tmp_path), register, "ZIKA", [2016, 2017, 2018], ["OLD_CODE"]
    )
    assert collect_sorted_rows(result.table) == [
        (2016, MUNICIPALITY_CODE, "north", None)
    ]
    assert result.report == {"absent_years": [2018], "years_without_code": [2017]}


def test_unreadable_file_fails_scan_unless_skip_unreadable_is_set(
    spark, register, landing, caplog
):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.count_landed(spark, str(landing), register).table.collect()
    result = ingest.count_landed(spark, str(landing), register, skip_unreadable=True)
    assert collect_sorted_rows(result.table) == [(2019, "north", 3)]
    skipped_files = [
        Path(file).name
        for file, _ in collect_sorted_rows(result.report["skipped_files"])
    ]
    assert (
        skipped_files == ["bad-page.parquet", "cut-short.parquet"]
        and "cut-short.parquet" in caplog.text
    )


@pytest.mark.parametrize("name", ["good.parquet", "[gn]o*"])
def test_landing_path_accepts_single_file_or_glob(spark, register, landing, name):
    assert collect_sorted_rows(
        ingest.count_landed(spark, str(landing / name), register).table
    ) == [(2019, "north", 3)]


def test_union_aligns_schemas_by_name_and_returns_empty_df_for_no_inputs(spark):
    legacy_df = spark.createDataFrame(
        [(201701, parse_iso_date("2017-01-02"), 100001)],
        ["SEM_NOT", "DT_NOTIFIC", "MUN_RESID"],
    )
    current_df = spark.createDataFrame(
        [(" 100001", "20190102", "201901")], ["id_mn_resi", "dt_notific", "sem_not"]
    )
    union_df = union_with_schema(
        spark,
        [normalize_extract(legacy_df, "old"), normalize_extract(current_df, "new")],
        schemas.LONG_HISTORY,
    )
    assert collect_sorted_rows(
        union_df, "sem_not", "id_mn_resi", "notified_on", "cs_zona"
    ) == [
        ("201701", MUNICIPALITY_CODE, parse_iso_date("2017-01-02"), None),
        ("201901", MUNICIPALITY_CODE, parse_iso_date("2019-01-02"), None),
    ]
    empty_df = union_with_schema(spark, [], schemas.LONG_HISTORY)
    assert empty_df.dtypes == union_df.dtypes and empty_df.isEmpty()


def test_diagnose_codes_reports_missing_code_column_instead_of_failing(
    spark, register, tmp_path
):
    renamed_extract = make_extract(2023, 4).rename_columns({"id_mn_resi": "residence"})
    result = quality.diagnose_codes(
        spark, write_file(tmp_path / "extract.parquet", renamed_extract), register
    )
    assert collect_sorted_rows(result.table) == [
        (2023, MUNICIPALITY_CODE, 4, 0, 0, 0),
        (2023, "200001", 4, 0, 0, 0),
    ]
    assert (result.report["has_code_column"], result.report["column_count"]) == (
        False,
        11,
    )
    assert result.report["first_columns"] == renamed_extract.column_names[:10]


def test_malformed_dates_are_quarantined_unchanged_and_raise_only_in_strict_mode(
    spark, tmp_path
):
    valid_rows = [
        make_notification(MUNICIPALITY_CODE, date_string)
        for date_string in ("2023-01-05", None, " ")
    ]
    malformed_row = make_notification(
        f" {MUNICIPALITY_CODE}", "05/01/2023", ds_obs="kept as it is"
    )
    quality.validate_dates(
        spark, make_df(spark, "notifications", valid_rows), str(tmp_path), strict=True
    )
    mixed_df = make_df(spark, "notifications", [*valid_rows, malformed_row])
    quality.validate_dates(spark, mixed_df, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(make_df(spark, "notifications", [malformed_row]))
    with pytest.raises(quality.MalformedDateError, match="05/01/2023"):
        quality.validate_dates(spark, mixed_df, str(tmp_path), strict=True)


def test_actuals_match_for_file_and_directory_sources(spark, register, tmp_path):
    single_file = write_file(
        tmp_path / "whole.parquet",
        pa.concat_tables([make_extract(2024, 5), make_extract(2023)]),
    )
    write_file(tmp_path / "parts/a.parquet", make_extract(2024, 2))
    write_file(
        tmp_path / "parts/b.parquet", make_extract(2024, 3).drop_columns("source_year")
    )
    for source in (single_file, str(tmp_path / "parts")):
        result = surveillance.build_actuals(spark, source, register, 2024)
        assert collect_sorted_rows(result.table) == [
            ("north", parse_iso_date("2024-03-03"), 5)
        ]
        assert result.report["notifications"]["counted"] == 5
        assert collect_sorted_rows(result.report["regions_without_cases"]) == [
            ("south",)
        ]


def test_missing_forecast_fails_comparison_but_not_totals(spark, register, tmp_path):
    legacy_forecast = make_arrow_table(
        "filed_forecasts", forecast("north", "any", "2024-03-03", [1.5, 1.0])
    )
    existing_path = write_file(
        tmp_path / "history.parquet",
        legacy_forecast.rename_columns({"prediction": "cases"}),
    )
    missing_path = str(tmp_path / "climate.parquet")
    assert collect_sorted_rows(
        comparisons.total_forecasts(spark, existing_path, missing_path).table,
        "model",
        "total_text",
    ) == [("v1", "2")]
    with pytest.raises(MissingInputError, match="climate.parquet"):
        comparisons.compare_forecasts(
            spark,
            spark.createDataFrame(make_extract(2024)),
            register,
            existing_path,
            missing_path,
        )


def test_invalid_responses_are_quarantined_with_reason(spark, awkward_data, tmp_path):
    catalog = Catalog(spark, awkward_data)
    rejects_path = str(tmp_path / "rejects")
    source = catalog.path("weather_responses")
    target = str(tmp_path / "daily")
    result = weather.ingest_responses(
        spark, source, catalog.municipalities(), target, rejects_path
    )
    assert collect_sorted_rows(result.report["daily_rows"]) == [(13,)]
    assert collect_sorted_rows(
        spark.read.parquet(rejects_path), "response_id", "reason"
    ) == [
        (5, "unlisted_municipality"),
        (6, "step_not_daily"),
        (7, "empty_time_axis"),
        (8, "missing_list"),
        (9, "wrong_list_length"),
    ]


def test_ingest_without_valid_responses_preserves_existing_table(
    spark, register, tmp_path
):
    def run_ingest(*responses):
        responses_df = make_df(spark, "weather_responses", list(responses))
        return weather.ingest_responses(
            spark,
            responses_df,
            register,
            str(tmp_path / "daily"),
            str(tmp_path / "rejects"),
        )

    run_ingest(make_response(1, MUNICIPALITY_CODE, "2024-01-01", [1.0]))
    original_mtimes = get_file_mtimes(tmp_path / "daily")
    extreme_range_response = make_response(
        2,
        MUNICIPALITY_CODE,
        "2024-01-01",
        [1.0],
        start_epoch=-(2**63),
        end_epoch=2**63 - 1,
    )
    assert (
        run_ingest(extreme_range_response).table.isEmpty()
        and get_file_mtimes(tmp_path / "daily") == original_mtimes != {}
    )


def test_merge_is_idempotent_and_ignores_stale_responses(spark, awkward_data, tmp_path):
    catalog = Catalog(spark, awkward_data)

    def run_merge(responses_df):
        output_paths = str(tmp_path / "daily"), str(tmp_path / "rejects")
        result = weather.merge_responses(
            spark,
            responses_df,
            catalog.municipalities(),
            *output_paths,
            catalog.weather_daily(),
        )
        return collect_sorted_rows(result.table)

    stale_df = make_df(
        spark,
        "weather_responses",
        [make_response(99, MUNICIPALITY_CODE, "2024-12-30", [50.0], fetched=1)],
    )
    assert (
        run_merge(catalog.weather_responses())
        == run_merge(catalog.weather_responses())
        == run_merge(stale_df)
    )
