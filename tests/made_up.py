"""Builders for small test tables. All codes, names and dates, including the malformed ones, are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feverline.columns import WEATHER_MEASURES
from feverline.sources import schemas

SCHEMAS = {
    "notifications": schemas.NOTIFICATIONS,
    "republished_notifications": schemas.NOTIFICATIONS,
    "archived_notifications": schemas.ARCHIVED_NOTIFICATIONS,
    "municipalities": schemas.MUNICIPALITIES,
    "weather_daily": schemas.WEATHER_DAILY,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "filed_forecasts": schemas.FILED_FORECASTS,
}

NAN = float("nan")


def parse_iso_date(text: str) -> date:
    return date.fromisoformat(text)


def make_sundays(start: str, count: int) -> list[date]:
    return [parse_iso_date(start) + timedelta(weeks=n) for n in range(count)]


def days(start: str, end: str) -> list[date]:
    return [
        parse_iso_date(start) + timedelta(n)
        for n in range((parse_iso_date(end) - parse_iso_date(start)).days + 1)
    ]


def municipality(code: str, region: str) -> dict:
    return {
        "municipality": code,
        "municipality_name": "Poço d'Água",
        "lat": -8,
        "lon": -35,
        "health_region": region,
    }


def make_notification(
    code: str | None, raw_date: object, year: int = 2023, **overrides: object
) -> dict:
    date_str = None if raw_date is None else str(raw_date)
    return {
        "id_mn_resi": code,
        "dt_notific": date_str,
        "source_year": year,
        **overrides,
    }


def make_reading(
    code: str, day: date, value: float | None = 20.0, **measures: float | None
) -> dict:
    return (
        {"municipality": code, "municipality_name": "x", "obs_date": day}
        | dict.fromkeys(WEATHER_MEASURES, value)
        | measures
    )


def make_response(
    response_id: int,
    code: str,
    start: str,
    values: list,
    fetched: int = 1,
    **overrides: object,
) -> dict:
    start_epoch = (parse_iso_date(start) - date(1970, 1, 1)).days * 86_400 + 3 * 3_600
    time_axis = {
        "start_epoch": start_epoch,
        "end_epoch": start_epoch + 86_400 * len(values),
        "step_seconds": 86_400,
    }
    metadata = {
        "response_id": response_id,
        "municipality": code,
        "fetched_at": datetime(2025, 2, fetched, tzinfo=UTC),
    }
    return metadata | time_axis | dict.fromkeys(WEATHER_MEASURES, values) | overrides


def forecast(
    region: str, model: str, start: str, predictions: list[float]
) -> list[dict]:
    return [
        {
            "health_region": region,
            "model": model,
            "week_end": week,
            "prediction": prediction,
        }
        for week, prediction in zip(
            make_sundays(start, len(predictions)), predictions, strict=True
        )
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_weekly_df(
    spark: SparkSession, start: str = "2023-01-01", **cases_by_place: list[int]
) -> DataFrame:
    """Build one gap-free weekly series per keyword argument, using its name as the ``place`` key."""
    rows = [
        {"place": place, "week_end": week, "cases": cases}
        for place, series in cases_by_place.items()
        for week, cases in zip(make_sundays(start, len(series)), series, strict=True)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def write_file(path: Path, table: pa.Table) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write all standard tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(
            folder / f"{name}.parquet", make_arrow_table(name, tables.get(name, []))
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with the data quality issues the jobs must handle. Each region is named after its edge case."""
    regions = {
        "busy": ["100001", "100002", "100003", "100004", "000007"],
        "constant": ["200001"],
        "short": ["300001"],
        "no weather": ["400001"],
        "no cases": ["500001"],
        "only undated": ["600001"],
        "disjoint": ["700001"],
        "no future": ["800001"],
        "ALL": ["900001"],
    }
    rng = random.Random(1)
    notifications = _make_edge_case_notifications(rng, regions["busy"])
    corrected = [
        row
        for row in notifications
        if row["source_year"] == 2023 and rng.random() < 0.9
    ]
    return {
        "municipalities": [
            municipality(code, region)
            for region, codes in regions.items()
            for code in codes
        ],
        "notifications": notifications,
        "republished_notifications": [
            *[row for row in corrected if row["id_mn_resi"] != "200001"],
            make_notification("300001", "2024-03-01"),
            make_notification("999999", "2019-05-05", 2019),
            make_notification("100001", "no date", 2020),
            make_notification("100002", "2025-01-02", 2025),
        ],
        "archived_notifications": [
            {
                "disease": "DENG",
                "source_year": 2016,
                "dt_notific": parse_iso_date("2016-02-02"),
            },
            {
                "disease": "DENG",
                "source_year": 2017,
                "mun_resid": " 100001",
                "sem_not": 201701,
            },
            {
                "disease": "DENG",
                "source_year": 2018,
                "id_mn_resi": " ",
                "mun_resid": "100001",
                "nu_idade_n": -4,
            },
            *[
                {
                    "disease": "DENG",
                    "source_year": 2018,
                    "id_mn_resi": "100002",
                    "dt_notific": parse_iso_date("1600-01-01"),
                }
            ]
            * 2,
            {"disease": "deng", "source_year": 2018, "id_mn_resi": "100002"},
            {
                "disease": "DENG",
                "source_year": 2014,
                "id_mn_resi": "100002",
                "cs_zona": "1",
            },
        ],
        "weather_daily": _make_edge_case_weather(rng),
        "weather_responses": [
            make_response(1, "100001", "2024-12-30", [1.0, 2.0, 3.0], fetched=5),
            make_response(2, "100001", "2024-12-31", [NAN, None], fetched=5),
            make_response(3, "100001", "2024-12-29", [7.0] * 6, fetched=2),
            make_response(4, "400001", "1969-12-30", [4.0, 5.0], end_epoch=-75_000),
            make_response(5, "999999", "2024-01-01", [1.0]),
            make_response(6, "100002", "2024-01-01", [1.0], step_seconds=0),
            make_response(7, "100002", "2024-01-01", []),
            make_response(8, "100002", "2024-01-01", [1.0], rain_mm=None),
            make_response(9, "100002", "2024-01-01", [1.0, 2.0], humidity=[1.0]),
        ],
        "filed_forecasts": [
            *forecast(
                "busy", "v1", "2023-12-24", [rng.uniform(0, 30) for _ in range(56)]
            ),
            *forecast(
                "busy", "v2", "2024-01-07", [rng.uniform(0, 30) for _ in range(52)]
            )[::2],
            *forecast("constant", "v1", "2024-01-07", [0.0, 1.25, 1.25]),
            *forecast("constant", "v2", "2024-01-07", [0.0, 1.25, 1.25]),
            *forecast("constant", "v3", "2024-01-07", [1.0, 2.5]),
            *forecast("no cases", "v2", "2024-01-07", [3.0]),
            *forecast("unknown", "v1", "2024-01-07", [1234567.5]),
        ],
    }


def _make_edge_case_notifications(
    rng: random.Random, busy_codes: list[str]
) -> list[dict]:
    rows = []
    for notification_date in days("2018-12-25", "2025-01-03"):
        for _ in range(
            rng.randrange(
                2 + round(2 + 2 * math.sin(notification_date.toordinal() / 58))
            )
        ):
            code_template = rng.choice(
                ["{}", "{}", "{}", "\t{} ", "{} ", "　{}\n", "{}4", "{}.0", "​{}"]
            )
            entry_date = notification_date + timedelta(
                rng.choice([-3, 0, 1, 6, 7, 20, 28, 34, 35, 60, 400])
            )
            row = make_notification(
                code_template.format(rng.choice(busy_codes)),
                notification_date.strftime(rng.choice(["%Y-%m-%d", "%Y%m%d"])),
                min(max(notification_date.year + (rng.random() < 0.02), 2019), 2024),
                dt_digita=rng.choice(
                    [str(entry_date)] * 4
                    + [entry_date.strftime("%Y%m%d"), None, "soon"]
                ),
                id_unidade=rng.choice([None, "", "1", " 1", "2"]),
                ds_obs=rng.choice([None, None, "", 'febre\n"alta"']),
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    bad_dates = [
        None,
        "",
        "  ",
        "2023-02-30",
        "0223-01-05",
        "05/01/2023",
        " 2023-01-05",
        "2023-1-5",
        "22620101",
    ]
    return [
        *rows,
        *[
            make_notification(code, raw_date)
            for code in ("100001", "600001")
            for raw_date in bad_dates
        ],
        *[
            make_notification(code, "2023-03-03")
            for code in (None, "", "      ", "unknown", "7", "999999")
        ],
        *[make_notification("100003", "2016-02-29", 2019)] * 7,
        *[
            make_notification(
                "200001", week, week.year, dt_digita=str(week + timedelta(9))
            )
            for week in _constant_series_weeks()
        ],
        *[make_notification("300001", week) for week in make_sundays("2023-11-12", 8)],
        *[
            make_notification("400001", raw_date, 2022)
            for raw_date in ("2022-06-01", "2022-10-12", "2022-10-12")
        ],
        *[
            make_notification("700001", raw_date, 2019)
            for raw_date in ("2019-01-01", "2019-04-01")
        ],
        *[
            make_notification("800001", raw_date, 2021)
            for raw_date in ("2021-01-03", "2026-05-05")
        ],
        make_notification("900001", "2024-12-31", 2024),
        make_notification(None, None, 2018),
    ]


def _constant_series_weeks() -> list[date]:
    return make_sundays("2021-06-06", 150)


def _make_edge_case_weather(rng: random.Random) -> list[dict]:
    def make_random_reading(code: str, day: date) -> dict:
        values = {
            name: rng.choice([rng.uniform(-5, 40)] * 60 + [None, NAN])
            for name in WEATHER_MEASURES
        }
        return make_reading(code, day, **values)

    outage_dates = days("2021-03-01", "2021-03-07") + days("2024-02-05", "2024-02-11")
    obs_dates = [
        day for day in days("2018-12-20", "2025-01-10") if day not in outage_dates
    ]
    return [
        *[
            make_random_reading(code, day)
            for code in ("100001", "100002")
            for day in obs_dates
        ],
        *[
            make_random_reading("100001", day)
            for day in obs_dates[::9] + obs_dates[-14:]
        ],
        *[
            make_reading("200001", day, 26.1)
            for day in days("2021-05-31", "2024-12-31")
        ],
        *[
            make_random_reading("300001", day)
            for day in days("2023-10-02", "2024-03-01")
        ],
        *[
            make_random_reading("500001", day)
            for day in days("2023-01-01", "2024-02-01")
        ],
        *[make_reading("600001", day, NAN) for day in days("2024-01-01", "2024-01-10")],
        *[
            make_random_reading("700001", day)
            for day in days("2020-01-01", "2020-06-01")
        ],
        *[
            make_random_reading("800001", day)
            for day in days("2022-01-01", "2023-06-01")
        ],
        *[
            make_reading(code, parse_iso_date("2022-01-01"))
            for code in ("100001 ", "999999")
        ],
    ]
