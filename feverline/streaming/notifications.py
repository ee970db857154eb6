"""Streaming jobs for incoming notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.columns import MUNICIPALITY_KEYS, REGION_KEYS, Keys
from feverline.operators.cases import (
    attach_region,
    aggregate_weekly_counts,
    weeks_with_cases,
)
from feverline.operators.comparison import find_forecast_exceedances
from feverline.operators.delays import (
    late_cases,
    count_cases_by_timeliness,
    with_entry_date,
)
from feverline.operators.series import compute_series_stats
from feverline.sources import files, schemas
from feverline.sources.keyed_table import KeyedTable, partition_by_year
from feverline.sources.parquet import write_table
from feverline.streaming.arrivals import (
    FileStreamSource,
    build_append_writer,
    build_update_writer,
)

# Number of partitions in the headline metric tables, which are hash-partitioned by municipality.
NUM_METRIC_PARTITIONS = 32


def append_monitored(
    arrivals: FileStreamSource, municipalities: DataFrame, target: str
) -> DataFrame:
    """Append the rows for monitored municipalities to ``notifications`` and return that table."""
    df = _read_monitored_stream(arrivals, municipalities).select(
        "municipality", "health_region", "source_year", "dt_notific"
    )
    path = files.join(target, "notifications")
    arrivals.run(target, notifications=build_append_writer(df, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maintain_weekly_counts(
    arrivals: FileStreamSource, municipalities: DataFrame, target: str
) -> DataFrame:
    """Upsert case counts per municipality and non-empty week into ``weekly_counts`` and return that table."""
    counts = _count_weekly_cases(
        _read_monitored_stream(arrivals, municipalities), MUNICIPALITY_KEYS
    )
    table = _weekly_table(
        counts, files.join(target, "weekly_counts"), MUNICIPALITY_KEYS
    )
    arrivals.run(target, weekly_counts=build_update_writer(counts, table.upsert))
    return table.read()


def maintain_headline_figures(
    arrivals: FileStreamSource, municipalities: DataFrame, target: str
) -> DataFrame:
    """Upsert each municipality's total, weekly mean and peak week into ``figures`` and return that table.

    Each micro-batch updates only the affected municipalities and reads only their partitions of the weekly counts.
    """

    def compute_metrics(weekly_df: DataFrame) -> DataFrame:
        return compute_series_stats(weekly_df, MUNICIPALITY_KEYS).select(
            "municipality",
            "total",
            "first_week",
            "last_week",
            "mean_cases",
            "peak_cases",
            "peak_week",
        )

    counts = _count_weekly_cases(
        _read_monitored_stream(arrivals, municipalities), MUNICIPALITY_KEYS
    )
    partition_expr = F.pmod(F.hash("municipality"), F.lit(NUM_METRIC_PARTITIONS))
    counts_table = KeyedTable.like(
        counts,
        files.join(target, "figure_weeks"),
        (*MUNICIPALITY_KEYS, "week_end"),
        partition_expr,
    )
    metrics_table = KeyedTable.like(
        compute_metrics(counts),
        files.join(target, "figures"),
        MUNICIPALITY_KEYS,
        partition_expr,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        changed_keys = counts_table.upsert(batch_df).select("municipality").distinct()
        metrics_table.upsert(
            compute_metrics(
                counts_table.read_near(changed_keys).join(
                    changed_keys, "municipality", "left_semi"
                )
            )
        )

    arrivals.run(target, figures=build_update_writer(counts, upsert_batch))
    return metrics_table.read()


def maintain_lateness(
    arrivals: FileStreamSource,
    municipalities: DataFrame,
    target: str,
    grace_weeks: int = 4,
) -> DataFrame:
    """Upsert on-time and late case counts per region and week into ``lateness`` and return that table.

    A case is late if it was entered more than ``grace_weeks`` after its week ended, regardless of when its file
    arrives. The full records of late cases are also appended to ``late_cases``.
    """
    cases = with_entry_date(_read_monitored_stream(arrivals, municipalities))
    counts = count_cases_by_timeliness(cases, REGION_KEYS, grace_weeks)
    table = _weekly_table(counts, files.join(target, "lateness"), REGION_KEYS)
    late_cases_writer = build_append_writer(
        late_cases(cases, grace_weeks), files.join(target, "late_cases")
    )
    arrivals.run(
        target,
        lateness=build_update_writer(counts, table.upsert),
        late_cases=late_cases_writer,
    )
    return table.read()


def maintain_breaches(
    arrivals: FileStreamSource,
    municipalities: DataFrame,
    target: str,
    forecasts: DataFrame,
    year: int,
) -> DataFrame:
    """Upsert the weeks in which a year's extract exceeds a forecast into ``breaches`` and return that table.

    An alert is inserted by the first micro-batch in which the count exceeds the prediction. Counts only increase,
    so later batches update the alert and never need to retract it.
    """
    counts = _count_weekly_cases(
        _read_monitored_stream(arrivals, municipalities).filter(
            F.col("source_year") == year
        ),
        REGION_KEYS,
    )
    alerts = find_forecast_exceedances(counts, forecasts, REGION_KEYS)
    table = _weekly_table(
        alerts, files.join(target, "breaches"), (*REGION_KEYS, "model")
    )

    def upsert_alerts(batch_df: DataFrame) -> None:
        # Materialize the batch first: a join may skip partitions, and their state would then not be committed.
        staged_df = write_table(batch_df, files.join(target, "changed_weeks"))
        table.upsert(find_forecast_exceedances(staged_df, forecasts, REGION_KEYS))

    arrivals.run(target, breaches=build_update_writer(counts, upsert_alerts))
    return table.read()


def _read_monitored_stream(
    arrivals: FileStreamSource, municipalities: DataFrame
) -> DataFrame:
    return attach_region(
        arrivals.read(municipalities.sparkSession, schemas.NOTIFICATIONS),
        municipalities,
    )


def _weekly_table(df: DataFrame, path: str, keys: Keys) -> KeyedTable:
    return KeyedTable.like(df, path, (*keys, "week_end"), partition_by_year("week_end"))


def _count_weekly_cases(notifications: DataFrame, keys: Keys) -> DataFrame:
    return weeks_with_cases(aggregate_weekly_counts(notifications, keys), keys)
