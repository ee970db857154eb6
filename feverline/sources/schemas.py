"""Explicit schemas for the tables that jobs read and write.

Declaring them avoids scanning file footers for schema inference, and columns missing from a file are read as null.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feverline.columns import WEATHER_MEASURES


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


NOTIFICATIONS = _build_schema(
    id_mn_resi=StringType(),
    dt_notific=StringType(),
    sem_not=StringType(),
    source_year=IntegerType(),
    dt_sin_pri=StringType(),
    dt_digita=StringType(),
    id_unidade=StringType(),
    cs_sexo=StringType(),
    nu_idade_n=StringType(),
    classi_fin=StringType(),
    ds_obs=StringType(),
)

REGIONAL_NOTIFICATIONS = StructType(
    [*NOTIFICATIONS, StructField("health_region", StringType())]
)

ARCHIVED_NOTIFICATIONS = _build_schema(
    disease=StringType(),
    source_year=IntegerType(),
    id_mn_resi=StringType(),
    mun_resid=StringType(),
    dt_notific=DateType(),
    sem_not=IntegerType(),
    cs_sexo=StringType(),
    nu_idade_n=IntegerType(),
    cs_zona=StringType(),
)

# Common schema for the union of archived and current extracts.
LONG_HISTORY = _build_schema(
    layout=StringType(),
    source_year=IntegerType(),
    id_mn_resi=StringType(),
    notified_on=DateType(),
    sem_not=StringType(),
    cs_sexo=StringType(),
    nu_idade_n=StringType(),
    classi_fin=StringType(),
    cs_zona=StringType(),
)

MUNICIPALITIES = _build_schema(
    municipality=StringType(),
    municipality_name=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    health_region=StringType(),
)

WEATHER_DAILY = _build_schema(
    municipality=StringType(),
    municipality_name=StringType(),
    obs_date=DateType(),
    **dict.fromkeys(WEATHER_MEASURES, DoubleType()),
)

WEATHER_RESPONSES = _build_schema(
    response_id=LongType(),
    municipality=StringType(),
    fetched_at=TimestampType(),
    start_epoch=LongType(),
    end_epoch=LongType(),
    step_seconds=LongType(),
    **dict.fromkeys(WEATHER_MEASURES, ArrayType(DoubleType())),
)

# Daily weather with lineage columns for the source response; these are null for rows loaded any other way.
FETCHED_WEATHER = _build_schema(
    municipality=StringType(),
    obs_date=DateType(),
    **dict.fromkeys(WEATHER_MEASURES, DoubleType()),
    response_id=LongType(),
    fetched_at=TimestampType(),
)

FILED_FORECASTS = _build_schema(
    health_region=StringType(),
    model=StringType(),
    week_end=DateType(),
    prediction=DoubleType(),
)
