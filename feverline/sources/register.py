"""Build the reference table of monitored municipalities from a manually maintained list."""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feverline.sources import schemas
from feverline.sources.parquet import write_table


class Municipality(NamedTuple):
    code: str
    name: str
    lat: float
    lon: float
    health_region: str


def write_municipalities(
    spark: SparkSession, municipalities: Sequence[Municipality], path: str
) -> DataFrame:
    """Validate the municipality codes and write the ``municipalities`` table.

    A seven-digit code would silently match no notifications, and a duplicate code would double-count its cases.
    """
    code_counts = Counter(municipality.code for municipality in municipalities)
    if malformed := [
        code for code in code_counts if not re.fullmatch("[0-9]{6}", code)
    ]:
        raise ValueError(f"codes must have exactly six digits: {malformed}")
    if duplicates := [code for code, count in code_counts.items() if count > 1]:
        raise ValueError(f"codes are listed more than once: {duplicates}")
    return write_table(
        spark.createDataFrame(municipalities, schemas.MUNICIPALITIES), path
    )
