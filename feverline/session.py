"""Spark session setup for the CLI and scripts."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``.

    No job depends on this configuration, so any other session works as well.
    """
    builder = SparkSession.builder.appName("feverline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(spark_conf or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        # Streaming queries keep one state store per shuffle partition, and the default of 200 is meant for clusters.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
