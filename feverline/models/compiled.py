"""A Java UDF for the boosting step that produces the same trees as ``trees.boost``, but faster.

NumPy has to re-sort every feature at every level of every tree. The Java implementation sorts each series once.
"""

import atexit
import shutil
import subprocess
import tempfile
from functools import cache
from importlib import resources
from pathlib import Path
from zipfile import ZipFile

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feverline.models.model import PACKED_ENSEMBLE_SCHEMA
from feverline.models.settings import BoostingConfig
from feverline.models.trees import LEAF_L2_PENALTY, RESIDUAL_SCALE, draw
from feverline.reporting import log

_UDF_NAME = "feverline_boost_series"
_JAVA_SOURCE_FILE = "BoostSeries.java"


def register(spark: SparkSession) -> bool:
    """Register the UDF used by ``fit_ensemble_in_jvm``. Return False if the session's Java has no compiler."""
    if spark.catalog.functionExists(_UDF_NAME):
        return True
    if jar := _build_jar(
        *map(spark._jvm.System.getProperty, ("java.home", "java.class.path"))
    ):
        spark.sql(f'ADD JAR "{jar.as_uri()}"')
        spark.udf.registerJavaFunction(
            _UDF_NAME, "feverline.BoostSeries", PACKED_ENSEMBLE_SCHEMA
        )
    return jar is not None


def fit_ensemble_in_jvm(
    weeks: Column, feature_count: int, max_weeks: int, settings: BoostingConfig
) -> Column:
    """Fit an ensemble to a time-ordered array of up to ``max_weeks`` weeks, as a ``PACKED_ENSEMBLE_SCHEMA`` struct."""
    constants = {
        "width": feature_count,
        "trees": int(settings.trees),
        "depth": int(settings.depth),
        "patience": int(settings.patience or 0),
        "rate": float(settings.rate),
        "penalty": LEAF_L2_PENALTY,
        "residual_units": RESIDUAL_SCALE,
        "draws": b"".join(
            _build_sample_bitmask(settings, tree, feature_count, max_weeks)
            for tree in range(settings.trees)
        ),
    }
    fields = (F.lit(value).alias(name) for name, value in constants.items())
    return F.call_udf(_UDF_NAME, F.struct(weeks.alias("weeks"), *fields))


def _build_sample_bitmask(
    settings: BoostingConfig, tree_index: int, feature_count: int, week_count: int
) -> bytes:
    """Pack the features and weeks sampled for a tree into a bitmask: one bit per feature, then one per week."""
    features, week_mask = draw(settings, tree_index, feature_count, week_count)
    return np.packbits(
        np.append(np.isin(np.arange(feature_count), features), week_mask),
        bitorder="little",
    ).tobytes()


@cache
def _build_jar(java_home: str, class_path: str) -> Path | None:
    """Build the UDF jar against the running Spark in a temporary directory. Spark ships the jar to the executors."""
    compiler = shutil.which("javac", path=Path(java_home, "bin"))
    if not compiler:
        log.warning(
            "this Java has no compiler, so NumPy boosts the series: the same trees, but more slowly"
        )
        return None
    build_dir = Path(tempfile.mkdtemp(prefix="feverline-jar-"))
    atexit.register(shutil.rmtree, build_dir, ignore_errors=True)
    source = build_dir / _JAVA_SOURCE_FILE
    jar = build_dir / "feverline-boosting.jar"
    source.write_bytes(
        resources.files(__package__).joinpath(_JAVA_SOURCE_FILE).read_bytes()
    )
    subprocess.run(
        [compiler, "-proc:none", "-cp", class_path, "-d", build_dir, source], check=True
    )
    with ZipFile(jar, "w") as archive:
        for path in build_dir.rglob("*.class"):
            archive.write(path, path.relative_to(build_dir))
    return jar
