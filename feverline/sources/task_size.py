"""Keep per-task memory bounded as the input grows.

Spark sizes tasks by compressed bytes, and a shuffle has a fixed number of partitions regardless of its size.
Notifications and readings expand to about thirty times their on-disk size when a task sorts or groups them.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.functions.text import quoted

# On-disk bytes per input split. A Parquet row group is never split, so a larger one is still read whole.
SPLIT_BYTES = 8 << 20

# Maximum rows per split to sort without a shuffle. A split of ``SPLIT_BYTES`` holds about a third of this.
SORTED_ROWS = 3_000_000

# A split of ``SORTED_ROWS`` is scanned by this many tasks, each of which keeps and sorts one hash bucket.
_MAX_INPUT_SCANS = 4
_DETERMINISTIC_PLAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Filter",
    "Project",
    "Join",
    "Union",
}

# Approximate ratio of shuffle size to on-disk size.
_SHUFFLE_EXPANSION_FACTOR = 8

# Maximum concurrent output writers per task before Spark falls back to sorting rows by partition.
_OPEN_FILES = 16

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_UNKNOWN_SIZE = 2**63 - 1


def fits_one_task(*tables: DataFrame) -> bool:
    """Return whether the total estimated input size of these tables is within ``SPLIT_BYTES``."""
    return sum(map(_estimate_input_bytes, tables)) <= SPLIT_BYTES


def split_for_sorting(rows: DataFrame) -> DataFrame:
    """Split rows into partitions of at most about a quarter of ``SORTED_ROWS``, regardless of the input file layout.

    Call this inside ``small_tasks``. Splits that need only a few buckets are scanned once per bucket, which uses no
    disk space. Larger ones are shuffled. Rows are hashed on all columns, so the assignment is stable across task retries
    and a skewed municipality is spread out. Aggregated rows are returned as is, since they have already been shuffled.
    """
    if (
        fits_one_task(rows)
        or rows._jdf.queryExecution().optimizedPlan().nodeName() == "Aggregate"
    ):
        return rows
    max_split_rows, total_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    rows_per_task = SORTED_ROWS / _MAX_INPUT_SCANS
    columns = list(map(quoted, rows.columns))
    num_scans = round((max_split_rows or 0) / rows_per_task)
    if num_scans <= 1:
        return rows
    if max_split_rows > SORTED_ROWS or not _is_deterministic(rows):
        return rows.repartition(math.ceil(total_rows / rows_per_task), *columns)
    bucket = F.pmod(F.hash(*columns), F.lit(num_scans))
    return reduce(
        lambda left, right: left.union(right),
        (rows.filter(bucket == n) for n in range(num_scans)),
    )


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark so that task count, rather than task size, scales with these tables.

    Session settings are restored on exit. For small tables they are not changed.
    """
    input_bytes = sum(map(_estimate_input_bytes, tables))
    conf = tables[0].sparkSession.conf
    partition_bytes = 2 * SPLIT_BYTES
    num_partitions = int(
        conf.get(_INITIAL_PARTITION_NUM_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    overrides = {
        _MAX_PARTITION_BYTES_KEY: f"{SPLIT_BYTES}b",
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 64,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES,
        _INITIAL_PARTITION_NUM_KEY: max(
            num_partitions, input_bytes * _SHUFFLE_EXPANSION_FACTOR // partition_bytes
        ),
    }
    # When contexts overlap, as with two concurrent streams, only the first overrides and restores the settings.
    if (
        input_bytes <= SPLIT_BYTES
        or conf.get(_MAX_PARTITION_BYTES_KEY, None)
        == overrides[_MAX_PARTITION_BYTES_KEY]
    ):
        overrides = {}
    original_values = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in reversed(original_values.items()):
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's source tables from plan statistics, without running a job."""
    sizes = (
        int(relation.stats().sizeInBytes())
        for relation in _iter_logical_relations(rows)
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _is_deterministic(rows: DataFrame) -> bool:
    """Return whether every evaluation yields the same rows, which a limit or random sample does not guarantee."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    nodes = [plan]
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return (
        plan.deterministic()
        and {node.nodeName() for node in nodes} <= _DETERMINISTIC_PLAN_NODES
    )


def _iter_logical_relations(rows: DataFrame) -> Iterator:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return (node for node in nodes if node.nodeName() == "LogicalRelation")
