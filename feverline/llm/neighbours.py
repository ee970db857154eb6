"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Each pair of query block and shard is searched in its own task, so neither side is broadcast or fully loaded in memory.
Vectors are sharded by id hash, which avoids skew however many of them are identical.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.llm.storage import Scratch, stage
from feverline.llm.vantage_tree import VantageTree, build_tree, search_tree

_INDEX_SCHEMA = "dimension int, shard long, ids binary, vectors binary, vantages binary, radii binary"
_TREE_DTYPES = VantageTree(ids="<i8", vectors="<f8", vantages="<i8", radii="<f8")
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame, shard_bytes: int = 4 << 20, leaf_size: int = 128
) -> DataFrame:
    """Index every valid row of ``vec_id`` and ``embedding``. The result has one row per tree and can be persisted.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or has a null or non-finite component.
    Rows are deduplicated by id, keeping the first vector in sort order. Other columns are ignored.
    """
    if leaf_size < 2:
        raise ValueError("leaf_size must be at least 2")

    def index_shard(shard: pa.Table) -> pa.Table:
        tree = build_tree(*_to_numpy_arrays(shard), leaf_size)
        serialised = [
            [values.astype(dtype).tobytes()]
            for values, dtype in zip(tree, _TREE_DTYPES)
        ]
        return pa.table(
            [shard["dimension"][:1], shard["shard"][:1], *serialised],
            ["dimension", "shard", *tree._fields],
        )

    with Scratch(vectors.sparkSession, "index") as scratch:
        sharded = _assign_partitions(
            scratch.stage(_filter_valid_vectors(vectors), "vectors"),
            "shard",
            shard_bytes,
        )
        return stage(
            sharded.groupBy("dimension", "shard").applyInArrow(
                index_shard, _INDEX_SCHEMA
            ),
            "vantage-trees",
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.25,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each valid query.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and the exact ``score``.

    With ``factor`` 1 the search is exact. Larger values prune more, and the n-th result is at most ``factor`` times as
    far as the true n-th neighbour. Ties go to the smaller id. A query never matches its own id or a vector of another
    dimension, so it may return fewer rows, or none. Queries are filtered and deduplicated as in ``build_index``.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")

    def search_shard(trees: pa.Table, query_block: pa.Table) -> pa.Table:
        neighbours = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.float64),
        )
        if trees.num_rows and query_block.num_rows:
            neighbours = search_tree(
                _load_tree(trees.to_pylist()[0]),
                *_to_numpy_arrays(query_block),
                k,
                factor
            )
        return pa.table(list(neighbours), ["query_id", "vec_id", "score"])

    query_blocks = _assign_partitions(
        stage(_filter_valid_vectors(queries), "queries"), "block", block_bytes
    )
    group_cols = ["dimension", "shard", "block"]
    trees = _replicate_across_partitions(index, query_blocks, "block")
    replicated_queries = _replicate_across_partitions(query_blocks, index, "shard")
    matches = (
        trees.groupBy(*group_cols)
        .cogroup(replicated_queries.groupBy(*group_cols))
        .applyInArrow(search_shard, _MATCHES_SCHEMA)
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, F.lit(True).alias("hit")), join_keys, "left"
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    by_id = typed.filter(F.col("vec_id").isNotNull() & is_valid).groupBy("vec_id")
    return by_id.agg(F.min("embedding").alias("vector")).withColumn(
        "dimension", F.size("vector")
    )


def _assign_partitions(df: DataFrame, partition_col: str, max_bytes: int) -> DataFrame:
    """Add a column that hashes the vectors of each dimension by id into partitions of about ``max_bytes``."""
    partition_counts = df.groupBy("dimension").agg(
        F.ceil(F.sum("dimension") * 8 / max_bytes).alias("parts")
    )
    return (
        _join_on_dimension(df, partition_counts)
        .withColumn(partition_col, F.pmod(F.xxhash64("vec_id"), "parts"))
        .drop("parts")
    )


def _replicate_across_partitions(
    df: DataFrame, other: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per partition of ``other`` with the same dimension."""
    max_partition_ids = other.groupBy("dimension").agg(
        F.max(partition_col).alias("last")
    )
    replicated = (
        _join_on_dimension(df, max_partition_ids)
        .withColumn(partition_col, F.explode(F.sequence(F.lit(0), "last")))
        .drop("last")
    )
    # Both sides of the cogroup derive from both tables, so re-alias the columns to avoid ambiguous references.
    return replicated.toDF(*replicated.columns)


def _join_on_dimension(df: DataFrame, dimension_stats: DataFrame) -> DataFrame:
    """Broadcast join one value per dimension. The broadcast row count is bounded by the largest vector dimension."""
    return df.join(F.broadcast(dimension_stats), "dimension")


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _load_tree(row: dict) -> VantageTree:
    tree = VantageTree(
        *(
            np.frombuffer(row[name], dtype)
            for name, dtype in _TREE_DTYPES._asdict().items()
        )
    )
    return tree._replace(vectors=tree.vectors.reshape(-1, row["dimension"]))
