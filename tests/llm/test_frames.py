import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from feverline.llm.components import connected_components
from feverline.llm.frames import salted_join, with_group_totals, with_running_total
from feverline.llm.storage import Scratch


def test_group_totals_are_added_to_every_row_with_a_salted_join(spark):
    skewed_df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") < 4000, -1).otherwise(F.col("id"))
    )
    totals_df = with_group_totals(
        skewed_df.hint("merge"), "key", ["id"], size=F.count("*")
    )
    assert Counter(row.size for row in totals_df.collect()) == {4000: 4000, 1: 2000}
    assert "SortMergeJoin [key" in (
        plan := totals_df._jdf.queryExecution().executedPlan().toString()
    )
    assert all("_salt" in line for line in plan.splitlines() if "SortMergeJoin" in line)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = (
        spark.range(6000)
        .withColumn("key", F.when(F.col("id") < 5000, -1).otherwise(F.col("id")))
        .hint("merge")
    )
    lookup_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (5000, "c"), (7, "unused")], "key long, value string"
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        rows = joined_df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert Counter(row.value for row in rows) == {
        "a": 5000,
        "b": 5000,
        "c": 1,
        None: 999,
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 6


def test_running_totals_continue_across_buckets(spark):
    df = spark.range(200).withColumn("group", F.col("id") % 3)
    totals_df = with_running_total(
        df, "before", F.col("id"), ["group"], F.floor(F.col("id") / 17), ["id"]
    )
    assert {row.id: row.before for row in totals_df.collect()} == {
        n: sum(range(n % 3, n, 3)) for n in range(200)
    }


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(100, 200)),
        (500, 500),
        (7, chain[0]),
    ]
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "node long, root long"), scratch
        ).collect()
    assert sorted(actual) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 200), 300]
    ]


def test_scratch_tables_are_removed_and_settings_restored(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = spark.conf.getAll
    with Scratch(spark, "short-lived") as scratch:
        assert scratch.stage(spark.range(3), "rows").count() == 3
        assert list(checkpoint_dir.glob("short-lived-*"))
    assert not list(checkpoint_dir.glob("short-lived-*"))
    assert spark.conf.getAll == original_conf
