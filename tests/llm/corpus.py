"""Synthetic texts and DataFrames for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi ón é ün".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key node row root rank start length ids size digest spans score kept label n_words _salt _bucket".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "oNE\n"),
    (
        6,
        "É é\u00a0no-break \u2003 em  space \U0001f99f it's  <|endoftext|> \x00 e \u0301 12 ΟΔΟΣ\n\n  x",
    ),
    (7, generate_text(7, 120)),
    (7, generate_text(7, 120)),
    (8, generate_text(8, 90)),
    (8, generate_text(9, 90)),
    (None, generate_text(8, 90)),
    (None, generate_text(10, 70)),
    (-5, generate_text(11, 30_000)),
    (2**40, "a" * 3000),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``source``. ``source`` is null for rows that omit it."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return (
        with_conflicting_columns(df.coalesce(3))
        if add_conflicting_columns
        else df.coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, quality int").coalesce(1)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
