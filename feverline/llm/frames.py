"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

# Identifies a document by its id and content hash, or a piece of content by a 128-bit digest.
KEY_TYPE = "struct<high: bigint, low: bigint>"
# Replaces null ids when ordering, so that those rows sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Number of salt buckets that the rows of one key are distributed across.
_SALT_BUCKETS = 4096


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null ``KEY_TYPE`` key that sorts by id. Rows share a key only if both id and content match."""
    row_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID_SENTINEL))
    # Match the stored key type exactly. Otherwise joins would need a cast, which triggers an extra shuffle.
    return F.struct(row_id, F.xxhash64(*content_cols)).cast(KEY_TYPE)


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NON_SPACE + "+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Catalyst would otherwise inline the expression into lambdas and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: Sequence[str],
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without shuffling a whole group to one task.

    Rows are salted by ``spread_by``. Each group's aggregates are replicated only to the salts it uses, so the skew
    handling adds little overhead for small groups. Groups that do not satisfy ``having`` are dropped.
    ``rows`` is evaluated twice, and ``key`` must not be null.
    """
    salted_df = _with_salt(rows, spread_by)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated_df = salted_df.groupBy(key).agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    return salted_df.join(
        aggregated_df.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the join key to handle skew in ``rows``, which is evaluated twice."""
    salted_df = _with_salt(rows, spread_by)
    replicated_df = other.join(salted_df.select(key, "_salt").distinct(), key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive running total of ``value`` within each group, ordered by ``bucket`` and then ``order_cols``.

    Each task sorts either one bucket's rows or one group's bucket totals, never a whole group.
    ``rows`` is evaluated twice, and grouping columns must not be null.
    """

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount).over(window) - amount

    bucket_keys = [*group_cols, "_bucket"]
    bucketed_df = rows.withColumn("_bucket", bucket)
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum(value).alias(output_col))
    offsets_df = totals_df.withColumn(
        output_col, sum_preceding(F.col(output_col), group_cols, ["_bucket"])
    )
    return (
        bucketed_df.join(offsets_df, bucket_keys)
        .withColumn(
            output_col,
            F.col(output_col) + sum_preceding(value, bucket_keys, order_cols),
        )
        .drop("_bucket")
    )


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(_SALT_BUCKETS)))
