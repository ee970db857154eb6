"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks of
equal word count. Slot i goes to the source whose share of the unit interval contains the fractional part of i times
the golden ratio, and a source's k-th slot holds its k-th block. Any contiguous range of the mix therefore matches the
target proportions to within a few blocks.
"""

from dataclasses import dataclass
from math import isqrt, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.llm.frames import (
    NON_SPACE,
    SPACE,
    integer_divide,
    row_key,
    with_running_total,
    words,
)
from feverline.llm.storage import Scratch, stage
from feverline.operators.lookup import join_lookup

_GOLDEN_RATIO_CONJUGATE = (sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    ``documents`` has one row per input row: ``row_id``, ``key``, ``doc_id``, ``source``, ``size``, ``source_size`` and
    ``target``. ``pieces`` maps each word range (``start``, ``length``) of a row and ``epoch`` to an ``offset`` within
    a ``slot``. Slot numbers define the order of the mix and have a few gaps.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with the number of words ``taken`` across epochs and its ``first_slot``, if any."""
        usage_by_row = self.pieces.groupBy("row_id").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        words_taken = F.coalesce("taken", F.lit(0)).alias("taken")
        joined = self.documents.join(usage_by_row, "row_id", "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "source",
            "first_slot",
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once per epoch used, truncating text at the source's word target."""
        samples = self.pieces.groupBy("key", "row_id", "epoch", "size").agg(
            F.sum("length").alias("taken")
        )
        unique_docs = docs.select(
            _document_key().alias("key"), F.struct("*").alias("row")
        ).dropDuplicates(["key"])
        words_with_whitespace = F.split("row.text", f"(?<={NON_SPACE})(?={SPACE})")
        truncated = F.array_join(
            F.slice(words_with_whitespace, 1, F.col("taken").cast("int")), ""
        )
        text = F.when(F.col("taken") < F.col("size"), truncated).otherwise(
            F.col("row.text")
        )
        return (
            unique_docs.join(samples, "key")
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``doc_id``, ``text`` and ``source`` rows totalling ``budget`` times the corpus word count.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code point order,
    nulls last). Each source is capped at ``max_epochs`` epochs; any shortfall is redistributed to the others by
    weight. Each source contributes exactly its target, rounded to the nearest word.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled, nor are sources
    without a positive weight. Duplicate rows and rows with null ids count as separate documents. Other columns are
    ignored, and empty input gives an empty mix. The same rows and ``seed`` give the same mix under any partitioning.
    """
    if block_words < 1 or max_epochs < 1 or budget < 0:
        raise ValueError(
            "block_words and max_epochs must be at least 1, and budget must not be negative"
        )
    with Scratch(docs.sparkSession, "mix") as scratch:
        word_count = F.size(words(F.col("text"))).cast("long")
        doc_sizes = scratch.stage(
            docs.select(
                _document_key().alias("key"),
                "doc_id",
                "source",
                word_count.alias("size"),
            ),
            "sizes",
        )
        source_totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
        )
        sources = stage(
            _allocate_quotas(source_totals, weight, budget, max_epochs, block_words),
            "mix-sources",
        )

        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct("source")
        joined = join_lookup(
            doc_sizes.withColumn("name", join_key),
            sources.withColumn("name", join_key).drop("source"),
            "name",
        )
        joined = joined.drop("name").withColumn("draw", F.xxhash64("key", F.lit(seed)))
        bucket = F.pmod("draw", F.ceil(F.sqrt("source_rows")))
        order_cols = ["draw", "key"]
        shuffled = with_running_total(
            joined, "words_before", F.col("size"), ["source_rank"], bucket, order_cols
        )
        documents = stage(shuffled.withColumn("row_id", _row_id()), "mix-documents")

    pieces = _split_into_blocks(documents, max_epochs, block_words).join(
        _schedule_blocks(sources), ["source_rank", "block"]
    )
    return MixPlan(
        documents.select(
            "row_id", "key", "doc_id", "source", "size", "source_size", "target"
        ),
        pieces.select(
            "slot",
            "offset",
            "row_id",
            "key",
            "doc_id",
            "source",
            "size",
            "epoch",
            "start",
            "length",
        ),
    )


def _document_key() -> Column:
    return row_key("doc_id", "text", "source")


def _row_id() -> Column:
    """Return the row's global word offset as an id that distinguishes duplicates. Null for rows with no words."""
    return F.when(F.col("size") > 0, F.col("first_word") + F.col("words_before"))


def _allocate_quotas(
    source_totals: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Allocate the budget by weight, subject to each source's cap. The windows span only one row per source.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming all earlier sources are capped
    gives each source a candidate level (words per unit of remaining weight), and the largest is the true level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = source_totals.withColumn("source_rank", F.row_number().over(by_name) - 1)
    weighted = ranked.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )

    cap = max_epochs * F.col("source_size")
    all_sources = Window.partitionBy()
    by_cap_ratio = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_rank"
    )
    remaining_words = budget * F.sum("source_size").over(all_sources) - (
        F.sum(cap).over(by_cap_ratio) - cap
    )
    remaining_weight = F.sum("weight").over(all_sources) - (
        F.sum("weight").over(by_cap_ratio) - F.col("weight")
    )
    levels = weighted.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    share = F.coalesce(F.max("level").over(all_sources), F.lit(0.0)) * F.col("weight")
    return (
        levels.withColumn("target", F.least(cap.cast("double"), share))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", integer_divide(F.col("quota") + block_words - 1, block_words)
        )
        .withColumn("first_block", F.sum("blocks").over(by_name) - F.col("blocks"))
        .withColumn(
            "first_word", F.sum("source_size").over(by_name) - F.col("source_size")
        )
        .drop("level", "weight")
    )


def _split_into_blocks(
    documents: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Repeat documents per epoch up to their source's quota and split them at block boundaries."""
    start = F.col("epoch") * F.col("source_size") + F.col("words_before")
    end = F.least(start + F.col("size"), F.col("quota"))
    samples = documents.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    ).filter(start < end)
    pieces = samples.withColumn(
        "block",
        F.explode(
            F.sequence(
                integer_divide(start, block_words), integer_divide(end - 1, block_words)
            )
        ),
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    piece_end = F.least(end, block_start + block_words)
    return pieces.withColumns(
        {
            "offset": piece_start - block_start,
            "start": piece_start - start,
            "length": piece_end - piece_start,
        }
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each slot to a source, with ``block`` set to its rank among that source's slots.

    The low-discrepancy sequence matches each source's block count to within a few. Unscheduled blocks are appended.
    """
    n_slots, n_sources = sources.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    # Bin the cumulative weights to turn the range join between points and sources into an equi-join.
    bin_width = n_slots // (4 * n_sources + 256) + 1
    first_block = F.col("first_block")
    last_block = F.col("first_block") + F.col("blocks") - 1
    source_ranges = sources.filter(F.col("blocks") > 0).select(
        "source_rank", "first_block", "blocks"
    )
    bins = source_ranges.withColumn(
        "cell",
        F.explode(
            F.sequence(
                integer_divide(first_block, bin_width),
                integer_divide(last_block, bin_width),
            )
        ),
    )

    point = F.least(
        F.floor((0.5 + F.col("slot") * _GOLDEN_RATIO_CONJUGATE) % 1 * n_slots),
        F.lit(n_slots - 1),
    )
    points = (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("cell", integer_divide(point, bin_width))
    )
    assigned = (
        points.join(bins, "cell")
        .filter(point.between(first_block, last_block))
        .select("slot", "source_rank")
    )
    bucket = integer_divide(F.col("slot"), isqrt(n_slots) + 1)
    ranked = with_running_total(
        assigned, "block", F.lit(1), ["source_rank"], bucket, ["slot"]
    )

    n_assigned = F.coalesce("count", F.lit(0))
    under_quota = source_ranges.join(
        assigned.groupBy("source_rank").count(), "source_rank", "left"
    ).filter(n_assigned < F.col("blocks"))
    unscheduled = under_quota.withColumn(
        "block", F.explode(F.sequence(n_assigned, F.col("blocks") - 1))
    )
    return ranked.unionByName(
        unscheduled.select(
            (n_slots + first_block + F.col("block")).alias("slot"),
            "source_rank",
            "block",
        )
    )
