"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Packing is planned on the histogram of piece lengths, which has at most ``capacity`` entries regardless of corpus
size. Each piece is then assigned to a sequence by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from feverline.llm.frames import integer_divide, text_bytes, with_running_total
from feverline.llm.storage import stage
from feverline.llm.tokenizer import encode_documents, broadcast_tokenizer

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise rows of ``doc_id`` and ``text`` and pack the pieces into sequences of at most ``capacity`` tokens.

    Each document is terminated with ``end_id`` and split only at multiples of ``capacity``. Returns one row per piece:
    ``doc_id``, ``start`` (in the document), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (in
    the sequence) and ``ids`` (little-endian unsigned 32-bit integers).

    Null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with null ids. Other
    columns are ignored, and empty input returns no rows. The result does not depend on input order or partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    tokenise = partial(
        _tokenise_and_split,
        tokenizer=broadcast_tokenizer(spark, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes("text").alias("text"))
    pieces = stage(
        texts.mapInArrow(tokenise, _PIECES_SCHEMA).withColumn(
            "ids_crc32", F.crc32("ids")
        ),
        "pieces",
    )

    histogram = dict(pieces.groupBy("length").count().collect())
    placements = spark.createDataFrame(
        list(_iter_placements(histogram, capacity)), _PLACEMENTS_SCHEMA
    )

    order_cols = ["doc_id", "start", "doc_tokens", "ids_crc32"]
    bucket = F.pmod(
        F.xxhash64(*order_cols), F.lit(isqrt(max(histogram.values(), default=1)))
    )
    ranked = with_running_total(
        pieces, "rank", F.lit(1), ["length"], bucket, order_cols
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
            (
                F.col("first_sequence")
                + integer_divide(relative_rank, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + relative_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
            "ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with the ``doc_ids``, ``lengths`` and concatenated ``ids`` of its pieces.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    pad_length = F.when(F.bit_count("filled") == 1, 0).otherwise(
        capacity - F.col("filled")
    )
    padding = F.lit(np.full(capacity, pad_id, "<u4").tobytes()).substr(
        F.lit(1), (4 * pad_length).cast("int")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.concat(token_ids, padding).alias("ids"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield patterns of piece lengths, each with its sequence count, that together cover the histogram.

    Each pattern starts with the longest remaining piece and repeats while enough pieces remain. This at least halves
    the count of one length and leaves fewer than fit in a sequence, so there are at most 4 x ``capacity`` patterns.
    """
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining -= {length: count * repeats for length, count in pattern.items()}
        yield pattern, repeats


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Select the available lengths with the largest sum up to ``capacity``, saving short ones for later if possible.

    Bit s of ``reachable_sums`` is set if some subset of the lengths seen so far sums to s.
    """
    reachable_sums = 1
    mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in histogram if length <= capacity), reverse=True
    ):
        history.append((length, reachable_sums))
        for _ in range(min(histogram[length], capacity // length)):
            reachable_sums |= (reachable_sums << length) & mask
        if reachable_sums >> capacity:
            break
    selected = Counter()
    remainder = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not (previous_sums >> remainder) & 1:
            selected[length] += 1
            remainder -= length
    return selected


def _iter_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENTS_SCHEMA`` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _tokenise_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, doc_tokens in encode_documents(batches, tokenizer, end_id):
        piece_counts = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        length = np.minimum(doc_tokens[doc_idx] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": to_binary_array(token_ids, lengths_to_offsets(length)),
            }
        )
