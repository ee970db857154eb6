"""Exact corpus-wide counts for every token of every text, with a vocabulary of any size.

Texts are dictionary-encoded in blocks, each with its own vocabulary. A block's distinct words and counts are
hash-partitioned into shards, which respond with the totals. No task or broadcast holds the full vocabulary.

Frequent words occur in every block, so their shards would grow with the corpus. To limit this skew, large numbers of
blocks are split into groups (the ``team`` column). Each group pre-aggregates its counts, requests the totals just as a
block does, and fans them out to its members.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.arrays import (
    EncodedWords,
    to_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
    hashes,
    split_lowercase_words,
    lengths_to_offsets,
    iter_single_row_batches,
)
from feverline.llm.frames import integer_divide, text_bytes
from feverline.llm.storage import Scratch

# Every word is hashed to a class: rare words by suffix, frequent words by the whole word, with few collisions.
SUFFIX_CLASS_COUNT = 1 << 10
WORD_CLASS_COUNT = 1 << 15
_SUFFIX_BYTES = 3
_FREQUENT_SHARE = 2**-16
_FREQUENT_COUNT = 5

_BLOCK_BYTES = 8 << 20
_ENTRIES_PER_SHARD = 500_000
# Approximate upper bound on the number of requests a shard receives for one word.
_TEAM_SIZE = 1024
# Words are stored space-delimited. They never contain whitespace, so a line feed is a safe end-of-text token.
_END_TOKEN = b"\n"

_BLOCKS_SCHEMA = """doc_id array<long>, held_out array<boolean>, n_tokens array<long>, codes binary,
    words binary, counts binary, n_entries long, train_tokens long"""
_REQUESTS_SCHEMA = "shard long, block long, entries binary, words binary, counts binary"
_MERGED_REQUESTS_SCHEMA = "block long, words binary, counts binary, n_entries long"
_RESPONSES_SCHEMA = "block long, entries binary, totals binary, classes binary"


@dataclass(frozen=True)
class CountedCorpus:
    """Encoded ``blocks`` for ``decode_counted_block``, with the training token count and the mass of each class.

    A block has the arrays ``doc_id``, ``held_out`` and ``n_tokens``. The mass of a class is the sum of count + 1 over
    its training words.
    """

    blocks: DataFrame
    train_tokens: int
    masses: np.ndarray


def count_words(docs: DataFrame, held_out: Column, scratch: Scratch) -> CountedCorpus:
    """Count lowercased words, plus one end-of-text token per text, in the rows that are not ``held_out``."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_bytes("text").alias("text"),
    )
    blocks = texts.mapInArrow(_encode_blocks, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = scratch.stage(blocks, "blocks")
    sizes = blocks.agg(F.count("*"), F.sum("n_entries"), F.sum("train_tokens")).first()
    n_blocks, n_entries, train_tokens = (size or 0 for size in sizes)

    frequency_threshold = max(_FREQUENT_COUNT, _FREQUENT_SHARE * train_tokens)
    requesters = blocks.withColumn("member", F.xxhash64("block"))
    responses, masses = _exchange(
        requesters, n_blocks, n_entries, "<i4", frequency_threshold, scratch
    )
    by_block = responses.groupBy("block").agg(
        F.collect_list(F.struct("entries", "totals", "classes")).alias("answers")
    )
    counted_blocks = blocks.select(
        "block", "doc_id", "held_out", "n_tokens", "codes"
    ).join(by_block, "block")
    return CountedCorpus(counted_blocks, train_tokens, masses)


def decode_counted_block(
    block: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a single-block batch into each token's vocabulary index and each entry's training count and class."""
    return _binary_to_numpy(block["codes"], "<i4"), *_restore_entry_order(
        *block["answers"].flatten().flatten()
    )


def _exchange(
    askers: DataFrame,
    members: int,
    entries: int,
    count_type: str,
    frequent: float,
    scratch: Scratch,
) -> tuple[DataFrame, np.ndarray]:
    """Aggregate word counts across blocks and return the responses (``_RESPONSES_SCHEMA``) and class masses.

    ``askers`` has the columns ``block``, ``member``, ``words`` and ``counts``. Words are unique within each member.
    """
    n_groups = max(1, -(-members // _TEAM_SIZE))
    shards = -(
        -max(
            askers.sparkSession.sparkContext.defaultParallelism,
            entries // _ENTRIES_PER_SHARD,
        )
        // n_groups
    )
    with_group = askers.select(
        "block", F.pmod("member", F.lit(n_groups)).alias("team"), "words", "counts"
    )
    requests = with_group.mapInArrow(
        partial(_build_count_requests, shards=shards, count_type=count_type),
        _REQUESTS_SCHEMA,
    ).groupBy("shard")
    if n_groups == 1:
        schema = f"{_RESPONSES_SCHEMA}, masses array<long>"
        responses = requests.applyInArrow(
            lambda shard: _resolve_count_requests(shard, count_type, frequent), schema
        )
        responses = scratch.stage(responses, "answers")
        return responses.drop("masses"), _sum_class_masses(responses)

    merged = scratch.stage(
        requests.applyInArrow(
            lambda shard: _merge_requests(shard, count_type), _MERGED_REQUESTS_SCHEMA
        ),
        "pooled",
    )
    (n_merged_entries,) = merged.agg(F.sum("n_entries")).first()
    merged = merged.withColumn("member", integer_divide(F.col("block"), shards))
    totals, masses = _exchange(
        merged, n_groups, n_merged_entries, "<i8", frequent, scratch
    )
    return (
        scratch.stage(
            requests.cogroup(totals.groupBy("block")).applyInArrow(
                _fan_out_responses, _RESPONSES_SCHEMA
            ),
            "relayed",
        ),
        masses,
    )


def _sum_class_masses(answers: DataFrame) -> np.ndarray:
    masses = np.zeros(WORD_CLASS_COUNT, np.int64)
    for word_class, mass in (
        answers.select(F.posexplode("masses"))
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        masses[word_class] = mass
    return masses


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BLOCK_BYTES):
        vocabulary, codes, lengths = split_lowercase_words(batch["text"])
        codes = np.insert(codes, np.cumsum(lengths), len(vocabulary))
        is_train = np.repeat(~np.asarray(batch["held_out"]), lengths + 1)
        list_offsets = [0, batch.num_rows]
        yield pa.record_batch(
            {
                "doc_id": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "held_out": pa.ListArray.from_arrays(list_offsets, batch["held_out"]),
                "n_tokens": pa.ListArray.from_arrays(list_offsets, lengths + 1),
                "codes": [codes.astype("<i4").tobytes()],
                "words": [
                    b" ".join([*vocabulary.to_numpy(zero_copy_only=False), _END_TOKEN])
                ],
                "counts": [
                    np.bincount(codes[is_train], minlength=len(vocabulary) + 1)
                    .astype("<i4")
                    .tobytes()
                ],
                "n_entries": [len(vocabulary) + 1],
                "train_tokens": [int(is_train.sum())],
            }
        )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], shards: int, count_type: str
) -> Iterator[pa.RecordBatch]:
    for block in iter_single_row_batches(batches):
        words = _split_words(block["words"]).flatten()
        shard_ids = (hashes(words) % shards).astype(np.min_scalar_type(shards))
        entries = np.argsort(shard_ids, kind="stable").astype("<i4")
        target_shards, sizes = np.unique(shard_ids, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        yield pa.record_batch(
            {
                "shard": block["team"][0].as_py() * shards
                + target_shards.astype(np.int64),
                "block": pa.repeat(block["block"][0], len(target_shards)),
                "entries": to_binary_array(entries, offsets),
                "words": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, words.take(entries)), b" "
                ),
                "counts": to_binary_array(
                    _binary_to_numpy(block["counts"], count_type)[entries], offsets
                ),
            }
        )


def _resolve_count_requests(
    shard: pa.Table, count_type: str, frequent: float
) -> pa.Table:
    """Return word totals and classes for each block. The first row also holds the shard's partial class masses."""
    words = _encode_requested_words(shard)
    totals = _sum_word_counts(shard, words, count_type)
    suffixes = pc.binary_slice(words.vocabulary, -_SUFFIX_BYTES, 2**31)
    frequent_classes = SUFFIX_CLASS_COUNT + (hashes(words.vocabulary) >> 32) % (
        WORD_CLASS_COUNT - SUFFIX_CLASS_COUNT
    )
    classes = np.where(
        totals >= frequent, frequent_classes, hashes(suffixes) % SUFFIX_CLASS_COUNT
    ).astype("<u2")
    masses = np.bincount(classes, totals + (totals > 0), WORD_CLASS_COUNT).astype(
        np.int64
    )
    masses_column = pa.ListArray.from_arrays(
        [0] + [WORD_CLASS_COUNT] * shard.num_rows, masses
    )
    return _build_responses(shard, words, totals, classes).append_column(
        "masses", masses_column
    )


def _merge_requests(shard: pa.Table, count_type: str) -> pa.Table:
    """Merge a group's requests to a shard into one block, sorted so word order matches ``_fan_out_responses``."""
    shard = shard.sort_by("block")
    words = _encode_requested_words(shard)
    return pa.table(
        {
            "block": shard["shard"][:1],
            "words": pc.binary_join(
                pa.ListArray.from_arrays([0, len(words.vocabulary)], words.vocabulary),
                b" ",
            ),
            "counts": [_sum_word_counts(shard, words, count_type).tobytes()],
            "n_entries": [len(words.vocabulary)],
        }
    )


def _fan_out_responses(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Build each block's response from the totals and classes returned to its group."""
    shard = shard.sort_by("block")
    group_results = _restore_entry_order(
        *(answers[name].combine_chunks() for name in ("entries", "totals", "classes"))
    )
    return _build_responses(shard, _encode_requested_words(shard), *group_results)


def _encode_requested_words(shard: pa.Table) -> EncodedWords:
    requested_words = _split_words(shard["words"].combine_chunks())
    encoded = requested_words.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        requested_words.value_lengths().to_numpy(),
    )


def _sum_word_counts(
    shard: pa.Table, words: EncodedWords, count_type: str
) -> np.ndarray:
    return np.bincount(
        words.codes, _binary_to_numpy(shard["counts"].combine_chunks(), count_type)
    ).astype("<i8")


def _build_responses(
    shard: pa.Table, words: EncodedWords, totals: np.ndarray, classes: np.ndarray
) -> pa.Table:
    offsets = lengths_to_offsets(words.lengths)
    return pa.table(
        {
            "block": shard["block"],
            "entries": shard["entries"],
            "totals": to_binary_array(totals[words.codes], offsets),
            "classes": to_binary_array(classes[words.codes], offsets),
        }
    )


def _restore_entry_order(
    entries: pa.Array, totals: pa.Array, classes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(_binary_to_numpy(entries, "<i4"))
    return (
        _binary_to_numpy(totals, "<i8")[order],
        _binary_to_numpy(classes, "<u2")[order],
    )


def _split_words(joined_words: pa.Array) -> pa.ListArray:
    return pc.split_pattern(joined_words.cast(pa.binary()), b" ")


def _binary_to_numpy(values: pa.Array, kind: str) -> np.ndarray:
    return get_bytes_and_offsets(values)[0].view(kind)
