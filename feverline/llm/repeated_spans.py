"""Exact byte-level substring deduplication: remove every passage that occurs more than once in a corpus.

No corpus-wide suffix array is built. Texts are split into segments such that identical windows share an anchor, so a
segment with a unique anchor cannot contain a repeat. The remaining segments are deduplicated and partitioned into
blocks by anchor, and each block's Burrows-Wheeler transform identifies the repeated windows. If a skewed anchor has
too many segments for one block, they are processed recursively with longer anchors, up to the full window length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.llm.arrays import (
    split_batches_by_size,
    get_bytes_and_offsets,
    compute_digests,
)
from feverline.llm.burrows_wheeler import find_repeated_windows
from feverline.llm.frames import (
    KEY_TYPE,
    let,
    row_key,
    salted_join,
    text_bytes,
    with_group_totals,
)
from feverline.llm.minimizers import split_into_segments
from feverline.llm.storage import Scratch, stage

_BATCH_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 19
_MAX_WINDOW_BYTES = 1 << 16

_SEGMENTS_SCHEMA = f"key {KEY_TYPE}, copies long, begin int, end int, anchor long, recurs boolean, digest {KEY_TYPE}"
_SPANS_SCHEMA = f"key {KEY_TYPE}, begin int, end int"


def find_repeats(
    docs: DataFrame, min_length: int = 400, anchor_bytes: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the ``kept`` bytes per (``doc_id``, ``text``) row.

    A byte of the UTF-8 text is repeated if it lies in a substring of ``min_length`` bytes that also occurs at another
    position, in the same text or a different one. Every occurrence counts, including the first. Spans are the maximal
    runs of such bytes, given as ``begin`` and exclusive ``end``. ``anchor_bytes`` limits how much text a single anchor
    can send to a task, and does not affect the result.

    Null text is treated as empty. Ids do not affect matching, so they may be null or non-unique, and duplicate rows
    count as repeats. Other columns are ignored, and empty input returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), min_length, anchor_bytes).select(
        "row.doc_id",
        F.length(text_bytes("row.text")).cast("long").alias("n_bytes"),
        "spans",
        F.array_join(_slices_outside_spans(), "").cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, anchor_bytes: int = 1 << 18
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns of ``docs``.

    Characters partially covered by a span are also removed, so the output stays valid UTF-8. Texts without spans,
    including nulls, are unchanged.
    """

    def trim_partial_chars(chunk: Column) -> Column:
        return F.coalesce(
            F.try_validate_utf8(chunk),
            F.btrim(F.make_valid_utf8(chunk), F.lit("\ufffd")),
        )

    deduplicated_text = F.array_join(
        F.transform(_slices_outside_spans(), trim_partial_chars), ""
    )
    text = F.when(F.size("spans") > 0, deduplicated_text).otherwise(F.col("row.text"))
    docs_with_spans = _with_spans(docs, min_length, anchor_bytes)
    return docs_with_spans.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _with_spans(docs: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its sorted ``spans``."""
    if not 1 <= length <= _MAX_WINDOW_BYTES or not 0 < anchor_bytes <= _BLOCK_BYTES:
        raise ValueError(
            f"min_length must be from 1 to {_MAX_WINDOW_BYTES}, and anchor_bytes from 1 to {_BLOCK_BYTES}"
        )
    key = row_key("doc_id", "text").alias("key")
    texts = docs.select(
        key, F.lit(1).cast("long").alias("copies"), text_bytes("text").alias("body")
    )
    with Scratch(docs.sparkSession, "repeats") as scratch:
        spans = stage(
            _merge(
                _find_repeated_spans(
                    texts, length, length * 3 // 4, anchor_bytes, scratch
                )
            ),
            "repeated-spans",
        )
    # Force a sort-merge join: spans grow with the corpus, but compress well enough to look broadcastable on disk.
    joined_df = docs.select(key, F.struct("*").alias("row")).join(
        spans.hint("merge"), "key", "left"
    )
    return joined_df.select("row", F.coalesce("spans", F.array()).alias("spans"))


def _find_repeated_spans(
    texts: DataFrame, length: int, slack: int, anchor_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the repeats in ``texts`` (``key``, ``copies``, ``body``) as possibly overlapping ``_SPANS_SCHEMA`` rows."""
    segments = scratch.stage(
        texts.mapInArrow(
            partial(_segment_batches, length=length, slack=slack), _SEGMENTS_SCHEMA
        ),
        "segments",
    )
    n_occurrences = F.sum(F.col("copies") + F.col("recurs").cast("long"))
    candidates = with_group_totals(
        segments,
        "anchor",
        ["key", "begin"],
        F.col("sightings") > 1,
        sightings=n_occurrences,
    )
    candidates = scratch.stage(candidates.drop("recurs", "sightings"), "shared")

    distinct_segments = scratch.stage(
        _deduplicate_segments(texts, candidates, scratch), "bodies"
    )
    is_skewed = (F.col("load") > anchor_bytes) & F.lit(slack > 0)
    blocks = (
        distinct_segments.filter(~is_skewed)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = blocks.mapInArrow(
        partial(_find_spans_in_batches, length=length), _SPANS_SCHEMA
    )
    skewed_segments = distinct_segments.filter(is_skewed).select(
        "key", "copies", "body"
    )
    if not skewed_segments.isEmpty():
        spans = spans.union(
            scratch.stage(
                _find_repeated_spans(
                    skewed_segments, length, slack // 8, anchor_bytes, scratch
                ),
                "spans",
            )
        )

    occurrences = candidates.select("key", "digest", F.col("begin").alias("origin"))
    # Merge to one row per distinct segment, so the join cannot fan out however many spans a segment has.
    merged_spans = _merge(spans).withColumnRenamed("key", "digest")
    joined_df = salted_join(
        occurrences, merged_spans, "digest", ["key", "origin"]
    ).select("key", "origin", F.inline("spans"))
    return joined_df.select(
        "key",
        *((F.col("origin") + F.col(bound)).alias(bound) for bound in ("begin", "end")),
    )


def _deduplicate_segments(
    texts: DataFrame, segments: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per distinct segment, with its content, its ``anchor`` and that anchor's total bytes (``load``)."""
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "begin", "end")).alias("place"),
    )
    distinct_segments = scratch.stage(
        distinct_segments.select("anchor", "digest", "copies", "place.*"), "distinct"
    )
    segments_with_load = with_group_totals(
        distinct_segments,
        "anchor",
        ["digest"],
        load=F.sum(F.col("end") - F.col("begin")),
    )
    segments_by_key = segments_with_load.groupBy("key").agg(
        F.collect_list(
            F.struct("digest", "copies", "begin", "end", "anchor", "load")
        ).alias("wanted")
    )

    def extract_segment(body: Column, segment: Column) -> Column:
        content = _slice_bytes(body, segment.begin, segment.end).alias("body")
        metadata_cols = (
            segment[name].alias(name) for name in ("copies", "anchor", "load")
        )
        return F.struct(segment.digest.alias("key"), content, *metadata_cols)

    segment_structs = let(
        F.col("body"),
        lambda body: F.transform(
            "wanted", lambda segment: extract_segment(body, segment)
        ),
    )
    return (
        texts.select("key", "body")
        .dropDuplicates(["key"])
        .join(segments_by_key, "key")
        .select(F.inline(segment_structs))
    )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted ``spans`` array per key."""
    window = Window.partitionBy("key").orderBy("begin", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_spans = spans.withColumn("opens", F.col("begin") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    merged_spans = flagged_spans.groupBy("key", "run").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")
    )
    return merged_spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")
    )


def _slices_outside_spans() -> Column:
    """Return the byte slices before, between and after the spans, as strings that may be invalid UTF-8."""

    def extract_slices(body: Column) -> Column:
        begins = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.begin", F.length(body))
        return F.zip_with(
            begins,
            ends,
            lambda begin, end: _slice_bytes(body, begin, end).cast("string"),
        )

    return let(text_bytes("row.text"), extract_slices)


def _slice_bytes(body: Column, begin: Column, end: Column) -> Column:
    return body.substr(begin + 1, end - begin)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body", _BATCH_BYTES):
        data, offsets = get_bytes_and_offsets(batch["body"])
        row_idx, begin, end, anchor, recurs = split_into_segments(
            data, offsets, length, slack
        )
        slices = map(
            slice,
            (offsets[row_idx] + begin).tolist(),
            (offsets[row_idx] + end).tolist(),
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "copies": batch["copies"].take(row_idx),
                "begin": begin.astype(np.int32),
                "end": end.astype(np.int32),
                "anchor": anchor,
                "recurs": recurs,
                "digest": compute_digests(map(memoryview(data).__getitem__, slices)),
            }
        )


def _find_spans_in_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_anchor(
        split_batches_by_size(batches, "body", _BLOCK_BYTES)
    ):
        data, offsets = get_bytes_and_offsets(block["body"])
        is_repeated = find_repeated_windows(
            data, offsets, block["copies"].to_numpy(), length
        )
        run_continues = np.append(is_repeated[:-1] & is_repeated[1:], False)
        run_continues[offsets[1:] - 1] = False
        run_starts = np.flatnonzero(is_repeated & ~np.roll(run_continues, 1))
        run_ends = np.flatnonzero(is_repeated & ~run_continues)
        row_idx = np.searchsorted(offsets, run_starts, side="right") - 1
        yield pa.record_batch(
            {
                "key": block["key"].take(row_idx),
                "begin": (run_starts - offsets[row_idx]).astype(np.int32),
                "end": (run_ends + length - offsets[row_idx]).astype(np.int32),
            }
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no anchor is split across batches. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        block = pa.concat_batches([*pending, batch])
        anchors = block["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start:
            yield block.slice(0, last_anchor_start)
        pending = [block.slice(last_anchor_start)]
    yield from pending
