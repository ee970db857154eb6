"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialised. Candidates are grouped into blocks of bounded size and compared within them:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Similar documents share many buckets, so each can skip a few of its largest. This prunes buckets that come only
   from boilerplate, and with them most documents.
3. The rest are partitioned by ``home``, the smallest node hash in their buckets. Large partitions are split into
   blocks, and a sample of probe documents from each block is copied to another to connect their components.
4. If a bucket still spans several blocks and components, its members outside the main component are replicated to all
   of those blocks.

After step 4, any two documents in a bucket have either been compared or are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.arrays import (
    split_batches_by_size,
    compute_digests,
    lengths_to_offsets,
)
from feverline.llm.components import connected_components
from feverline.llm.frames import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    integer_divide,
    row_key,
    salted_join,
    text_bytes,
    with_group_totals,
)
from feverline.llm.storage import Scratch, stage
from feverline.llm.superminhash import (
    compute_band_keys,
    build_membership_bitsets,
    build_shingle_sets,
    compute_signatures,
)

_BATCH_BYTES = 4 << 20
# Per-document overhead added to the text size, so the block size limit also bounds the document count.
_DOCUMENT_BYTES = 2048
# One in this many documents is a probe, and this many blocks send their probes to the same target block.
_PROBE_RATIO = 16

_SKETCHES_SCHEMA = (
    f"node {KEY_TYPE}, n_shingles long, digest {KEY_TYPE}, buckets array<long>"
)
_EDGES_SCHEMA = f"node {KEY_TYPE}, root {KEY_TYPE}"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingles have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` bounds the false negative rate of banding for pairs exactly at that threshold. ``block_bytes`` is the
    amount of text a task compares at once and does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 48
    band_slots: int = 3
    miss_rate: float = 1e-7
    block_bytes: int = 4 << 20

    def spare_bands(self) -> int:
        """Return how many buckets a document can skip.

        Similar documents share more than this many with probability at least ``1 - miss_rate``.
        """
        match_prob = (self.percent / 100) ** self.band_slots
        binomial_pmf = (
            comb(self.bands, n) * match_prob**n * (1 - match_prob) ** (self.bands - n)
            for n in range(self.bands)
        )
        n_spare = (
            sum(
                cumulative_prob <= self.miss_rate
                for cumulative_prob in accumulate(binomial_pmf)
            )
            - 1
        )
        if n_spare < 0:
            raise ValueError(
                "this threshold needs more or narrower bands to keep to miss_rate"
            )
        return n_spare


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    Each connected component is identified by its smallest id, and that document is kept. Text is split on ASCII
    whitespace, with A-Z lowercased. Text shorter than a shingle forms one shingle; null text and text with no words
    match nothing. Duplicate rows get the same result, and rows that share only an id are evaluated separately. Null
    ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    doc_id, component_id = (
        F.nullif(F.col(name).high, F.lit(NULL_ID_SENTINEL)) for name in ("node", "root")
    )
    return _assign_components(docs, similarity).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, per ``group_near_duplicates`` component. Exact duplicate rows appear once."""
    representatives = _assign_components(docs, similarity).filter(
        F.col("node") == F.col("root")
    )
    unique_docs = docs.select(
        row_key("doc_id", "text").alias("node"), F.struct("*").alias("row")
    ).dropDuplicates(["node"])
    return unique_docs.join(representatives, "node", "left_semi").select("row.*")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key (``node``), ``n_shingles``, and the smallest key in its component (``root``)."""
    spare_bands = similarity.spare_bands()
    texts = docs.select(
        row_key("doc_id", "text").alias("node"), text_bytes("text").alias("text")
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.stage(
            texts.mapInArrow(
                partial(_compute_sketches, similarity=similarity), _SKETCHES_SCHEMA
            ),
            "sketches",
        )
        by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
        unique_sketches = scratch.stage(
            by_digest.agg(
                F.min("node").alias("node"), F.first("buckets").alias("buckets")
            ),
            "sets",
        )

        candidates = texts.dropDuplicates(["node"]).join(
            _find_candidate_buckets(unique_sketches, spare_bands), "node"
        )
        partitioned = _assign_subpartitions(
            scratch.stage(candidates, "candidates"), "home", "part", similarity
        )
        block_docs = scratch.stage(
            partitioned.withColumn("block", F.xxhash64("home", "part")), "residents"
        )

        components = connected_components(
            _find_intra_block_edges(block_docs, similarity), scratch
        )
        labelled_docs = block_docs.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        cross_block_candidates = scratch.stage(
            _find_cross_block_candidates(labelled_docs, scratch), "visits"
        )
        if not cross_block_candidates.isEmpty():
            components = connected_components(
                components.union(
                    _find_cross_block_edges(
                        labelled_docs, cross_block_candidates, similarity, scratch
                    )
                ),
                scratch,
            )

        roots = unique_sketches.join(components, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        joined = salted_join(sketches, roots, "digest", ["node"], "left")
        return stage(
            joined.select(
                "node", "n_shingles", F.coalesce("root", "node").alias("root")
            ),
            "duplicate-groups",
        )


def _find_candidate_buckets(sketches: DataFrame, spare_bands: int) -> DataFrame:
    """Return each candidate's shared ``buckets``, minus the ``spare_bands`` largest, and its partition key ``home``.

    All documents sort buckets the same way, so two that share more than ``spare_bands`` both keep the smallest of them.
    """
    postings = sketches.select("node", F.explode("buckets").alias("bucket"))
    shared_postings = with_group_totals(
        postings,
        "bucket",
        ["node"],
        F.col("crowd") > 1,
        crowd=F.count("*"),
        leader=F.min(F.xxhash64("node")),
    )
    buckets_by_size = F.sort_array(
        F.collect_list(F.struct("crowd", "bucket", "leader"))
    )
    node_buckets = shared_postings.groupBy("node").agg(buckets_by_size.alias("all"))
    retained = F.slice("all", 1, F.size("all") - spare_bands)
    candidates = node_buckets.filter(F.size("all") > spare_bands)
    return candidates.select(
        "node",
        retained.bucket.alias("buckets"),
        F.array_min(retained.leader).alias("home"),
    )


def _assign_subpartitions(
    df: DataFrame, key: str, output_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Add a column that hashes each key's rows into subpartitions of about ``block_bytes``."""
    sized = with_group_totals(
        df, key, ["node"], load=F.sum(F.length("text") + _DOCUMENT_BYTES)
    )
    n_partitions = F.ceil(F.col("load") / similarity.block_bytes)
    return sized.withColumn(
        output_col, F.pmod(F.xxhash64("node", F.lit(output_col)), n_partitions)
    ).drop("load")


def _find_intra_block_edges(
    block_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_probe = (F.col("part") > 0) & (F.pmod(F.hash("node"), F.lit(_PROBE_RATIO)) == 0)
    target_block = F.xxhash64("home", integer_divide(F.col("part") - 1, _PROBE_RATIO))
    with_probes = block_docs.union(
        block_docs.filter(is_probe).withColumn("block", target_block)
    )
    return _find_edges_by_block(
        with_probes, F.col("block"), F.col("node"), F.lit(True), similarity
    )


def _find_cross_block_candidates(
    labelled_docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the other blocks in which each ``node`` may still have a match.

    If two documents in a bucket belong to different components, at least one is outside the bucket's main component.
    """
    postings = scratch.stage(
        labelled_docs.select(
            "node", "root", "block", F.explode("buckets").alias("bucket")
        ),
        "postings",
    )
    posting_counts = postings.groupBy("bucket", "block", "root").count()
    is_unresolved = (F.min("block") < F.max("block")) & (F.min("root") < F.max("root"))
    buckets = posting_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).root.alias("main"),
        is_unresolved.alias("is_open"),
    )
    members = scratch.stage(
        salted_join(postings, buckets.filter("is_open"), "bucket", ["node"]), "members"
    )

    minority_members = members.filter(F.col("root") != F.col("main")).select(
        "bucket", "node", F.col("block").alias("own")
    )
    candidates = salted_join(
        minority_members,
        members.select("bucket", "block").distinct(),
        "bucket",
        ["node"],
    )
    return (
        candidates.filter(F.col("block") != F.col("own"))
        .select("node", "block")
        .distinct()
    )


def _find_cross_block_edges(
    labelled_docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find edges between components by replicating candidates to their target blocks.

    If a block receives many replicas, they are split into subpartitions, each with a copy of the block's own documents.
    """
    payload_cols = ["root", "text", "buckets"]
    replicas = scratch.stage(
        labelled_docs.select("node", *payload_cols).join(candidates, "node"), "visitors"
    )
    replicas = _assign_subpartitions(replicas, "block", "shift", similarity).select(
        "block", "shift", *payload_cols
    )
    block_docs = labelled_docs.select("block", *payload_cols).join(
        replicas.select("block", "shift").distinct(), "block"
    )
    combined = replicas.withColumn("visits", F.lit(True)).unionByName(
        block_docs.withColumn("visits", F.lit(False))
    )
    return _find_edges_by_block(
        combined,
        F.xxhash64("block", "shift"),
        F.col("root"),
        F.col("visits"),
        similarity,
    )


def _find_edges_by_block(
    df: DataFrame,
    block: Column,
    node: Column,
    is_new: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    block_docs = df.select(
        block.alias("block"),
        node.alias("node"),
        is_new.alias("is_new"),
        "text",
        "buckets",
    )
    return block_docs.groupBy("block").applyInArrow(
        lambda table: _union_find_block(table, similarity), _EDGES_SCHEMA
    )


def _union_find_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Run union-find on a block, comparing each new row with later rows that share a bucket but not its component."""
    batch = block.sort_by([("is_new", "descending")]).combine_chunks().to_batches()[0]
    keys = np.stack([field.to_numpy() for field in batch["node"].flatten()], axis=1)
    _, first_rows, labels = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    shingles, sizes = build_shingle_sets(batch["text"], similarity.shingle_words)
    shingle_bits = build_membership_bitsets(shingles, sizes)
    bucket_bits = build_membership_bitsets(
        batch["buckets"].flatten().to_numpy(),
        batch["buckets"].value_lengths().to_numpy(),
    )

    for row in range(batch["is_new"].true_count):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        candidates = candidates[
            (bucket_bits[candidates] & bucket_bits[row]).any(axis=1)
        ]
        nonzero_idx = np.flatnonzero(shingle_bits[row])
        overlap = np.bitwise_count(
            shingle_bits[np.ix_(candidates, nonzero_idx)]
            & shingle_bits[row, nonzero_idx]
        ).sum(1, dtype=np.int64)
        matches = candidates[
            100 * overlap
            >= similarity.percent * (sizes[candidates] + sizes[row] - overlap)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {
            "node": batch["node"].take(first_rows),
            "root": batch["node"].take(first_rows[labels[first_rows]]),
        }
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        shingles, sizes = build_shingle_sets(batch["text"], similarity.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(
                shingles, sizes, similarity.bands * similarity.band_slots
            ),
            similarity.bands,
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": sizes,
                "digest": compute_digests(
                    shingles[start:end]
                    for start, end in pairwise(lengths_to_offsets(sizes).tolist())
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(0, band_keys.size + 1, similarity.bands),
                    band_keys.ravel(),
                ),
            }
        )
