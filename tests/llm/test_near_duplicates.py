from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feverline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from feverline.llm.superminhash import compute_signatures
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_multiset,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def brute_force_duplicate_groups(rows, threshold_percent):
    def get_shingles(text):
        words = split_words(text, lower=True)
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets, labels = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    doc_ids = [doc_id for doc_id, _ in rows]
    min_ids = {
        group: min(
            (
                doc_id
                for doc_id, label in zip(doc_ids, labels)
                if label == group and doc_id is not None
            ),
            default=None,
        )
        for group in set(labels)
    }
    return Counter(
        (doc_id, len(shingles), min_ids[group], doc_id == min_ids[group])
        for doc_id, shingles, group in zip(doc_ids, shingle_sets, labels)
    )


def test_early_stopping_matches_minimum_over_full_permutations():
    elements = np.arange(1, 301, dtype=np.uint64)
    singleton_signatures = compute_signatures(elements, np.ones(300, int), 32)
    assert (np.sort(singleton_signatures >> 48, axis=1) == np.arange(32)).all()
    set_signatures = compute_signatures(elements, np.array([3, 0, 20, 277]), 32)
    assert (
        set_signatures[[0, 2, 3]]
        == np.minimum.reduceat(singleton_signatures, [0, 3, 23])
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**63, (2000, 30), dtype=np.uint64)
    left, right = (
        compute_signatures(subset.ravel(), np.full(2000, 20), 64)
        for subset in (elements[:, :20], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.65 * (1 / 3) * (2 / 3) / 64


def test_grouping_handles_edge_cases_chains_and_pairs_at_threshold(spark):
    chain = [generate_text(50, 200)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], step, 2))
    unique_words = [f"w{n}" for n in range(104)]
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:89]),
        " ".join(unique_words[16:]),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(reversed(chain), 100),
        *enumerate(boundary_texts, 200),
    ]
    rows += [(n, "Same text") for n in range(20, 60)]
    actual = collect_row_multiset(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(percent=85))
    )
    assert actual == brute_force_duplicate_groups(rows, 85)
    assert {(201, 85, 200, False), (202, 84, 202, True)} <= set(actual)


def test_finds_duplicates_across_blocks_of_oversized_bucket(spark):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    variants = [apply_random_edits(base_text, n, 1 + n % 4) for n in range(120)]
    near_duplicates = [apply_random_edits(text, 999, 1) for text in variants[3::4]]
    templated = [
        f"{boilerplate} {generate_text(n // 2, 25)} {n}" for n in range(100, 160)
    ]
    rows = list(enumerate([*variants, *near_duplicates, *templated]))
    actual = collect_row_multiset(
        group_near_duplicates(
            documents(spark, rows), SimilarityConfig(percent=85, block_bytes=30_000)
        )
    )
    assert actual == brute_force_duplicate_groups(rows, 85)
    assert 30 < sum(is_kept for *_, is_kept in actual) < 150


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(3, 200)
    rows = [
        (5, text),
        (5, text),
        (9, apply_random_edits(text, 0, 1)),
        (None, text),
        (6, None),
        (7, ""),
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_multiset(deduplicated_df) == Counter(
        (*row, None, *CONFLICTING_COLUMNS)
        for row in [(5, text), (6, None), (7, ""), (None, "alone")]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_lsh_bands():
    assert (
        SimilarityConfig(percent=85).spare_bands()
        > SimilarityConfig(percent=80).spare_bands()
        > 0
    )
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(percent=30).spare_bands()
