from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feverline.llm.mixing import plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    documents,
    generate_text,
    split_words,
)

CYCLIC_WEIGHT_EXPR = "source_rank % 3 + 1"
SOURCES = ["hot"] * 12 + ["B", "B", "a", "a", "é", "\U0001f99f", "\uffff", ""]
ROWS = [
    *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
    *((100 + n, generate_text(n, n % 170), SOURCES[n % 20]) for n in range(600)),
    (900, "tiny source", "tiny"),
    (901, None, "wordless"),
]


def expected_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: rank % 3 + 1 for rank, source in enumerate(sources)}, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if words_per_weight * uncapped_weights[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return sizes, targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        targets |= capped_targets


def assert_usage_meets_targets(usage_rows, rows):
    (sizes, targets), sampled_words = expected_redistributed_targets(rows), Counter()
    assert Counter((row.doc_id, row.size) for row in usage_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.51)


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), F.expr(CYCLIC_WEIGHT_EXPR), block_words=32)


def test_each_source_meets_its_capped_target(mix):
    assert_usage_meets_targets(mix.usage().collect(), ROWS)


def test_slots_are_full_and_every_prefix_preserves_source_proportions(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == len(slots[piece.slot])
        slots[piece.slot] += [piece.source] * piece.length
    assert all(len(set(slot)) == 1 and len(slot) <= 32 for slot in slots.values())
    assert (
        max(Counter(slot[0] for slot in slots.values() if len(slot) < 32).values()) == 1
    )

    slot_sources = [slot[0] for slot in slots.values()]
    total_counts = Counter(slot_sources)
    prefix_counts = Counter()
    for prefix_length, source in enumerate(slot_sources, 1):
        prefix_counts[source] += 1
        assert (
            abs(
                prefix_counts[source]
                - prefix_length * total_counts[source] / len(slot_sources)
            )
            < 6
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    docs_df = documents(spark, ROWS[::-1]).repartition(5)
    assert collect_row_multiset(
        plan_mix(docs_df, F.expr(CYCLIC_WEIGHT_EXPR), block_words=32).pieces
    ) == collect_row_multiset(mix.pieces)
    assert collect_row_multiset(
        plan_mix(docs_df, F.expr(CYCLIC_WEIGHT_EXPR), block_words=32, seed=1).pieces
    ) != collect_row_multiset(mix.pieces)


def test_applied_mix_matches_planned_word_counts_without_python_udfs(spark, mix):
    docs_df = documents(spark, ROWS)
    actual_counts = Counter()
    planned_counts = Counter()
    mixed_df = mix.apply_to(docs_df)
    assert mixed_df.columns == docs_df.columns
    for row in mixed_df.collect():
        assert (
            any(
                doc_id == row.doc_id and text.startswith(row.text)
                for doc_id, text, _ in ROWS
            )
            and row.size == "size"
        )
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in mix.usage().collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_budget_above_caps_samples_weighted_sources_for_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c d e", "y"), (3, "f", "z")])
    usage_df = plan_mix(
        docs_df, F.when(F.col("source") != "z", 1), budget=10, max_epochs=2
    ).usage()
    assert collect_row_multiset(usage_df, "doc_id", "taken") == Counter(
        [(1, 4), (2, 6), (3, 0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "x")]])
def test_input_without_words_has_zero_usage(spark, rows):
    usage_df = plan_mix(documents(spark, rows), F.expr(CYCLIC_WEIGHT_EXPR)).usage()
    assert collect_row_multiset(usage_df, "doc_id", "target", "taken") == Counter(
        (doc_id, 0, 0) for doc_id, *_ in rows
    )
