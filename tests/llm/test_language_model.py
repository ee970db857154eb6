import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feverline.llm import storage, word_counts
from feverline.llm.hidden_markov import (
    HiddenMarkovModel,
    expected_counts,
    initialise_model,
    log10_likelihoods,
)
from feverline.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words

SEQUENCES = [[0, 1], [3], [2, 2, 0, 1, 3], [1, 0, 3], [0, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])
MODEL = initialise_model(np.array([4, 3, 2, 1]), states=3, seed=1)


def enumerate_state_paths(sequence):
    for states in product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transition[transition] for transition in pairwise(states)
        )
        yield states, MODEL.start[states[0]] * transition_prob * MODEL.emission[
            states, sequence
        ].prod()


def expected_unigram_metrics(rows, is_held_out):
    tokenised_docs = [
        (doc_id, [*split_words(text, lower=True), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenised_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenised_docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_unigram_metrics(scored_rows, rows, is_held_out):
    def sort_key(row):
        return str(row[:5]), row[5]

    actual = sorted(map(tuple, scored_rows), key=sort_key)
    expected = sorted(expected_unigram_metrics(rows, is_held_out), key=sort_key)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert log10_likelihoods(MODEL, SYMBOLS, LENGTHS) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_weight_paths_by_posterior_probability():
    expected = HiddenMarkovModel(*map(np.zeros_like, MODEL))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for states, prob in enumerate_state_paths(sequence):
            expected.start[states[0]] += prob / likelihood
            for transition in pairwise(states):
                expected.transition[transition] += prob / likelihood
            np.add.at(expected.emission, (states, sequence), prob / likelihood)
    for actual_array, expected_array in zip(
        expected_counts(MODEL, SYMBOLS, LENGTHS), expected
    ):
        np.testing.assert_allclose(actual_array, expected_array, rtol=1e-5)


@pytest.mark.parametrize("everything_held_out", [False, True])
def test_counts_and_base_scores_on_edge_cases(spark, everything_held_out):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, n)) for n in range(20, 80))]
    held_out = F.lit(everything_held_out) | (F.col("doc_id") % 3 == 0)
    scored_rows = score_documents(
        documents(spark, rows), held_out, iterations=1
    ).collect()
    assert_unigram_metrics(
        scored_rows,
        rows,
        lambda n: everything_held_out or (n is not None and n % 3 == 0),
    )


def test_counts_are_independent_of_arrow_batch_size(spark, monkeypatch):
    monkeypatch.setitem(
        storage._WRITE_CONF_OVERRIDES,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        "1k",
    )
    rows = [(n, generate_text(n, n)) for n in range(120)]
    scored_rows = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 == 0, iterations=1
    ).collect()
    assert_unigram_metrics(scored_rows, rows, lambda n: n % 3 == 0)


def test_multilevel_exchange_gives_same_scores_as_direct_exchange(spark, monkeypatch):
    monkeypatch.setattr(word_counts, "_BLOCK_BYTES", 3000)
    rows = [*EDGE_CASE_ROWS[:10], *((n, generate_text(n, n)) for n in range(20, 120))]
    docs_df = documents(spark, rows)
    held_out = F.col("doc_id") % 3 == 0
    direct_scores = score_documents(docs_df, held_out, iterations=0).collect()

    exchange_calls = []
    original_exchange = word_counts._exchange
    monkeypatch.setattr(word_counts, "_TEAM_SIZE", 3)
    monkeypatch.setattr(
        word_counts,
        "_exchange",
        lambda *args: exchange_calls.append(args[1]) or original_exchange(*args),
    )
    multilevel_scores = score_documents(docs_df, held_out, iterations=0).collect()
    assert len(exchange_calls) >= 3
    assert_unigram_metrics(multilevel_scores, rows, lambda n: n % 3 == 0)
    assert sorted(multilevel_scores) == sorted(direct_scores)


def test_hmm_learns_topic_structure_that_unigram_model_misses(spark):
    rng = random.Random(0)
    topics = [[f"{topic}{n}" for n in range(30)] for topic in "abc"]
    sorted_words = [word for topic in topics for word in rng.choices(topic, k=60)]
    rows = [(n, " ".join(rng.choices(topics[n % 3], k=150))) for n in range(150)]
    rows += [
        (-1, " ".join(sorted_words)),
        (-2, " ".join(rng.sample(sorted_words, 180))),
    ]
    scores_by_id = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), F.col("doc_id") < 9
        ).collect()
    }
    assert all(
        scores_by_id[n].score > 0.9 * scores_by_id[n].base_score for n in range(9)
    )
    assert scores_by_id[-1].base_score == pytest.approx(scores_by_id[-2].base_score)
    assert scores_by_id[-1].score > scores_by_id[-2].score + 50


def test_empty_input_returns_no_scores(spark):
    assert (
        score_documents(documents(spark, []), F.lit(False), iterations=1).collect()
        == []
    )
