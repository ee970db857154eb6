"""Tests for text statistics, learned rules and the compression classifier. All low-quality text is synthetic."""

import base64
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feverline.llm.compression_classifier import train_classifier
from feverline.llm.quality_rules import apply_quality_rules, learn_decision_list
from feverline.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    documents,
    make_labels_df,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labelled_texts(count):
    """Yield (doc_id, text, quality) rows. Every fourth text is low quality: uppercase or symbol-heavy."""
    for n in range(count):
        text = generate_text(n, 40 + n % 90)
        yield n, {0: text.upper(), 4: text.replace(" ", "### ")}.get(n % 8, text), int(
            n % 4 > 0
        )


def test_base_statistics_on_edge_cases_without_labels(spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a\n\na\n \n \na\r\na \na\n#*$%&|<>"),
        (21, "x " * 8),
        (22, "x " * 9),
        (23, f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}"),
        (24, f"{generate_text(1, 9)} {generate_text(2, 41)} {generate_text(1, 9)}"),
        (25, "again and " * 20_000),
        *((100 + n, "".join(rng.choices(["a ", "b ", "b\n"], k=n))) for n in range(80)),
    ]
    result_df = apply_quality_rules(documents(spark, rows), make_labels_df(spark, []))
    assert collect_row_multiset(result_df, *BASE_COLUMNS) == Counter(
        expected_base_statistics(*row) for row in rows
    )
    assert set(collect_row_multiset(result_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_learned_rules_classify_unlabelled_documents(spark):
    rows = list(make_labelled_texts(300))
    labels = [(doc_id, quality) for doc_id, _, quality in rows[:150]] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    result_df = apply_quality_rules(
        documents(spark, [row[:2] for row in rows]), make_labels_df(spark, labels)
    )
    assert collect_row_multiset(result_df, "doc_id", "kept") == Counter(
        (doc_id, quality == 1) for doc_id, _, quality in rows
    )


def test_decision_list_learns_conjunctions_and_prunes_noise(spark):
    x, y, z, noise = (
        F.pmod(F.xxhash64("id", F.lit(n)), F.lit(1000)) / 1000 for n in range(4)
    )
    true_label = ((x > 0.7) & (y < 0.4)) | (z < 0.1)
    examples_df = spark.range(4000).withColumns(
        {"x": x, "y": y, "z": z, "bad": true_label != (noise < 0.03)}
    )
    model = learn_decision_list(examples_df.filter("id < 3000"), ["x", "y", "z"], "bad")
    assert (
        examples_df.filter("id >= 3000")
        .filter(model.rejected_by().isNotNull() != true_label)
        .count()
        < 30
    )
    assert len(model.rules) <= 5 and any(
        {"x", "y"} <= {condition.feature for condition in rule} for rule in model.rules
    )


def test_statistics_split_text_once_without_python_udfs_or_shuffles(spark, sample_data):
    statistics_df = text_statistics(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    plan = statistics_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all(coalesce(text") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_classifier_separates_unseen_texts_of_any_length(spark):
    rows = list(make_labelled_texts(500))
    long_text = generate_text(0, 30_000)
    held_out_rows = [
        *rows[300:],
        (600, long_text, 1),
        (601, f"{generate_text(1, 1000)} {long_text.upper()}", 0),
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, quality) for doc_id, _, quality in rows[:300]]
        + [(1, 1), (2, None), (None, 0), (999, 0)],
    )
    docs_df = documents(spark, [row[:2] for row in [*rows, rows[3]]])
    model = train_classifier(docs_df, labels_df, examples_per_label=100)

    scores = dict(
        documents(spark, [row[:2] for row in held_out_rows])
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert {doc_id: int(score >= 0.3) for doc_id, score in scores.items()} == {
        doc_id: quality for doc_id, _, quality in held_out_rows
    }
    assert np.mean(list(scores.values())) == pytest.approx(0.75, abs=0.03)
    assert (
        train_classifier(docs_df.repartition(2), labels_df, examples_per_label=100)
        == model
    )


def test_classifier_rejects_text_with_no_compression_gain_from_either_dictionary(spark):
    def make_repetitive_text(seed):
        return "".join(
            f"{word} " * (20 + seed % 50) for word in generate_text(seed, 3).split()
        )

    rows = [
        (
            (doc_id, make_repetitive_text(doc_id), 0)
            if doc_id % 8 == 1
            else (doc_id, text, quality)
        )
        for doc_id, text, quality in make_labelled_texts(500)
    ]
    rows.append((500, base64.b64encode(random.Random(0).randbytes(3000)).decode(), 0))
    docs_df = documents(spark, [row[:2] for row in rows])
    model = train_classifier(
        docs_df,
        make_labels_df(spark, [(doc_id, quality) for doc_id, _, quality in rows[:300]]),
    )
    predictions_df = docs_df.filter("doc_id >= 300").select(
        "doc_id", model.score("text") >= 0.3
    )
    assert dict(predictions_df.collect()) == {
        doc_id: quality == 1 for doc_id, _, quality in rows[300:]
    }


@pytest.mark.parametrize(
    "known, expected",
    [([], 0.5), ([(1, 1), (4, 1), (7, 1)], 0.8), ([(2, 0), (8, 1)], None)],
)
def test_classifier_scores_edge_cases_with_minimal_training_data(
    spark, known, expected
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = train_classifier(docs_df, make_labels_df(spark, known))
    scores = [score for (score,) in docs_df.select(model.score("text")).collect()]
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and scores[0] == scores[1]
        and all(0 <= score <= 1 for score in scores)
    )
    assert expected is None or scores == pytest.approx([expected] * len(scores))


def test_empty_input_returns_no_predictions(spark):
    docs_df = documents(spark, [])
    labels_df = make_labels_df(spark, [(1, 0)])
    assert apply_quality_rules(docs_df, labels_df).collect() == []
    assert (
        docs_df.select(train_classifier(docs_df, labels_df).score("text")).collect()
        == []
    )
