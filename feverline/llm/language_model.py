"""Text scoring with a hidden Markov language model trained on the corpus itself.

Each hidden state emits a word class, and the class emits a word according to its add-one smoothed count. This keeps
the model size fixed while giving every word in the corpus its own probability. Each suffix class has one extra
outcome, with count 0, for out-of-vocabulary words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_single_row_batches,
)
from feverline.llm.hidden_markov import (
    HiddenMarkovModel,
    expected_counts,
    initialise_model,
    log10_likelihoods,
    reestimate,
)
from feverline.llm.storage import Scratch, stage
from feverline.llm.word_counts import (
    WORD_CLASS_COUNT,
    SUFFIX_CLASS_COUNT,
    count_words,
    decode_counted_block,
)

_CLASSIFIED_SCHEMA = """doc_id array<long>, held_out array<boolean>, n_tokens array<long>, n_known array<long>,
    base_score array<double>, within_classes array<double>, classes binary"""
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 8,
    iterations: int = 6,
    training_span: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Train on the ``doc_id`` and ``text`` rows that are not ``held_out``, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is added. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the log10 probability of the whole text
    under an add-one smoothed unigram model (``base_score``) and under the HMM (``score``). Each of the Baum-Welch
    ``iterations`` covers all training tokens and restarts the chain every ``training_span`` tokens; scoring never
    restarts it.

    Null or empty text yields only the end token, and a null ``held_out`` is treated as false. Duplicate rows are
    counted and scored individually, regardless of id. With no training rows, every token is out of vocabulary. Other
    columns are ignored, and empty input returns no rows.
    """
    with Scratch(docs.sparkSession, "language-model") as scratch:
        corpus = count_words(docs, held_out, scratch)
        masses = corpus.masses + (np.arange(WORD_CLASS_COUNT) < SUFFIX_CLASS_COUNT)
        classify = partial(
            _assign_word_classes,
            masses=masses,
            unigram_mass=int(corpus.masses.sum()) + 1,
        )
        blocks = stage(
            corpus.blocks.mapInArrow(classify, _CLASSIFIED_SCHEMA), "word-classes"
        )

    model = initialise_model(masses, n_states, seed)
    for _ in range(iterations):
        model = reestimate(
            _aggregate_expected_counts(blocks, model, training_span), masses
        )

    scores = blocks.mapInArrow(partial(_score_blocks, model=model), _SCORES_SCHEMA)
    train_tokens = F.lit(corpus.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _aggregate_expected_counts(
    blocks: DataFrame, model: HiddenMarkovModel, span: int
) -> HiddenMarkovModel:
    """Sum the expected counts across partitions. Only one value per parameter is collected to the driver."""
    compute_counts = partial(_compute_partition_counts, model=model, span=span)
    partition_counts = blocks.select("held_out", "n_tokens", "classes").mapInArrow(
        compute_counts, "parameter long, count double"
    )
    totals = (
        partition_counts.groupBy("parameter")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    offsets = lengths_to_offsets([values.size for values in model])
    counts = np.zeros(offsets[-1])
    counts[totals["parameter"].to_numpy()] = totals["count"].to_numpy()
    return HiddenMarkovModel(
        *(
            part.reshape(values.shape)
            for part, values in zip(np.split(counts, offsets[1:-1]), model)
        )
    )


def _assign_word_classes(
    batches: Iterator[pa.RecordBatch], masses: np.ndarray, unigram_mass: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_single_row_batches(batches):
        codes, counts, classes = decode_counted_block(block)
        doc_starts = lengths_to_offsets(_get_block_array(block, "n_tokens"))[:-1]
        word_metrics = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10((counts + 1) / unigram_mass),
            "within_classes": np.log10((counts + 1) / masses[classes]),
        }
        yield pa.record_batch(
            {
                **{name: block[name] for name in ("doc_id", "held_out", "n_tokens")},
                **{
                    name: [np.add.reduceat(values[codes], doc_starts)]
                    for name, values in word_metrics.items()
                },
                "classes": [classes[codes].tobytes()],
            }
        )


def _compute_partition_counts(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel, span: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(sum(values.size for values in model))
    for block in iter_single_row_batches(batches):
        is_training = ~_get_block_array(block, "held_out")
        lengths = _get_block_array(block, "n_tokens")
        if is_training.any():
            classes, lengths = (
                _get_token_classes(block)[np.repeat(is_training, lengths)],
                lengths[is_training],
            )
            n_spans = -(-lengths // span)
            span_lengths = np.minimum(
                np.repeat(lengths, n_spans)
                - span * concat_ranges(np.zeros_like(n_spans), n_spans),
                span,
            )
            totals += np.concatenate(
                [
                    counts.ravel()
                    for counts in expected_counts(model, classes, span_lengths)
                ]
            )
    nonzero_idx = np.flatnonzero(totals)
    yield pa.record_batch({"parameter": nonzero_idx, "count": totals[nonzero_idx]})


def _score_blocks(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel
) -> Iterator[pa.RecordBatch]:
    for block in iter_single_row_batches(batches):
        class_scores = log10_likelihoods(
            model, _get_token_classes(block), _get_block_array(block, "n_tokens")
        )
        columns = {
            name: block[name].flatten()
            for name in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")
        }
        yield pa.record_batch(
            {
                **columns,
                "score": class_scores + _get_block_array(block, "within_classes"),
            }
        )


def _get_block_array(block: pa.RecordBatch, name: str) -> np.ndarray:
    return np.asarray(block[name].flatten())


def _get_token_classes(block: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(block["classes"][0].as_buffer(), "<u2")
