"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

Texts are compressed in chunks, because a dictionary stops helping once the preceding text provides better context.
Neither dictionary helps with noise or highly repetitive text, so calibration also accounts for how far a text's
compression ratio deviates from the typical ratio of good text.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feverline.llm.frames import text_bytes
from feverline.llm.storage import Scratch

_CHUNK_BYTES = 2048
_CHUNKS_PER_EXAMPLE = 4
_LEVEL = 3
_FOLDS = 4

# Compression dictionaries trained on bad and good text, in that order.
Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """Two compression dictionaries and a logistic model that converts the margin between them to a probability.

    ``usual_ratio`` is the median compression ratio of the good examples, and ``curve`` holds the logistic coefficients.
    """

    dictionaries: Dictionaries
    usual_ratio: float
    curve: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty text gets the intercept-only score."""

        def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _build_compressors(self.dictionaries)
            for texts in batches:
                sizes = np.array(
                    [
                        _measure_compressed_sizes(text.as_py(), compressors)
                        for text in texts
                    ],
                    np.float64,
                ).reshape(-1, 3)
                yield pa.array(
                    _sigmoid(
                        _build_calibration_features(sizes, self.usual_ratio)
                        @ self.curve
                    )
                )

        return F.arrow_udf(probabilities, "double")(text_bytes(text))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 3000,
    dictionary_bytes: int = 110 << 10,
) -> CompressionClassifier:
    """Train a classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Up to ``examples_per_label`` documents per label are sampled by a hash of their id. Each contributes up to four
    evenly spaced chunks to dictionary training. The logistic model is fitted to the out-of-fold margins of the full
    texts, with sample weights that restore the original class distribution.

    Null labels and ids are ignored, an id with both labels is treated as bad, and an id with several texts uses the
    first in byte order. With only one class, every text scores close to that label; with no labels, the score is 0.5.
    """
    with Scratch(docs.sparkSession, "classifier") as scratch:
        valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        valid_labels = scratch.stage(
            valid_labels.groupBy("doc_id").agg(
                F.min("quality").cast("int").alias("label")
            ),
            "labels",
        )
        label_counts = dict(valid_labels.groupBy("label").count().collect())

        hash_order = F.xxhash64("doc_id"), "doc_id"
        bad_ids, good_ids = (
            valid_labels.filter(F.col("label") == label)
            .orderBy(*hash_order)
            .limit(examples_per_label)
            for label in (0, 1)
        )
        sampled_docs = docs.select("doc_id", text_bytes("text").alias("text")).join(
            F.broadcast(bad_ids.union(good_ids)), "doc_id"
        )
        examples = sampled_docs.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        examples = scratch.stage(
            examples.withColumn("fold", F.pmod(F.hash("text"), F.lit(_FOLDS))),
            "examples",
        )

        chunk_rows = examples.mapInArrow(
            _sample_chunks, "label int, fold int, chunk binary"
        ).collect()
        chunk_rows.sort(key=lambda row: (zlib.crc32(row.chunk), row))
        out_of_fold_dicts = [
            _train_dictionaries(
                [row for row in chunk_rows if row.fold != fold], dictionary_bytes
            )
            for fold in range(_FOLDS)
        ]
        size_rows = examples.mapInArrow(
            partial(_measure_out_of_fold_sizes, blind=out_of_fold_dicts),
            "label int, sizes array<long>",
        ).collect()
    calibration_data = np.array(
        sorted([row.label, *row.sizes] for row in size_rows), np.float64
    ).reshape(-1, 4)
    median_ratio, coefficients = _calibrate(
        calibration_data[:, 0], calibration_data[:, 1:], label_counts
    )
    return CompressionClassifier(
        _train_dictionaries(chunk_rows, dictionary_bytes), median_ratio, coefficients
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized chunks of at most ``_CHUNK_BYTES``."""
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[i * len(text) // num_chunks : (i + 1) * len(text) // num_chunks]
        for i in range(num_chunks)
    ]


def _build_compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        for dictionary in dictionaries
    ]


def _measure_compressed_sizes(
    text: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> tuple[int, int, int]:
    """Return the raw size of a text and its compressed sizes under the bad and good dictionaries, in bytes."""
    chunks = _split_into_chunks(text)
    bad_size, good_size = (
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    )
    return len(text), bad_size, good_size


def _compute_compression_ratios(sizes: np.ndarray) -> np.ndarray:
    return sizes[:, 1:].min(axis=1) / np.maximum(sizes[:, 0], 1)


def _build_calibration_features(sizes: np.ndarray, median_ratio: float) -> np.ndarray:
    """Build the feature matrix for the logistic model.

    The margin is the number of bytes the good dictionary saves over the bad one, per input byte. Measurements of short
    texts are mostly noise, so they are down-weighted.
    """
    raw_size, bad_size, good_size = sizes.T
    margin = (bad_size - good_size) / np.maximum(raw_size, 1)
    length_weight = np.sqrt(raw_size / (raw_size + _CHUNK_BYTES))
    squared_deviation = np.square(
        length_weight * (_compute_compression_ratios(sizes) - median_ratio)
    )
    return np.stack(
        [
            length_weight * margin,
            squared_deviation,
            length_weight,
            np.ones_like(length_weight),
        ],
        axis=1,
    )


def _sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, batch_chunks = [], []
        for row_index, text in enumerate(batch["text"]):
            chunks = _split_into_chunks(text.as_py())
            sampled_chunks = chunks[:: max(1, -(-len(chunks) // _CHUNKS_PER_EXAMPLE))]
            row_indices += [row_index] * len(sampled_chunks)
            batch_chunks += sampled_chunks
        chunk_metadata = batch.select(["label", "fold"]).take(
            np.array(row_indices, np.int64)
        )
        yield chunk_metadata.append_column("chunk", pa.array(batch_chunks, pa.binary()))


def _train_dictionaries(
    chunk_rows: Sequence[Row], dictionary_bytes: int
) -> Dictionaries:
    def train(samples: list[bytes]) -> bytes:
        try:
            return zstandard.train_dictionary(
                dictionary_bytes, samples, k=256, d=6, level=_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Too little data to train a dictionary, so fall back to the concatenated samples.
            return b"".join(samples)[:dictionary_bytes]

    bad_dict, good_dict = (
        train([bytes(row.chunk) for row in chunk_rows if row.label == label])
        for label in (0, 1)
    )
    return bad_dict, good_dict


def _measure_out_of_fold_sizes(
    batches: Iterator[pa.RecordBatch], blind: Sequence[Dictionaries]
) -> Iterator[pa.RecordBatch]:
    compressors = [_build_compressors(dictionaries) for dictionaries in blind]
    for batch in batches:
        sizes = [
            _measure_compressed_sizes(text.as_py(), compressors[fold.as_py()])
            for text, fold in zip(batch["text"], batch["fold"])
        ]
        yield pa.record_batch(
            {"label": batch["label"], "sizes": pa.array(sizes, pa.list_(pa.int64()))}
        )


def _calibrate(
    labels: np.ndarray, sizes: np.ndarray, label_counts: dict[int, int]
) -> tuple[float, tuple[float, ...]]:
    """Return the median compression ratio of the good examples and the fitted logistic coefficients.

    Uses Platt scaling with damped Newton steps. Label smoothing keeps the coefficients finite on separable data.
    """
    num_good = np.sum(labels == 1)
    num_bad = np.sum(labels == 0)
    if not num_good or not num_bad:
        return 0.0, (0.0, 0.0, 0.0, float(np.log((num_good + 1) / (num_bad + 1))))
    median_ratio = float(np.median(_compute_compression_ratios(sizes[labels == 1])))
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    weights = np.where(
        labels == 1, label_counts[1] / num_good, label_counts[0] / num_bad
    )
    features = _build_calibration_features(sizes, median_ratio)

    def compute_log_loss(coefficients: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        predictions = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (weights * predictions * (1 - predictions))[:, None]
        )
        newton_step = (
            np.linalg.pinv(hessian) @ features.T @ (weights * (predictions - targets))
        )
        coefficients = min(
            (
                coefficients - step_size * newton_step
                for step_size in (0, 1, 1 / 4, 1 / 16, 1 / 64)
            ),
            key=compute_log_loss,
        )
    return median_ratio, tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
