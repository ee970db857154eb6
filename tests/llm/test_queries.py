"""Test the queries and pipeline on sample data against the reference implementations in the other test modules."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feverline.llm import queries
from feverline.llm.storage import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    documents,
    apply_random_edits,
    split_words,
)
from tests.llm.test_language_model import assert_unigram_metrics
from tests.llm.test_mixing import assert_usage_meets_targets
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_quality import BASE_COLUMNS, expected_base_statistics
from tests.llm.test_repeated_spans import brute_force_repeated_spans
from tests.llm.test_tokens import BYTES, WORDS, reference_token_ids
from tests.sql_check import assert_same_table


def table(folder, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(small_data):
    return table(small_data, "documents", "doc_id", "text")


def test_packed_pieces(spark, small_data, texts):
    pieces = queries.packed_pieces(spark, small_data).collect()
    tokens_by_doc = {
        doc_id: [*reference_token_ids(BYTES, text), 0] for doc_id, text in texts
    }
    assert all(
        p.ids_crc32 == checksum(tokens_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        sum(map(len, tokens_by_doc.values()))
        == total_tokens
        > 0.97 * 1024 * len({piece.sequence_id for piece in pieces})
    )


def test_token_file_round_trip(spark, small_data, texts):
    tokens_by_doc = {
        doc_id: [*reference_token_ids(WORDS, text), 1] for doc_id, text in sorted(texts)
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = Counter(
        (doc_id, offset, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    )
    assert (
        collect_row_multiset(queries.token_file_round_trip(spark, small_data))
        == expected
    )


def test_near_duplicate_groups(spark, small_data, texts):
    assert collect_row_multiset(
        queries.near_duplicate_groups(spark, small_data)
    ) == brute_force_duplicate_groups(texts, 85)


def test_warc_round_trip(spark, small_data, tmp_path):
    sample = pq.read_table(f"{small_data}/pages.parquet")
    pages = pa.concat_tables(
        [
            sample,
            sample.set_column(0, "page_id", pc.negate(pc.add(sample["page_id"], 1)))[
                ::3
            ],
        ]
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_same_table(
        queries.warc_round_trip(spark, str(tmp_path)),
        pa.table(duckdb.sql(queries.WARC_RECORDS_SQL)),
    )


def test_repeated_passages(spark, small_data, texts):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeated_spans(
            texts, 400
        )
    )
    assert (
        collect_row_multiset(queries.repeated_passages(spark, small_data)) == expected
    )


def test_nearest_embeddings_recall(spark, small_data):
    vectors = dict(table(small_data, "embeddings", "vec_id", "embedding"))
    expected = {
        (query_id, vec_id, distance)
        for query_id, _, vec_id, distance in brute_force_knn(
            vectors, [n for n in vectors if n % 100 == 0], 10
        )
    }
    actual = collect_row_multiset(
        queries.nearest_embeddings(spark, small_data), "query_id", "vec_id", "score"
    )
    assert actual.total() == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_rule_verdicts(spark, sample_data):
    verdicts_df = queries.rule_verdicts(spark, sample_data)
    rows = table(sample_data, "documents", "doc_id", "text")
    assert collect_row_multiset(verdicts_df, *BASE_COLUMNS) == Counter(
        expected_base_statistics(*row) for row in rows
    )
    predictions = dict(verdicts_df.select("doc_id", "kept").collect())
    assert (
        np.mean(
            [
                predictions[doc_id] == quality
                for doc_id, quality in table(sample_data, "labels", "doc_id", "quality")
            ]
        )
        > 0.95
    )


def test_quality_scores_on_held_out_labels(spark, sample_data):
    scores_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_data).collect()
    }
    assert all(
        (row.held_out, row.predicted) == (fold(doc_id, 5) == 0, row.score >= 0.3)
        for doc_id, row in scores_by_id.items()
    )
    labels = table(sample_data, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                scores_by_id[doc_id].predicted == quality
                for doc_id, quality in labels
                if scores_by_id[doc_id].held_out
            ]
        )
        > 0.9
    )


def test_language_model_scores(spark, sample_data):
    scored_rows = queries.language_model_scores(spark, sample_data).collect()
    assert_unigram_metrics(
        scored_rows,
        table(sample_data, "documents", "doc_id", "text"),
        lambda doc_id: fold(doc_id, 7) == 2,
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_source_mix_usage(spark, small_data):
    rows = table(small_data, "documents", "doc_id", "text", "source")
    assert_usage_meets_targets(
        queries.source_mix_usage(spark, small_data).collect(), rows
    )


def test_each_pipeline_stage_takes_effect(spark, sample_data):
    quality_by_id = dict(table(sample_data, "labels", "doc_id", "quality"))
    rows = table(sample_data, "documents", "doc_id", "text")
    high_quality_texts = [
        text for doc_id, text in rows if quality_by_id.get(doc_id) and len(text) > 3000
    ]
    clean, duplicate, first, second, passage_source = (
        " ".join(split_words(text)[40:400]) for text in high_quality_texts[:5]
    )
    passage = " ".join(split_words(passage_source)[:51])
    # Document 106 is synthetic low-quality text.
    input_texts = [
        clean,
        duplicate,
        duplicate,
        apply_random_edits(duplicate, 0, 2),
        f"{first}\n{passage}",
        f"{passage}\t{second}",
    ]
    input_texts.append(clean.upper().replace(" ", "!! "))
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(
                (doc_id, text, f"source {doc_id % 2}")
                for doc_id, text in enumerate(input_texts, 100)
            ),
        ],
    )

    results = []
    for name, transform in corpus_pipeline.STAGES:
        results.append(
            stage(
                transform(spark, results[-1] if results else docs_df, sample_data), name
            )
        )
    assert all(result.columns == docs_df.columns for result in results[:-1])
    filtered, deduplicated, repeats_removed = (
        dict(
            result.filter("doc_id between 100 and 106")
            .select("doc_id", "text")
            .collect()
        )
        for result in results[:3]
    )
    assert sorted(filtered) == [100, 101, 102, 103, 104, 105]
    assert sorted(deduplicated) == [100, 101, 104, 105]
    assert repeats_removed == {
        100: clean,
        101: duplicate,
        104: f"{first}\n",
        105: f"\t{second}",
    }

    unmixed_texts, mixed_texts = (
        [row.text for row in result.collect()] for result in results[2:4]
    )
    assert sum(len(split_words(text)) for text in mixed_texts) == pytest.approx(
        sum(len(split_words(text)) for text in unmixed_texts), abs=2
    )
    assert sum(piece.length for piece in results[4].collect()) == sum(
        len(reference_token_ids(BYTES, text)) + 1 for text in mixed_texts
    )


def test_pipeline_runs_on_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
