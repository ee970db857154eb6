"""Tests for the tokenizer, token file storage and sequence packing."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import AddedToken, Tokenizer

from feverline.llm import stream_vbyte, tokenizer
from feverline.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)
from feverline.llm.queries import get_tokenizer_path
from feverline.llm.token_files import read_token_files, write_token_files
from feverline.llm.tokenizer import WordCachingEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    documents,
    generate_text,
)

BYTES, WORDS = "byte_bpe_50k", "word_bpe_49k"
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\x1c\x85\u00a0\u1680\u2003\u3000aAsé1'.<Σ\u0301\U0001f99f",
    "<|endoftext|>",
    " the",
    "'ll",
]
histograms = st.dictionaries(st.integers(1, 24), st.integers(0, 4), max_size=5)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> WordCachingEncoder:
    return WordCachingEncoder(Path(get_tokenizer_path(name)).read_text())


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 1000)
    small_cache_encoder = WordCachingEncoder(
        Path(get_tokenizer_path(BYTES)).read_text()
    )
    for text in (generate_text(1, 600), generate_text(2, 600), generate_text(1, 900)):
        assert small_cache_encoder.encode(pa.array([text.encode()]))[
            0
        ].tolist() == reference_token_ids(BYTES, text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_cached_word_is_not_reencoded_next_to_punctuation_or_newline(name, monkeypatch):
    fresh_encoder = WordCachingEncoder(Path(get_tokenizer_path(name)).read_text())
    text = "Rain rain.\nHeat heat, rain"
    fresh_encoder.encode(pa.array([b"Heat rain, heat.\nRain"]))
    monkeypatch.setattr(
        fresh_encoder, "_ids", lambda texts: pytest.fail(f"asked again for {texts}")
    )
    assert fresh_encoder.encode(pa.array([text.encode()]))[
        0
    ].tolist() == reference_token_ids(name, text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_letter_symbol_and_whitespace_combinations_match_reference(name):
    fragments = [*" \n\r\u00a0Ts1'.<é\u0338", "<|endoftext|>"]
    texts = list(map("".join, product(fragments, repeat=4)))
    ids, offsets = encoder(name).encode(pa.array([text.encode() for text in texts]))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize(
    "token",
    [None, AddedToken("a.\n", normalized=False), AddedToken("1", single_word=True)],
)
def test_encoding_matches_context_sensitive_tokenizer(token):
    custom_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    text = "a.\nb c11d (e)"
    if token is None:
        custom_tokenizer.pre_tokenizer.add_prefix_space = True
    else:
        custom_tokenizer.add_tokens([token])
    ids, _ = WordCachingEncoder(custom_tokenizer.to_str()).encode(
        pa.array([text.encode()])
    )
    assert ids.tolist() == custom_tokenizer.encode(text).ids


def test_encoding_batch_does_not_copy_word_cache():
    fresh_encoder = WordCachingEncoder(Path(get_tokenizer_path(WORDS)).read_text())
    text = generate_text(1, 5) + " unseen"
    fresh_encoder.encode(pa.array([generate_text(1, 30_000).encode()]))
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    assert fresh_encoder.encode(pa.array([text.encode()]))[
        0
    ].tolist() == reference_token_ids(WORDS, text)
    assert pa.default_memory_pool().total_bytes_allocated() - allocated_before < 50_000


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokenizer, "hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    fresh_encoder = WordCachingEncoder(Path(get_tokenizer_path(WORDS)).read_text())
    for text in (generate_text(1, 60), generate_text(2, 60), generate_text(1, 90)):
        assert fresh_encoder.encode(pa.array([text.encode()]))[
            0
        ].tolist() == reference_token_ids(WORDS, text)


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(library(BYTES).to_str()) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    ids, _ = WordCachingEncoder(json.dumps(config)).encode(pa.array([b"one two three"]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(json.dumps(config)).encode("one two three").ids
    )


@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1])
        | st.integers(0, 2**32 - 1)
    )
)
def test_stream_vbyte_round_trip_uses_minimal_bytes(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values
    assert (
        len(data)
        == sum(max(1, (value.bit_length() + 7) // 8) for value in values)
        + -len(values) % 4
    )


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32)
    )
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((1000 - n, generate_text(n, 40)) for n in range(60))]
    output_dir = tmp_path / "a b%20c"
    write_token_files(
        documents(spark, rows), get_tokenizer_path(WORDS), str(output_dir), end_id=1
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = Counter(
        (doc_id, (*reference_token_ids(WORDS, text), 1)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    counts = Counter(token for _, ids in expected.elements() for token in ids)
    assert unpack_token_ids((output_dir / "ranking.u32").read_bytes()) == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.svb"))
        < 1.5 * counts.total()
    )


def test_token_files_detect_corruption_and_reject_overwrite(spark, tmp_path):
    docs_df = documents(spark, [(1, "some words")])
    write_token_files(docs_df, get_tokenizer_path(WORDS), str(tmp_path), end_id=1)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, get_tokenizer_path(WORDS), str(tmp_path), end_id=1)
    [file] = tmp_path.glob("*.svb")
    # Simulate corruption by overwriting the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged frame"):
        read_token_files(spark, str(tmp_path)).collect()


@given(histograms, st.integers(0, 40))
def test_subset_sum_matches_brute_force_optimum(histogram, capacity):
    subset = solve_subset_sum(histogram, capacity)
    sums = (
        np.dot(list(histogram), counts)
        for counts in product(*(range(count + 1) for count in histogram.values()))
    )
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(histogram)


@given(st.dictionaries(st.integers(1, 24), st.integers(0, 10**12)))
def test_packing_plan_covers_all_chunks_with_bounded_pattern_count(histogram):
    plan = list(plan_sequences(histogram, 24))
    used = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 24
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == Counter(histogram) and len(plan) <= 4 * 24


def test_packing_places_each_token_once_with_bounded_padding(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, generate_text(n, n % 50)) for n in range(200)),
        *((400 + n, "a copy") for n in range(100)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(BYTES), capacity=96, end_id=0
    )
    chunks = packed_df.orderBy("offset").collect()

    tokenized_docs = [
        (doc_id, (*reference_token_ids(BYTES, text), 0)) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, start, len(ids), ids[start : start + 96])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 96)
    )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, tuple(unpack_token_ids(c.ids)))
            for c in chunks
        )
        == expected
    )

    sequences = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == len(sequences[chunk.sequence_id])
        assert (chunk.ids_crc32, chunk.length) == (
            zlib.crc32(chunk.ids),
            len(chunk.ids) // 4,
        )
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 96
    )
    assert len(sequences) <= sum(len(ids) for _, ids in tokenized_docs) // 96 + 3

    padded = {
        n: ids + [9] * (96 - len(ids)) * (len(ids).bit_count() > 1)
        for n, ids in sequences.items()
    }
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df, 96, pad_id=9).collect()
    } == padded

    repacked_df = pack_documents(
        documents(spark, rows[::-1]).repartition(2),
        get_tokenizer_path(BYTES),
        capacity=96,
    )
    assert collect_row_multiset(repacked_df.drop("ids")) == collect_row_multiset(
        packed_df.drop("ids")
    )


def test_packing_and_token_files_handle_empty_input(spark, tmp_path):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(BYTES)).collect() == []
    )
    write_token_files(
        documents(spark, []), get_tokenizer_path(WORDS), str(tmp_path), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
