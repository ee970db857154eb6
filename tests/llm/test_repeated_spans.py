import os
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feverline.llm import repeated_spans
from feverline.llm.arrays import lengths_to_offsets
from feverline.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeated_windows,
    build_suffix_array,
)
from feverline.llm.minimizers import split_into_segments
from feverline.llm.repeated_spans import find_repeats, remove_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_multiset,
    documents,
    generate_text,
)

strings = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


def to_buffer_and_offsets(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


def count_windows(texts, length):
    return Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )


def brute_force_repeated_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = count_windows(texts, length)
    result = Counter()
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(
                range(len(text)), repeat_mask.tolist().__getitem__
            )
            if is_repeated
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        result[
            doc_id,
            len(text),
            tuple((run[0], run[-1] + 1) for run in runs),
            retained_bytes,
        ] += 1
    return result


def collect_span_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def assert_segments_route_every_repeat(texts, length, slack):
    occurrences_by_window = defaultdict(list)
    start_counts = Counter()
    for segment_index, (text_index, start, end, anchor, has_repeats) in enumerate(
        zip(*split_into_segments(*to_buffer_and_offsets(texts), length, slack))
    ):
        assert length <= end - start <= length + slack
        for pos in range(start, end - length + 1):
            occurrences_by_window[texts[text_index][pos : pos + length]].append(
                (anchor, segment_index, has_repeats)
            )
            start_counts[text_index, pos] += 1
    assert start_counts == Counter(
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    )
    for occurrences in occurrences_by_window.values():
        assert len({anchor for anchor, *_ in occurrences}) == 1
        assert all(
            has_repeats
            for (*_, has_repeats), count in Counter(occurrences).items()
            if count > 1
        )


@settings(deadline=None, max_examples=300)
@given(strings, st.integers(1, 12))
def test_suffix_array_and_capped_lcp_array_match_brute_force(texts, limit):
    text = [
        symbol
        for sentinel, part in enumerate(texts)
        for symbol in [*(byte + len(texts) for byte in part), sentinel]
    ]
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert build_suffix_array(np.array(text)).tolist() == suffix_array
    expected = [
        min(limit, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(
        np.array(text)[np.array(suffix_array) - 1], len(texts), limit
    ).tolist() == [0, *expected, 0]


@settings(deadline=None, max_examples=200)
@given(strings, st.integers(1, 8))
def test_repeated_windows_account_for_string_copy_counts(texts, length):
    counts = count_windows([*texts, texts[0]], length)
    copy_counts = np.array([2] + [1] * (len(texts) - 1))
    expected = [
        counts[text[pos : pos + length]] > 1
        for text in texts
        for pos in range(len(text))
    ]
    assert (
        find_repeated_windows(
            *to_buffer_and_offsets(texts), copy_counts, length
        ).tolist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(strings, st.integers(1, 6), st.integers(0, 8))
def test_equal_windows_get_equal_anchors(texts, anchor_length, slack):
    assert_segments_route_every_repeat(texts, anchor_length + slack, slack)


def test_anchors_are_consistent_across_chunks_of_long_text():
    rng = random.Random(0)
    assert_segments_route_every_repeat(
        [bytes(rng.choices(b"ab", k=size)) for size in (32_770, 5, 40_000)], 12, 8
    )


@pytest.mark.parametrize("anchor_bytes", [1 << 18, 1500])
def test_spans_match_brute_force(spark, anchor_bytes):
    passage = generate_text(20, 110)
    digits = "".join(random.Random(1).choices("0123456789", k=799))
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                100 + n,
                f"{generate_text(100 + n, 70)} {passage} {generate_text(200 + n, 70)}",
            )
            for n in range(40)
        ),
        *(
            (200 + n, f"{delimiter}{digits[:400]}{delimiter}{digits[400:]}{delimiter}")
            for n, delimiter in enumerate("<>")
        ),
        (300, f"{generate_text(21, 80)} and again {generate_text(21, 80)}"),
        (301, "ab" * 201),
        (302, "cd" * 200 + "c"),
        (303, generate_text(22, 100)),
        (304, generate_text(22, 100)[:300]),
        (305, generate_text(22, 100)[300:]),
    ]
    actual = collect_span_results(
        find_repeats(documents(spark, rows), 400, anchor_bytes)
    )
    assert actual == brute_force_repeated_spans(rows, 400)
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_id[doc_id] for doc_id in (200, 301, 302, 303)] == [
        ((1, 401),),
        ((0, 402),),
        (),
        (),
    ]


def test_hot_segment_occurrences_each_join_to_one_spans_row(spark, monkeypatch):
    original_join = repeated_spans.salted_join
    rows_per_segment = set()

    def join_spy(occurrences_df, spans_df, join_key, *args):
        rows_per_segment.update(
            count for _, count in spans_df.groupBy(join_key).count().collect()
        )
        return original_join(occurrences_df, spans_df, join_key, *args)

    monkeypatch.setattr(repeated_spans, "salted_join", join_spy)
    rows = [
        (
            n,
            f"{generate_text(100 + n, 70)} {generate_text(20, 110)} {generate_text(200 + n, 70)}",
        )
        for n in range(40)
    ]
    assert collect_span_results(
        find_repeats(documents(spark, rows), 400, 18_000)
    ) == brute_force_repeated_spans(rows, 400)
    assert rows_per_segment == {1}


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    # In UTF-8, é and è share their first byte, and é and ũ share their last byte.
    rows = [
        (1, "aé-shared part-éb"),
        (2, "cũ-shared part-èd"),
        (3, None),
        (4, "\ufffd clean"),
        (5, "-shared part-"),
    ]
    expected = [(1, "ab"), (2, "cd"), (3, None), (4, "\ufffd clean"), (5, "")]
    assert collect_row_multiset(remove_repeats(documents(spark, rows), 10)) == Counter(
        (*row, None, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, [])).collect() == []
