import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from feverline.llm.warc import read_warc, write_warc
from feverline.llm.warc_format import WarcReader, format_record
from tests.llm.corpus import (
    collect_row_multiset,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, level: int = 6) -> bytes:
    return format_record({"WARC-Type": "resource"}, block, level)


def read_blocks_by_range(content: bytes, split_bytes: int) -> list[bytes]:
    reader = WarcReader(pa.BufferReader(content), "test")
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for record in reader.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 50, 10_000])
def test_each_record_belongs_to_exactly_one_range(split):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"WARC/1.1\r\n"),
        make_warc_record(b"nested") * 2,
        b"last",
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_warc_record(block, level=0) for block in blocks), split
        )
        == blocks
    )


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(0)
    blocks = [
        b"first",
        b"".join(make_warc_record(rng.randbytes(3000)) for _ in range(60)),
        rng.randbytes(1_200_000),
        b"last",
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_warc_record(block, level=0) for block in blocks), 50_000
        )
        == blocks
    )


@pytest.mark.parametrize("split", [70, 400, 10_000])
def test_corrupt_record_raises_error(split):
    members = [make_warc_record(generate_text(n, 30).encode()) for n in range(8)]
    # Simulate corruption: an invalid gzip magic number, a modified byte and a truncated member.
    for corrupted in (
        b"??" + members[4][2:],
        members[4][:40] + b"?" + members[4][41:],
        members[4][:-9],
    ):
        for trailing_members in (members[5:], []):
            with pytest.raises(ValueError, match="damaged"):
                read_blocks_by_range(
                    b"".join([*members[:4], corrupted, *trailing_members]), split
                )


def test_pages_round_trip_with_revisits(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    huge = generate_text(0, 200_000)
    # The URLs are synthetic.
    rows = [
        *((n, f"https://example.org/{n}", large) for n in range(60, 10, -1)),
        (11, "https://example.org/11", large),
        (None, None, large),
        (None, None, "y" * 200),
        (1, "https://example.org/\r\nWARC-Type: revisit", small),
        (2, "", small),
        (3, None, None),
        (4, "https://example.org/ü", ""),
        (-(2**63), "https://example.org/huge", huge),
        (6, "https://example.org/6", "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    output_dir = tmp_path / "a b"
    manifest_df = write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
        str(output_dir),
    )
    records_df = read_warc(spark, str(output_dir), split_bytes=3000)

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 11
        metadata = (
            page_id,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
        )
        return (
            (*metadata, "revisit", 11, None)
            if is_revisit
            else (*metadata, "response", None, payload)
        )

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page",
        "payload",
    )
    assert collect_row_multiset(records_df, *columns) == Counter(
        make_expected_row(page_id, html) for page_id, _, html in rows
    )
    by_id = {row.page_id: row for row in records_df.drop("payload").collect()}
    assert by_id[12].refers_to_record == by_id[11].record_id
    assert [by_id[n].url for n in (1, 3, 4)] == [
        "https://example.org/%0D%0AWARC-Type: revisit",
        None,
        rows[-3][1],
    ]
    assert sum(row.records for row in manifest_df.collect()) == len(rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert (
        write_warc(
            spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
