"""On-disk format for tokenised corpora. Token ids are replaced by their frequency rank and encoded with Stream VByte.

A corpus folder contains::

    ranking.u32     the token id for each rank, most frequent first, as little-endian 32-bit integers
    part-*.svb      frames of whole documents; sorting the files by name gives ascending doc_id order
    frames/         a Parquet index of the frames, written last: a corpus without it is incomplete

A frame is a ``_HEADER_FORMAT`` header, followed by one ``_DOCUMENT_DTYPE`` entry per document, the control bytes and
the data bytes.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.llm import stream_vbyte
from feverline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_single_row_batches,
)
from feverline.llm.frames import text_bytes, with_running_total
from feverline.llm.storage import Scratch
from feverline.llm.tokenizer import encode_documents, broadcast_tokenizer
from feverline.sources import files
from feverline.sources.parquet import read_table, write_table
from feverline.sources.task_files import create_file, open_file

_MAGIC = b"SVB1"
# Magic bytes, document count, token count, and the CRC-32 of the rest of the frame.
_HEADER_FORMAT = "<4sIQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("lacks_id", "?")])
_FRAMES_PER_TASK = 16

_RAW_FRAMES_SCHEMA = "part int, number int, documents binary, ids binary, tally array<struct<id: long, count: long>>"
_INDEX_SCHEMA = (
    "part int, number int, file string, offset long, size long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int
) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write them to ``folder``, which must not contain any files.

    Each document is terminated with ``end_id``, so null or empty text produces only that id. Every row is written:
    null ids sort last, and rows with the same id are ordered by a hash of their text. Ties in token frequency are
    broken by token id. Other columns are ignored, and empty input produces a corpus with no documents.
    """
    spark = docs.sparkSession
    folder = files.make_empty_folder(spark, folder)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes("text").alias("text"))
    tokenise = partial(
        _tokenise, tokenizer=broadcast_tokenizer(spark, tokenizer_path), end_id=end_id
    )

    with Scratch(spark, "token-files") as scratch:
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        frames = scratch.stage(
            sorted_texts.mapInArrow(tokenise, _RAW_FRAMES_SCHEMA), "frames"
        )

        token_counts = (
            frames.select(F.inline("tally")).groupBy("id").agg(F.sum("count")).collect()
        )
        ranking = np.array(
            [
                token_id
                for token_id, _ in sorted(
                    token_counts, key=lambda row: (-row[1], row[0])
                )
            ],
            "<u4",
        )
        with create_file(f"{folder}/ranking.u32") as stream:
            stream.write(ranking.tobytes())

        frame_metadata = frames.drop("tally").mapInArrow(
            partial(_write_frames, folder=folder, ranking=ranking), _INDEX_SCHEMA
        )
        index = scratch.stage(frame_metadata, "index")
        index = with_running_total(
            index, "start", F.col("n_tokens"), [], F.col("part"), ["number"]
        )
        write_table(index.drop("part", "number"), f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tokenised corpus as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token offset in the corpus, and ``ids`` holds little-endian 32-bit integers. A corrupt frame fails
    the query.
    """
    folder = files.qualify_path(spark, folder)
    index = read_table(spark, f"{folder}/frames")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _FRAMES_PER_TASK
    )
    return index.repartition(n_partitions).mapInArrow(
        partial(_read_frames, folder=folder), _DOCUMENTS_SCHEMA
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for frame_number, (doc_ids, token_ids, lengths) in enumerate(
        encode_documents(batches, tokenizer, end_id)
    ):
        doc_fields = [
            np.asarray(doc_ids.fill_null(0)),
            lengths,
            np.asarray(doc_ids.is_null()),
        ]
        counts = np.bincount(token_ids)
        distinct_ids = np.flatnonzero(counts)
        token_counts = pa.StructArray.from_arrays(
            [distinct_ids, counts[distinct_ids]], ["id", "count"]
        )
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "number": pa.array([frame_number], pa.int32()),
                "documents": [
                    np.rec.fromarrays(doc_fields, dtype=_DOCUMENT_DTYPE).tobytes()
                ],
                "ids": [token_ids.tobytes()],
                "tally": pa.ListArray.from_arrays([0, len(token_counts)], token_counts),
            }
        )


def _write_frames(
    batches: Iterator[pa.RecordBatch], folder: str, ranking: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Write each run of consecutive frames to a file named after its first frame, and yield the index rows."""
    rank_by_id = np.zeros(int(ranking.max(initial=0)) + 1, np.uint32)
    rank_by_id[ranking] = np.arange(len(ranking))
    frames = (row.to_pylist()[0] for row in iter_single_row_batches(batches))
    for (partition_id, _), run in groupby(
        enumerate(frames), lambda item: (item[1]["part"], item[1]["number"] - item[0])
    ):
        first = next(run)
        file_name = f"part-{partition_id:08d}-{first[1]['number']:08d}.svb"
        frame_numbers = []
        sizes = []
        token_counts = []
        with create_file(f"{folder}/{file_name}") as stream:
            for _, frame in chain([first], run):
                ranks = rank_by_id.take(np.frombuffer(frame["ids"], "<u4"))
                sizes.append(stream.write(_encode_frame(frame["documents"], ranks)))
                frame_numbers.append(frame["number"])
                token_counts.append(len(ranks))
        yield pa.record_batch(
            {
                "part": np.full(len(sizes), partition_id, np.int32),
                "number": np.array(frame_numbers, np.int32),
                "file": [file_name] * len(sizes),
                "offset": lengths_to_offsets(sizes)[:-1],
                "size": sizes,
                "n_tokens": token_counts,
            }
        )


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{folder}/ranking.u32") as file:
        ranking = np.frombuffer(file.read(), "<u4")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            decoded = _decode_frame(file.read_at(entry["size"], entry["offset"]))
        if decoded is None:
            raise ValueError(
                f"damaged frame at byte {entry['offset']} of {folder}/{entry['file']}"
            )
        doc_metadata, ranks = decoded
        offsets = lengths_to_offsets(doc_metadata["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_metadata["doc_id"].copy(), mask=doc_metadata["lacks_id"].copy()
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ranking.take(ranks), offsets),
            }
        )


def _encode_frame(doc_metadata: bytes, ranks: np.ndarray) -> bytes:
    body = b"".join([doc_metadata, *stream_vbyte.encode(ranks)])
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(doc_metadata) // _DOCUMENT_DTYPE.itemsize,
            len(ranks),
            zlib.crc32(body),
        )
        + body
    )


def _decode_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray] | None:
    if len(frame) < _HEADER_BYTES:
        return None
    magic, n_documents, n_tokens, checksum = struct.unpack_from(_HEADER_FORMAT, frame)
    body = np.frombuffer(frame, np.uint8, offset=_HEADER_BYTES)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        return None
    doc_metadata, control, data = np.split(
        body, np.cumsum([n_documents * _DOCUMENT_DTYPE.itemsize, -(-n_tokens // 4)])
    )
    return doc_metadata.view(_DOCUMENT_DTYPE), stream_vbyte.decode(
        control, data, n_tokens
    )
