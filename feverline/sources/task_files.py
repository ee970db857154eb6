"""Files that tasks read or write themselves, through Arrow's file systems (local, HDFS, S3, GCS and Azure)."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Tasks receive this code with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file. It appears only when complete, and a repeated task replaces it."""
    system, location = _resolve_arrow_path(path)
    draft = posixpath.join(posixpath.dirname(location), f"_draft-{uuid.uuid4().hex}")
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, location)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    system, location = _resolve_arrow_path(path)
    return system.open_input_file(location)


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Hadoop prints its paths unescaped and has a scheme of its own for S3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
