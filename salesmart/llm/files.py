"""Binary files written and read by tasks, on any file system that pyarrow reaches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_PER_TASK = 1 << 25


def create(folder: str, suffix: str) -> tuple[str, object]:
    """A new file with a name of its own, and its output stream. A task that runs twice writes
    two files; only the one its index rows name is ever read."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def in_file_order(index: DataFrame) -> DataFrame:
    """Index rows by file and offset, in as many partitions as the bytes they name call for. The
    rows themselves are so small that adaptive execution would give all of them to one task."""
    named = index.agg(F.sum("length")).first()[0] or 0
    return index.repartitionByRange(named // BYTES_PER_TASK + 1, "file", "offset").sortWithinPartitions("file", "offset")


def read_ranges(
    parts: Iterable[pd.DataFrame], most_gap: int = 1 << 16, most_bytes: int = 1 << 24
) -> Iterator[tuple[object, bytes]]:
    """The bytes of each index row (``file``, ``offset``, ``length``). Rows sorted by file and
    offset are read together while the gap between them and the whole range stay small."""
    file, stream = None, None
    for part in parts:
        waiting: list = []
        for row in [*part.itertuples(index=False), None]:
            if waiting and (
                row is None
                or row.file != waiting[0].file
                or not 0 <= row.offset - waiting[-1].offset - waiting[-1].length <= most_gap
                or row.offset + row.length - waiting[0].offset > most_bytes
            ):
                first, last = waiting[0], waiting[-1]
                if first.file != file:
                    if stream is not None:
                        stream.close()
                    system, path = fs.FileSystem.from_uri(first.file)
                    file, stream = first.file, system.open_input_file(path)
                stream.seek(first.offset)
                data = stream.read(last.offset + last.length - first.offset)
                for at in waiting:
                    yield at, data[at.offset - first.offset :][: at.length]
                waiting = []
            if row is not None:
                waiting.append(row)
    if stream is not None:
        stream.close()
