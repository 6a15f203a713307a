"""Tokenised documents in compact binary files that can be decoded in parallel.

A file holds documents of one range of ids, ascending. It starts with its frequency table; then
come blocks, each of whole documents, coded on its own (see :mod:`salesmart.llm.rans`) with a
checksum. The index names each block's file, offset and length: the checkpoints from which any
number of tasks decode.

    table   uint32 number of symbols, then uint32 token ids, then uint32 shares
    block   uint32 documents, tokens, lanes, words, crc32 of all that follows;
            int64 document ids, uint32 document lengths, uint64 lane states, uint32 words
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import files
from salesmart.llm.rans import Table
from salesmart.llm.storage import Scratch
from salesmart.llm.tokens import word_cache

TOKENS_PER_FILE = 1 << 24
TOKENS_PER_BLOCK = 1 << 19
LANES = 4096
NO_ID = -(1 << 63)
"""Stands for a missing document id, which sorts first."""

_HEAD = struct.Struct("<5I")
_INDEX = "file string, table_bytes long, offset long, length long, first_id long, file_first_id long, tokens long, documents long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def encode_block(ids: list[int], texts: list[bytes], table: Table) -> bytes:
    tokens = np.frombuffer(b"".join(texts), dtype="<u4")
    lanes = min(LANES, max(1, len(tokens) // 64))
    states, words = table.encode(tokens, lanes)
    body = b"".join(
        [np.array(ids, dtype="<i8").tobytes(), np.array([len(t) // 4 for t in texts], dtype="<u4").tobytes(),
         states.astype("<u8").tobytes(), words.tobytes()]
    )
    return _HEAD.pack(len(ids), len(tokens), lanes, len(words), zlib.crc32(body)) + body


def decode_block(data: bytes, table: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths, and all their tokens in a row."""
    documents, count, lanes, n_words, checksum = _HEAD.unpack_from(data)
    body = data[_HEAD.size :]
    if zlib.crc32(body) != checksum:
        raise ValueError("damaged block of tokens")
    parts, at = [], 0
    for kind, size in (("<i8", documents), ("<u4", documents), ("<u8", lanes), ("<u4", n_words)):
        parts.append(np.frombuffer(body, kind, size, at))
        at += parts[-1].nbytes
    ids, lengths, states, words = parts
    return ids, lengths, table.decode(count, states, words)


def _write_file(folder: str, ids: list[int], texts: list[bytes]) -> pd.DataFrame:
    table = Table.of(np.frombuffer(b"".join(texts), dtype="<u4"))
    name, stream = files.create(folder, ".tokens")
    head = struct.pack("<I", len(table.symbols)) + table.symbols.tobytes() + table.shares.astype("<u4").tobytes()
    stream.write(head)
    rows, offset, first = [], len(head), 0
    ends = np.cumsum([len(t) // 4 for t in texts])
    while first < len(ids):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + TOKENS_PER_BLOCK, "right")))
        data = encode_block(ids[first:last], texts[first:last], table)
        stream.write(data)
        rows.append((name, len(head), offset, len(data), ids[first], ids[0], int(ends[last - 1] - before), last - first))
        offset, first = offset + len(data), last
    stream.close()
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _INDEX.split(", ")])


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of every whole text, ``end_id`` after each; gives the index.

    A null text is an empty one. Rows with equal ids all stay, in any order among themselves.
    """

    def write(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, end = word_cache(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        ids, texts, size = [], [], 0
        for part in parts:
            for doc_id, text in zip(part["id"], part["text"], strict=True):
                ids.append(int(doc_id))
                texts.append(cache.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= TOKENS_PER_FILE:
                    yield _write_file(folder, ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield _write_file(folder, ids, texts)

    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id")
    return Scratch(docs.sparkSession, "token-index").save(ordered.mapInPandas(write, _INDEX), "blocks")


def read_tokens(index: DataFrame) -> DataFrame:
    """Every document of the indexed files: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    import pyarrow.fs as fs

    def read(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, table = None, None
        for part in parts:
            for row, data in files.read_ranges([part]):
                if row.file != name:
                    name = row.file
                    system, path = fs.FileSystem.from_uri(name)
                    with system.open_input_file(path) as stream:
                        head = np.frombuffer(stream.read(row.table_bytes), dtype="<u4")
                    table = Table(head[1 : head[0] + 1], head[head[0] + 1 :])
                ids, lengths, tokens = decode_block(data, table)
                ends = np.cumsum(lengths, dtype=np.int64)
                raw, starts = memoryview(tokens.astype("<u4").tobytes()), ends - lengths
                yield pd.DataFrame(
                    {"doc_id": ids, "start": row.blocks_before + starts, "n_tokens": lengths.astype(np.int64),
                     "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]}
                )

    # Files are ordered by their first id; one document fills at most one block.
    sizes = index.groupBy("file", "file_first_id").agg(F.sum("tokens").alias("tokens"), F.max("first_id").alias("last_id"))
    earlier = Window.orderBy("file_first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files_before = sizes.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("files_before"))
    own = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("files_before") + F.coalesce(F.sum("tokens").over(own), F.lit(0))
    blocks = index.join(files_before, "file").select("file", "table_bytes", "offset", "length", before.alias("blocks_before"))
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return files.in_file_order(blocks).mapInPandas(read, _DOCUMENT).select(doc_id, "start", "n_tokens", "ids_crc32")
