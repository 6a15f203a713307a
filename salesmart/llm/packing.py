"""Packing documents into training sequences of a fixed number of tokens.

Hierarchical best fit: each partition packs its own pieces, largest first, each into the
fullest sequence that still takes it. Sequences that are nearly full are finished. The rest
travel on as single items to fewer partitions, which pack them again, and so on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch
from salesmart.llm.tokens import word_cache

ITEMS_PER_TASK = 200_000
_TEXTS_AT_ONCE = 200
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BINS = "items array<long>, offsets array<int>, total int"


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of each whole text with ``end_id`` after its last token. A longer document
    is cut into pieces of ``capacity`` tokens, of which the first takes the remainder."""
    import zlib

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = word_cache(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for part in parts:
            rows = []
            # Few texts at a time become Python strings: a batch of long ones takes much memory.
            for at in range(0, len(part), _TEXTS_AT_ONCE):
                for row in part.slice(at, _TEXTS_AT_ONCE).to_pylist():
                    ids = cache.encode(row["text"]) + end
                    count, start = len(ids) // 4, 0
                    stop = (count - 1) % capacity + 1
                    for piece in range(-(-count // capacity)):
                        rows.append((row["doc_id"], piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        start, stop = stop, stop + capacity
            if rows:
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return numbered.mapInArrow(run, _PIECES)


def best_fit(totals: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of items grouped into bins of at most ``capacity``, by best fit decreasing."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    for item in np.argsort(-totals, kind="stable").tolist():
        need = int(totals[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        with_room[room - need].append(chosen)
        rooms |= 1 << (room - need)
    return bins


def _pack_partition(capacity: int):
    def run(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"items": [], "offsets": [], "total": []}), *parts])
        items, offsets, totals = (rows[c].to_numpy() for c in ("items", "offsets", "total"))
        totals = totals.astype("int64")
        found = best_fit(totals, capacity)
        for at in range(0, len(found), 20_000):
            part = found[at : at + 20_000]
            starts = [np.cumsum([0, *totals[b][:-1]]) for b in part]
            yield pd.DataFrame(
                {
                    "items": [np.concatenate([items[i] for i in b]) for b in part],
                    "offsets": [np.concatenate([offsets[i] + s for i, s in zip(b, at_, strict=True)]) for b, at_ in zip(part, starts, strict=True)],
                    "total": [int(totals[b].sum()) for b in part],
                }
            )

    return run


def pack(pieces: DataFrame, capacity: int, scratch: Scratch, nearly_full: float = 0.995) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to every row of ``pieces`` (column ``length``, at
    most ``capacity``). The other columns are kept.

    Rounds end when one task has packed all that was left. Once a round no longer joins a twentieth
    of its items, only sequences at most half full travel on: any two of those fit together.
    """
    numbered = scratch.save(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    single = numbered.select(
        F.array("item").alias("items"), F.array(F.lit(0)).alias("offsets"), F.col("length").cast("int").alias("total")
    )
    done, level = single.where(F.col("total") >= capacity), 0
    open_bins = single.where(F.col("total") < capacity)
    count = open_bins.count()
    while count:
        width = -(-count // ITEMS_PER_TASK)
        level += 1
        packed = scratch.save(
            open_bins.repartition(width, F.xxhash64("items")).mapInPandas(_pack_partition(capacity), _BINS), f"bins-{level}"
        )
        full = F.col("total") >= int(capacity * nearly_full)
        if width == 1:
            done = done.unionByName(packed)
            break
        left = packed.where(~full).count()
        if left > 0.95 * count:
            full = F.col("total") > capacity // 2
            left = packed.where(~full).count()
        done, open_bins, count = done.unionByName(packed.where(full)), packed.where(~full), left
    sequences = scratch.save(done.select(F.monotonically_increasing_id().alias("sequence_id"), "items", "offsets"), "sequences")
    placed = sequences.select("sequence_id", F.explode(F.arrays_zip("items", "offsets")).alias("at")).select(
        F.col("at.items").alias("item"), "sequence_id", F.col("at.offsets").cast("long").alias("offset")
    )
    return numbered.join(placed, "item").drop("item")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every token piece of every document with its place in a sequence.

    A null or empty text is one piece of the end token alone. Rows that repeat are packed as
    often as they occur.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    return pack(cut_into_pieces(docs, tokenizer_path, capacity, end_id), capacity, scratch)
