"""Removing long strings that occur more than once in a corpus, byte for byte.

A full suffix array of a corpus is many times its size, so only some suffixes are kept. Every
window of ``length`` bytes picks the place in its first part where eight bytes have the least
hash; equal windows pick equal places. Neighbouring windows mostly share their pick, and such a
run of windows is one suffix, described by two tokens: the text that all windows of the run
share from the pick on, and the text of the whole run.

Sampled splitters range-partition the suffixes by their tokens. Each partition sorts its own by
one token after the other and compares neighbours:

* no neighbour with the same first token: none of the run's windows occurs elsewhere;
* a neighbour with both tokens equal: all of them do;
* else the run straddles the end of a repeated string, and its windows are looked up one by one.

The first and the last suffix of a partition may have their equals across the boundary. They are
always looked up, so boundaries may fall anywhere, also inside a very common string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_HALF = np.uint64(32)
_RUN_BITS = 12
_SLICE = 1 << 22


def _picking_windows(length: int) -> int:
    """How many places a window chooses from: about a third of its length."""
    return max(1, min(length * 36 // 100, (1 << _RUN_BITS) - 1))


def _picks(data: bytes, windows: int, count: int) -> np.ndarray:
    """For each of the first ``count`` window starts, the place it picks."""
    eight = np.ndarray((len(data),), "<u8", data + b"\0" * 8, 0, (1,))
    rank = (eight * _ODD[0] ^ eight >> np.uint64(29)) * _ODD[1] >> _HALF << _HALF | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width * 2 <= windows:
        rank = np.minimum(rank[:-width], rank[width:])
        width *= 2
    if width < windows:
        rank = np.minimum(rank[: width - windows], rank[windows - width :])
    return (rank[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def suffixes(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of a text: both tokens, and first window with number of windows in one integer.
    Long texts are taken in slices that overlap by a window."""
    windows = _picking_windows(length)
    digest = xxhash.xxh3_64_intdigest
    for begin in range(0, len(data) - length + 1, _SLICE):
        part = data[begin : begin + _SLICE + length - 1]
        picks = _picks(part, windows, len(part) - length + 1)
        first = np.flatnonzero(np.r_[True, picks[1:] != picks[:-1]])
        last = np.r_[first[1:], len(picks)]
        shared = [digest(part[p : p + length - windows + 1]) for p in picks[first].tolist()]
        whole = [digest(part[a : b + length - 1]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        yield (
            np.array(shared, dtype="<u8").view("<i8"), np.array(whole, dtype="<u8").view("<i8"),
            (first + begin) << _RUN_BITS | (last - first),
        )


def window_hashes(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` bytes, from running sums. There may be as many
    windows as a run can have."""
    values = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)[np.frombuffer(data, np.uint8)]
    powers, most = _powers(length), 1 << _RUN_BITS
    sums = np.r_[np.uint64(0), np.cumsum(values * powers[: len(data)], dtype=np.uint64)]
    # A window at p carries the power p of the base; this brings all of them to the same one.
    starts = np.arange(len(data) - length + 1)
    found = (sums[length:] - sums[:-length]) * powers[most - starts]
    return found ^ found >> np.uint64(31)


@lru_cache(maxsize=4)
def _powers(length: int) -> np.ndarray:
    base = np.full(length + (1 << _RUN_BITS), 0xD6E8FEB86659FD93, dtype=np.uint64)
    return np.cumprod(np.r_[np.uint64(1), base], dtype=np.uint64)


def _gathered(rows: Callable, least: int = 50_000) -> Callable:
    """The frames that ``rows`` yields, put together to frames of at least that many rows."""

    def run(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, count = [], 0
        for frame in rows(parts):
            waiting.append(frame)
            count += len(frame)
            if count >= least:
                yield pd.concat(waiting)
                waiting, count = [], 0
        if waiting:
            yield pd.concat(waiting)

    return run


def _compare_neighbours(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the sorted suffixes of one partition say. ``same``: all windows occur elsewhere;
    ``listed``: the windows are to be looked up, or others are to be found among them."""
    parts = [p for p in parts if len(p)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    shared, whole = rows["shared"].to_numpy(), rows["whole"].to_numpy()
    first = np.flatnonzero(np.r_[True, (shared[1:] != shared[:-1]) | (whole[1:] != whole[:-1])])
    sizes, heads = np.diff(np.r_[first, len(rows)]), shared[first]
    with_next = np.r_[heads[1:] == heads[:-1], True]
    mixed = with_next | np.r_[True, heads[1:] == heads[:-1]]
    same = np.repeat(sizes > 1, sizes)
    listed = np.repeat(mixed, sizes) & ~same
    listed[first[mixed]] = True
    out = rows[["document", "run"]].assign(same=same, listed=listed)
    yield out[same | listed]


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: ``doc_id``, the whole text's ``n_bytes`` in UTF-8, ``n_removed``,
    ``n_spans`` and the bytes ``kept``.

    Every byte goes that some string of ``length`` bytes covers which also starts anywhere else,
    in the same or another document; all occurrences go, as judged on the input. Strings don't
    cross documents. A null text is empty. Rows that repeat are copies of each other, and so lose
    all of their text if it is long enough.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    text = F.coalesce("text", F.lit(""))
    # Rows equal in id and text get equal results, so they may share a key.
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("document"))

    def runs(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for document, body in zip(part["document"], part["text"], strict=True):
                for shared, whole, run in suffixes(body.encode(), length):
                    yield pd.DataFrame({"shared": shared, "whole": whole, "document": document, "run": run})

    order = ["shared", "whole", "document", "run"]
    found = (
        keyed.select("document", "text").mapInPandas(_gathered(runs), ", ".join(f"{c} long" for c in order))
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    compared = scratch.save(found.mapInPandas(_compare_neighbours, "document long, run long, same boolean, listed boolean"), "compared")
    listed = compared.where("listed").groupBy("document").agg(F.collect_list(F.struct("run", "same")).alias("runs"))

    def windows(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for document, body, marked in zip(part["document"], part["text"], part["runs"], strict=True):
                data = body.encode()
                for run in marked:
                    start, count = run["run"] >> _RUN_BITS, run["run"] & (1 << _RUN_BITS) - 1
                    hashes = window_hashes(data[start : start + count + length - 1], length).view("<i8")
                    yield pd.DataFrame({"hash": hashes, "document": document, "start": np.arange(start, start + count), "open": not run["same"]})

    looked_up = scratch.save(
        keyed.select("document", "text").join(listed, "document").mapInPandas(_gathered(windows), "hash long, document long, start long, open boolean"),
        "windows",
    )
    repeated = looked_up.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    single = looked_up.where("open").join(repeated, "hash", "left_semi")
    run = F.col("run")
    cover = (
        compared.where("same").select("document", F.shiftright(run, _RUN_BITS).alias("start"), run.bitwiseAND((1 << _RUN_BITS) - 1).alias("n"))
        .unionByName(single.select("document", "start", F.lit(1).cast("long").alias("n")))
        .groupBy("document").agg(F.collect_list(F.struct("start", "n")).alias("covers"))
    )

    def cut(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(doc_id, *cut_text(body.encode(), covers, length)) for doc_id, body, covers in zip(part["doc_id"], part["text"], part["covers"], strict=True)]
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return keyed.join(cover, "document", "left").select("doc_id", "text", "covers").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def cut_text(data: bytes, covers, length: int) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed stretches and what is kept of a text without the windows that
    ``covers`` names as first start and number."""
    if covers is None or not len(covers):
        return len(data), 0, 0, data
    starts = np.array([c["start"] for c in covers])
    ends = starts + np.array([c["n"] for c in covers]) + length - 1
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    begins, stops = starts[first], reach[np.r_[first[1:] - 1, len(reach) - 1]]
    kept = b"".join(data[a:b] for a, b in zip([0, *stops.tolist()], [*begins.tolist(), len(data)], strict=True))
    return len(data), len(data) - len(kept), len(begins), kept
