"""Near-duplicate documents by SimHash, with a covering family of bit masks.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all word
shingles. Two documents are linked if their fingerprints differ in few bits. For a radius r,
every bit position is given one of the non-zero vectors of r + 1 bits, and every non-zero
vector v makes a mask of the positions whose vector has an odd product with v. Any r
positions leave some v orthogonal to all of them, so two fingerprints within the radius are
equal under at least one of the 2^(r+1) - 1 masks: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import Scratch

BITS = 64
SEED = 42
BUCKET_MEMBERS = 100_000
"""Distinct fingerprints that one task compares with each other, at most."""
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    width = min(shingle_words, len(words))
    last = (ends[width - 1 :] - 1).tolist()
    ones, digest = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), _CHUNK):
        part = zip(starts[at:], last[at : at + _CHUNK], strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(last), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text, shingle_words: int = 4):
    """A column of the SimHash (long) of each whole text."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Masks (signed 64-bit) such that two values within ``radius`` agree under one of them."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _links_of_bucket(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """Each connected part of one bucket as a star: its other members and its first one.

    A member that has been reached is compared with what is still unreached only, so a dense
    bucket costs few passes and no pair is written out.
    """
    left = values
    while len(left) > 1:
        centre, left, reached = left[0], left[1:], [left[:1]]
        while reached and len(left):
            for value in reached.pop():
                near = np.bitwise_count(left ^ value) <= radius
                if near.any():
                    yield left[near], int(centre)
                    reached.append(left[near])
                    left = left[~near]
                if not len(left):
                    break


def _bucket_links(radius: int, most: int):
    def run(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links ``a``, ``b`` with ``mask`` 0, and the members ``a`` of buckets above ``most`` with
        their mask. Rows come sorted by mask and key; the last bucket of a part waits for the
        next one, unless it is too large already."""
        waiting, large = pd.DataFrame({"mask": [], "key": [], "value": []}, dtype="int64"), None
        for part in _with_end(parts):
            rows = waiting if part is None else pd.concat([waiting, part])
            mask, key, value = (rows[c].to_numpy() for c in ("mask", "key", "value"))
            starts = np.flatnonzero(np.r_[True, (np.diff(mask) != 0) | (np.diff(key) != 0)]) if len(rows) else []
            ends = np.r_[starts[1:], len(rows)] if len(rows) else []
            waiting, found = rows.iloc[:0], []
            for start, end in zip(starts, ends, strict=True):
                if end - start > most or (mask[start], key[start]) == large:
                    large = (mask[start], key[start])
                    found.append((value[start:end], 0, mask[start]))
                elif end == len(rows) and part is not None:
                    waiting = rows.iloc[start:]
                elif end - start > 1:
                    links = _links_of_bucket(value[start:end].view("u8"), radius)
                    found += [(members.view("i8"), np.uint64(centre).view("i8"), 0) for members, centre in links]
            if found:
                members, centres, masks = zip(*found, strict=True)
                sizes = [len(m) for m in members]
                yield pd.DataFrame({
                    "a": np.concatenate(members), "b": np.repeat(np.array(centres, dtype="i8"), sizes),
                    "mask": np.repeat(np.array(masks, dtype="i8"), sizes),
                })

    return run


def _with_end(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from parts
    yield None


def _shares(radius: int, level: int) -> list[int]:
    """The bit positions dealt out to ``radius`` + 1 masks (signed), another way on each level. Two
    values within the radius agree on all of at least one mask."""
    dealt = np.random.default_rng(level).permutation(BITS)
    masks = [sum(1 << int(i) for i in dealt[n :: radius + 1]) for n in range(radius + 1)]
    return [m - (m >> (BITS - 1) << BITS) for m in masks]


def link_fingerprints(fingerprints: DataFrame, radius: int, most: int = BUCKET_MEMBERS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of column ``value`` which lie within
    ``radius`` bits of each other, directly or through others.

    A bucket is compared in one task. One with over ``most`` members is divided first: its members
    go to smaller buckets that agree on more bits, as often as it takes.
    """
    scratch, links, level = Scratch(fingerprints.sparkSession, "simhash-links"), None, 0
    rows = fingerprints.select("value", F.explode(F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])).alias("mask"))
    while True:
        compared = scratch.save(
            rows.select("mask", F.col("value").bitwiseAND(F.col("mask")).alias("key"), "value")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key", "value")
            .mapInPandas(_bucket_links(radius, most), "a long, b long, mask long"),
            f"compared-{level}",
        )
        found, undivided = compared.where("mask = 0").select("a", "b"), compared.where("mask <> 0")
        links = found if links is None else links.unionByName(found)
        if undivided.isEmpty():
            return links.distinct()
        level += 1
        shares = F.array(*[F.lit(m).cast("long") for m in _shares(radius, level)])
        rows = undivided.select(F.col("a").alias("value"), "mask", F.explode(shares).alias("share")).select(
            "value", F.col("mask").bitwiseOR(F.col("share")).alias("mask")
        ).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` of all documents linked to it, itself included.

    Null and blank texts have fingerprint 0 and are linked like any other. Repeated rows give
    repeated rows. A null ``doc_id`` keeps its row; it names a component only if nothing else
    does. Copies share one fingerprint and enter the search once.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.save(docs.select("doc_id", fingerprint("text", shingle_words).alias("value")), "fingerprints")
    distinct = scratch.save(marked.groupBy("value").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(link_fingerprints(distinct, radius), scratch)
    rooted = distinct.join(roots, distinct.value == roots.node, "left").select(
        "value", "first_id", F.coalesce("root", "value").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(named, "root").select("value", "component_id")
    return marked.join(named, "value").select("doc_id", F.col("value").alias("fingerprint"), "component_id")
