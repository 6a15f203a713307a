"""Document fingerprints by MinHash, and the near-duplicates they find.

A fingerprint keeps, for each of many random hash functions, the smallest hash of all word
shingles. Two fingerprints agree in a place with the probability of the texts' Jaccard
similarity, so the share of equal places estimates it. Texts that agree in a whole band of places
are candidates for near-duplicates, and their exact similarity decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import Scratch, range_bucket

SHINGLE_WORDS = 5
HASHES = 128
BANDS, BAND_PLACES = 21, 6
"""Two texts of similarity 0.8 share a band with a probability of 0.998."""
MARGIN = 5
"""Pairs are not measured if their sketches differ in more bits than expected at the similarity
sought, by this many standard deviations: one true pair in some hundred thousand."""
PARITIES = 16
"""Two texts differ in at least as many shingles as these numbers do in bits."""
TURNS = 4
"""Texts are shuffled in so many parts, one after the other, to save disk space."""
BLOCK = 1_000
"""Larger groups are divided into blocks of about this many texts, which different tasks compare."""
_CHUNK = 512
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TO_PART = np.uint64(64 - (64 * PARITIES - 1).bit_length())


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each run of ``words`` words, lower-cased; of all words if they are fewer,
    and one for a text without words."""
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").lower().split()] or [0], dtype=np.uint64)
    width = min(words, len(hashed))
    total = np.zeros(len(hashed) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = (total ^ hashed[i : len(hashed) - width + 1 + i]) * _STEP
        total ^= total >> np.uint64(29)
    return total


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of every hash function, each a permutation of the 32-bit numbers."""
    low = hashes.astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(low), _CHUNK):
        mixed = low[at : at + _CHUNK] * _FACTORS[:, None]
        mixed += _TERMS[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


def fingerprint_of(least: np.ndarray) -> bytes:
    """The low 16 bits of each place: enough to tell two values apart."""
    return least.astype("<u2").tobytes()


def fingerprint(text: str | Column) -> Column:
    """A binary column with the fingerprint of each whole text. Equal texts have equal ones."""

    @F.pandas_udf("binary")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield texts.map(lambda t: fingerprint_of(signature(shingles(t))))

    return of(text)


def likeness(one: bytes, other: bytes) -> float:
    """The share of equal places of two fingerprints, 0 to 1."""
    return float((np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")).mean())


def edited(text: str, following: str) -> str:
    """A text whose last third gave way to the beginning of another one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_next(text: str | Column, next_text: str | Column) -> Column:
    """A struct for each text: its :func:`marks`, the fingerprint
    of its :func:`edited` form with the next text, the SHA-256 of that form, and how alike the
    fingerprint is to both others. Edited texts exist only inside the tasks, one at a time. Where
    the next row's text is the next text, as :func:`with_next_text` orders them, its fingerprint is
    calculated once."""

    @F.pandas_udf("fingerprint binary, digest binary, sketch array<long>, edited_fingerprint binary, edited_sha256 string, near_edited double, near_next double")
    def of(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for texts, nexts in parts:
            rows = []
            for one, following in zip(texts, nexts, strict=True):
                own, digest, sketch = known if one == last else _marks(one)
                last, known = following, _marks(following)
                changed = edited(one, following)
                other = fingerprint_of(signature(shingles(changed)))
                sha = hashlib.sha256(changed.encode()).hexdigest()
                rows.append((own, digest, sketch, other, sha, likeness(own, other), likeness(own, known[0])))
            yield pd.DataFrame(rows, columns=["fingerprint", "digest", "sketch", "edited_fingerprint", "edited_sha256", "near_edited", "near_next"])

    return of(text, next_text)


def with_next_text(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id`` and ``text`` of every row with ``next_text``, that of the row after it by falling
    ``doc_id``; the last row is followed by the first. Rows with equal ids follow each other by
    falling text, and rows without an id come last. Null texts count as empty ones.

    Rows are sorted within ranges of ids. Each range also gets the first row of the next one, so
    its last row has a successor without any task seeing more than its range.
    """
    return next(next_texts_in_turns(docs, buckets, 1))


def next_texts_in_turns(docs: DataFrame, buckets: int, turns: int) -> Iterator[DataFrame]:
    """The rows of :func:`with_next_text` in up to ``turns`` parts, each with some of the ranges. To
    store one after the other takes room for the shuffled texts of one part only."""
    bucket = range_bucket(docs, "doc_id", buckets)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bucket.alias("range"))
    ranges = sorted(row["range"] for row in docs.select(bucket.alias("range")).distinct().collect()) or [0]
    followed = list(zip(ranges, [*ranges[1:], *ranges[:1]], strict=True))
    place = F.struct(F.col("doc_id").isNotNull(), "doc_id", "text")
    order = Window.partitionBy("range").orderBy("borrowed", F.desc_nulls_last("doc_id"), F.desc("text"))
    size = -(-len(ranges) // turns)
    for at in range(0, len(ranges), size):
        own = ranges[at : at + size]
        borrower = docs.sparkSession.createDataFrame([pair for pair in followed if pair[1] in own], "range int, borrower int")
        heads = rows.join(F.broadcast(borrower), "range").groupBy("borrower").agg(F.max(place).alias("head"))  # a row for each range
        borrowed = heads.select("head.doc_id", "head.text", F.col("borrower").alias("range"), F.lit(1).alias("borrowed"))
        both = rows.where(F.col("range").between(own[0], own[-1])).withColumn("borrowed", F.lit(0)).unionByName(borrowed)
        yield both.withColumn("next_text", F.lead("text").over(order)).where("borrowed = 0").select("doc_id", "text", "next_text")


def _digest(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def _marks(text: str | None) -> tuple[bytes, bytes, np.ndarray]:
    """A text's fingerprint, a 128-bit digest of its distinct shingles, and its sketch: the lowest bit
    of every place, as two numbers, the number of distinct shingles, and :data:`PARITIES` numbers
    whose bits say for each of as many parts of the shingles whether their number is odd."""
    found = np.unique(shingles(text))
    least = signature(found)
    odd = np.bincount((found >> _TO_PART).astype(np.int64), minlength=64 * PARITIES) & 1
    low, parities = (np.packbits(bits.astype(bool)).view("i8") for bits in (least & np.uint32(1), odd))
    return fingerprint_of(least), _digest(found), np.concatenate([low, [len(found)], parities])


def marks(text: str | Column) -> Column:
    """A struct for each text: its ``fingerprint``, and a ``digest`` and a ``sketch`` of its distinct
    shingles."""

    @F.pandas_udf("fingerprint binary, digest binary, sketch array<long>")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([_marks(text) for text in texts], columns=["fingerprint", "digest", "sketch"])

    return of(text)


def text_key(text: str) -> Column:
    """Tells texts apart without keeping them."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole), F.length(whole))


def band_keys(fingerprint: str) -> Column:
    """A key for each of the :data:`BANDS` bands of a fingerprint."""
    width = 2 * BAND_PLACES
    return F.array(*[F.xxhash64(F.lit(i), F.substring(fingerprint, 1 + i * width, width)) for i in range(BANDS)])


def shingle_sets(text: str | Column) -> Column:
    """A struct for each text: its distinct ``shingles`` and their ``digest``."""

    @F.pandas_udf("digest binary, shingles array<long>")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            sets = [np.unique(shingles(text)) for text in texts]
            yield pd.DataFrame({"digest": [_digest(s) for s in sets], "shingles": [s.view("i8") for s in sets]})

    return of(text)


def most_differing_bits(similarity: float) -> int:
    """How many bits of the sketches of two texts as similar as this may differ. Where a place
    differs, its lowest bit does in half of all cases."""
    rate = (1 - similarity) / 2
    return int(HASHES * rate + MARGIN * (HASHES * rate * (1 - rate)) ** 0.5)


def _likely(one: str, other: str, similarity: float) -> Column:
    """Whether two sketches leave it open that their texts are as similar as this."""

    def differing(places: range) -> Column:
        return sum(F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in places)

    length, other_length = F.col(one)[2], F.col(other)[2]
    most = (1 - similarity) / (1 + similarity) * (length + other_length) + 1e-6  # shingles in one text only
    return (
        (F.least(length, other_length) >= similarity * F.greatest(length, other_length))
        & (differing(range(2)) <= most_differing_bits(similarity)) & (differing(range(3, 3 + PARITIES)) <= most)
    )


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingles have at least this Jaccard similarity."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("digest").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    shared, sizes = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return pairs.where(shared >= similarity * (sizes - shared)).drop("of_a", "of_b")


def _groups(prints: DataFrame, bands: range) -> DataFrame:
    """The texts that share these bands with others: ``key`` and ``size`` of each group, its ``first``
    text, and the ``digest`` of every text."""
    members = prints.select("digest", F.explode(F.array(*[F.col("keys")[band] for band in bands])).alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size"), F.min("digest").alias("first")).where("size > 1")
    return members.join(shared, "key")


def _joined(roots: DataFrame, further: DataFrame) -> DataFrame:
    """Components after links between their roots: ``further`` has the roots' own components."""
    moved = further.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    known = roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
    return known.unionByName(further.join(roots, "node", "left_anti"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, marked: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``component_id``, the smallest ``doc_id`` of all documents
    linked to it by a Jaccard similarity of at least ``similarity``, directly or through others.

    Texts with equal shingles enter the search once. Texts with an equal band form a group, and each
    text is first compared with one text only: of the first texts of its groups, that which it shares
    most bands with. Most near copies are linked by that. Then the first text of each group is
    compared with all others, then 32 times as many, and so on, but only with texts that aren't
    linked to them yet. Sketches rule out unlike texts while the rows meet, so texts that share no
    more than a common passage aren't written out as pairs, and neither is a group of near copies.

    Null texts count as empty ones, and texts without words are alike. Repeated rows give
    repeated rows. A null ``doc_id`` keeps its row; it names a component only if nothing else does.
    ``marked`` holds ``doc_id``, ``text_key`` and the :func:`marks` of the same rows, if they are
    stored already.
    """
    scratch = Scratch(docs.sparkSession, "minhash")
    if marked is None:
        marked = scratch.save(docs.select("doc_id", text_key("text").alias("text_key"), marks("text").alias("found")).select("doc_id", "text_key", "found.*"), "marked")
    prints = scratch.save(marked.select("digest", band_keys("fingerprint").alias("keys")).dropDuplicates(["digest"]), "distinct")
    groups = scratch.save_in_turns((_groups(prints, range(turn, BANDS, TURNS)) for turn in range(TURNS)), "groups")
    scratch.drop("distinct")
    sought = marked.select("digest", "text_key", "sketch").join(groups, "digest", "left_semi").dropDuplicates(["digest"])
    sought = scratch.save(sought, "sought")
    members = scratch.save(groups.join(sought.select("digest", "sketch"), "digest"), "members")
    # Shingles take more room than texts, so only those of texts with a candidate are written.
    texts = docs.select("text", text_key("text").alias("text_key"))
    parts = (texts.where(F.pmod(F.xxhash64("text_key"), F.lit(TURNS)) == turn) for turn in range(TURNS))
    parts = (part.join(sought.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"]) for part in parts)
    sets = scratch.save_in_turns((part.select(shingle_sets("text").alias("found")).select("found.*") for part in parts), "sets")

    likeliest = groups.where("digest <> first").groupBy("digest", "first").count().groupBy("digest").agg(F.max_by("first", F.struct("count", "first")).alias("first"))
    of_first = sought.select(F.col("digest").alias("first"), F.col("sketch").alias("first_sketch"))
    near = likeliest.join(sought, "digest").join(of_first, "first").where(_likely("sketch", "first_sketch", similarity))
    pairs = near.select(F.least("digest", "first").alias("a"), F.greatest("digest", "first").alias("b"))
    links = _similar(pairs.distinct(), sets, similarity)
    roots = connected_components(links, Scratch(docs.sparkSession, "minhash-links"))
    blocks = F.ceil(F.col("size") / BLOCK)
    compared, step = 0, 0
    while True:
        placed = members.where(F.col("size") > compared).join(roots, members.digest == roots.node, "left").select("key", "size", "digest", "sketch", F.coalesce("root", "digest").alias("root"))
        divided = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        left = scratch.save(placed.join(divided.select("key"), "key"), f"left-{step}")
        if left.isEmpty():
            break
        upto = max(1, 32 * compared)
        ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("digest"))).where(F.col("rank") <= upto)
        of_pivot = [F.col(c).alias(f"pivot_{c}") for c in ("digest", "root", "sketch")]
        pivots = ranked.where(F.col("rank") > compared).select("key", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), *of_pivot)
        near = left.withColumn("block", F.pmod(F.xxhash64("digest"), blocks)).join(pivots, ["key", "block"])
        near = near.where((F.col("root") != F.col("pivot_root")) & _likely("sketch", "pivot_sketch", similarity))
        pairs = near.select(F.col("digest").alias("a"), F.col("pivot_digest").alias("b"), F.col("root").alias("root_a"), F.col("pivot_root").alias("root_b"))
        links = _similar(pairs.distinct(), sets, similarity).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        further = connected_components(links, Scratch(docs.sparkSession, "minhash-links"))
        roots = scratch.save(_joined(roots, further), f"roots-{step}")
        scratch.drop(f"left-{step - 1}")
        members = left.drop("root")  # groups that are linked throughout stay so
        compared, step = upto, step + 1
    scratch.drop("groups", "sought", "members", "sets", f"left-{step - 1}", f"left-{step}")
    named = marked.select("doc_id", "digest").join(roots, marked.digest == roots.node, "left").select("doc_id", F.coalesce("root", "digest").alias("root"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "root").select("doc_id", "component_id")
